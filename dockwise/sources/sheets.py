"""Daily spreadsheet exports, taken by column position.

The sign-up and usage sheets are exported from spreadsheets whose headers
are free text with spaces and accents, so their columns are addressed by
position.  Before the positions are trusted, the header at every kept
position is checked against the names the export is known to use: the short
names of the Parquet export or the original spreadsheet headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SheetLayout:
    """Where each measure sits in one sheet (1-based positions)."""

    sheet: str
    width: int
    # position -> output column name
    measures: dict
    # position -> accepted header texts
    headers: dict


# Annual members sheet: positions 5 and 9-12 are unused.
ANNUAL_LAYOUT = SheetLayout(
    sheet="annual_sheet",
    width=12,
    measures={
        2: "annual_no_card",
        3: "annual_card",
        4: "annual_total",
        6: "cum_annual_no_card",
        7: "cum_annual_card",
        8: "cum_annual_total",
    },
    # Export names and the spreadsheet's own headers, by position.
    headers={
        1: ("dia", "Día", "DIA"),
        2: ("altas_sin_ttp", "Altas nuevos usuarios activos ab. anual sin ttp día"),
        3: ("altas_con_ttp", "Altas nuevos usuarios activos ab. anual con ttp día"),
        4: ("altas_total", "Altas nuevos usuarios activos ab. anual total día"),
        6: ("acum_altas_sin_ttp", "Usuarios activos ab. anual sin ttp acumulado desde inicio"),
        7: ("acum_altas_con_ttp", "Usuarios activos ab. anual con ttp acumulado desde inicio"),
        8: ("acum_altas_total", "Usuarios activos ab. anual total acumulado desde inicio"),
    },
)

# Occasional passes sheet: positions 6 and 11-14 are unused.
OCCASIONAL_LAYOUT = SheetLayout(
    sheet="occasional_sheet",
    width=14,
    measures={
        2: "pass_1d",
        3: "pass_3d",
        4: "pass_5d",
        5: "pass_total",
        7: "cum_pass_1d",
        8: "cum_pass_3d",
        9: "cum_pass_5d",
        10: "cum_pass_total",
    },
    headers={
        1: ("dia", "Día", "DIA"),
        2: ("pase_1_dia", "Nuevos usuarios abono 1 día"),
        3: ("pase_3_dias", "Nuevos usuarios abono 3 días"),
        4: ("pase_5_dias", "Nuevos usuarios abono 5 días"),
        5: ("pases_total", "Nuevos usuarios abono ocas. total"),
        7: ("acum_pase_1_dia", "Usuarios abono 1 día acumulado de inicio"),
        8: ("acum_pase_3_dias", "Usuarios abono 3 días acumulado de inicio"),
        9: ("acum_pase_5_dias", "Usuarios abono 5 días acumulado de inicio"),
        10: ("acum_pases_total", "Usuarios abono ocasional total de inicio"),
    },
)

# Daily usage sheet: positions 5 and 9-12 are unused.
USAGE_LAYOUT = SheetLayout(
    sheet="usage_sheet",
    width=12,
    measures={
        2: "rides_annual",
        3: "rides_occasional",
        4: "rides_total",
        6: "cum_rides_annual",
        7: "cum_rides_occasional",
        8: "cum_rides_total",
    },
    headers={
        1: ("dia", "Día", "DIA"),
        2: ("usos_abono_anual", "Usos bicis abono anual"),
        3: ("usos_abono_ocasional", "Usos bicis abono ocasional"),
        4: ("usos_total", "Usos bicis total"),
        6: ("acum_usos_abono_anual", "Usos abono anual acumulado"),
        7: ("acum_usos_abono_ocasional", "Usos abono ocasional acumulado"),
        8: ("acum_usos_total", "Usos total acumulado desde inicio"),
    },
)


class SheetHeaderError(ValueError):
    """A sheet export whose columns are not where the layout expects them."""


def check_header(columns: list[str], layout: SheetLayout) -> None:
    """Raise ``SheetHeaderError`` unless every kept position has a known header."""
    if len(columns) != layout.width:
        raise SheetHeaderError(
            f"{layout.sheet}: expected {layout.width} columns, found {len(columns)}: {columns}"
        )
    for pos, accepted in layout.headers.items():
        found = columns[pos - 1].strip()
        if found not in accepted:
            raise SheetHeaderError(
                f"{layout.sheet}: column {pos} is {found!r}, expected one of {accepted}"
            )


def take_positions(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Select the day and the measures by position, after the header check.

    Unused positions are dropped and free-text headers renamed in one
    projection.  Values stay as typed; text that is no date gives a null day.
    """
    check_header(sheet.columns, layout)
    # Free-text headers may hold dots or spaces, so columns are renamed by position.
    positional = sheet.toDF(*[f"c{i + 1}" for i in range(len(sheet.columns))])
    measures = [f"CAST(c{pos} AS BIGINT) AS {name}" for pos, name in sorted(layout.measures.items())]
    return positional.selectExpr("try_cast(c1 AS DATE) AS day", *measures)


def read_sheet_export(spark: SparkSession, path: str, fmt: str = "parquet", encoding: str = "UTF-8") -> DataFrame:
    """Read one sheet export: Parquet, or headed CSV (one folder per sheet).

    CSV values are read as text; ``take_positions`` casts them.
    """
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("encoding", encoding)
            .option("nullValue", "NA")
            .option("inferSchema", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)
