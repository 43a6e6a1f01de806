"""CSV hand-off files and sheet exports."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import types as T

from dockwise.plans import ledger, stations
from dockwise.sources.sheets import ANNUAL_LAYOUT, SheetHeaderError, check_header, read_sheet_export, take_positions

SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("total_bases", T.IntegerType()),
    ]
)


def _path(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_sheet_positions_are_checked():
    good = ["Día", "Altas nuevos usuarios activos ab. anual sin ttp día", "altas_con_ttp", "altas_total", "x",
            "acum_altas_sin_ttp", "acum_altas_con_ttp", "acum_altas_total", "mes", "dia_semana", "anio", "obs"]
    check_header(good, ANNUAL_LAYOUT)
    with pytest.raises(SheetHeaderError):
        check_header(good[:3] + good[4:], ANNUAL_LAYOUT)
    swapped = good.copy()
    swapped[1], swapped[2] = swapped[2], swapped[1]
    check_header(swapped[:1] + ["altas_sin_ttp", "altas_con_ttp"] + swapped[3:], ANNUAL_LAYOUT)
    with pytest.raises(SheetHeaderError):
        check_header(good[:5] + ["acum_altas_con_ttp", "acum_altas_sin_ttp"] + good[7:], ANNUAL_LAYOUT)


def test_sheet_csv_export_reads_by_position(spark, scratch):
    path = _path(scratch, "annual")
    os.makedirs(path)
    header = ["Día", "Altas nuevos usuarios activos ab. anual sin ttp día",
              "Altas nuevos usuarios activos ab. anual con ttp día", "Altas nuevos usuarios activos ab. anual total día",
              "Bajas", "Usuarios activos ab. anual sin ttp acumulado desde inicio",
              "Usuarios activos ab. anual con ttp acumulado desde inicio",
              "Usuarios activos ab. anual total acumulado desde inicio", "Mes", "Día semana", "Año", "Observaciones"]
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(f'"{h}"' for h in header) + "\n")
        fh.write("2019-03-01,1,2,3,0,10,20,30,marzo,viernes,2019,\n")
        fh.write("2019-03-02,NA,2,3,0,10,20,30,marzo,sábado,2019,nota\n")
        fh.write("pendiente,5,2,7,0,10,20,30,marzo,,2019,\n")
    got = ledger.annual_signups(read_sheet_export(spark, path, fmt="csv")).orderBy("day").collect()
    assert [(r.annual_no_card, r.annual_total, r.cum_annual_total, r.month, r.year) for r in got] == [
        (5, 7, 30, None, None), (1, 3, 30, 3, 2019), (None, 3, 30, 3, 2019)]


def test_profile_csv_matches_profile(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    prof = stations.profile(spark, folder)
    back = stations.run_reload_station_profile(spark, folder)
    assert back.schema == stations.PROFILE_SCHEMA
    assert sorted(back.collect()) == sorted(prof.collect())


def test_take_positions_rejects_unknown_layout(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(SheetHeaderError):
        take_positions(df, ANNUAL_LAYOUT)
