"""Daily sign-ups, passes and rides: the daily ledger and its reports.

The three daily sheets are taken by column position after a header check,
joined on the day into one ledger, and summarised per month, year and
weekday.  The ledger's calendar columns come from the usage sheet only, so
a day missing there has a null month, weekday and year; and a sum over a
group with any missing value is null, so such groups are visibly unknown
rather than silently short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.functions.strict import STRICT_SUM_SQL
from dockwise.operators.profiling import profile_columns
from dockwise.operators.reshape import unpivot_long
from dockwise.session import fresh_path
from dockwise.sources import tables
from dockwise.sources.csv import read_headed_csv, write_headed_csv
from dockwise.sources.sheets import ANNUAL_LAYOUT, OCCASIONAL_LAYOUT, USAGE_LAYOUT, take_positions

ANNUAL_MEASURES = ["annual_no_card", "annual_card", "annual_total"]
ANNUAL_COLUMNS = ANNUAL_MEASURES + [f"cum_{c}" for c in ANNUAL_MEASURES]
PASS_MEASURES = ["pass_1d", "pass_3d", "pass_5d", "pass_total"]
PASS_COLUMNS = PASS_MEASURES + [f"cum_{c}" for c in PASS_MEASURES]
RIDE_MEASURES = ["rides_annual", "rides_occasional", "rides_total"]
RIDE_COLUMNS = RIDE_MEASURES + [f"cum_{c}" for c in RIDE_MEASURES]

LEDGER_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in ANNUAL_COLUMNS + PASS_COLUMNS + RIDE_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in ("month", "weekday", "year")]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# The last year of the sheets is partial.
PARTIAL_YEARS = (2020,)


def _with_calendar(df: DataFrame, weekday: bool) -> DataFrame:
    cal = ["CAST(month(day) AS INT) AS month"]
    if weekday:
        cal.append("CAST(weekday(day) + 1 AS INT) AS weekday")
    cal.append("CAST(year(day) AS INT) AS year")
    return df.selectExpr(*df.columns, *cal)


def annual_signups(sheet: DataFrame) -> DataFrame:
    """Daily new and cumulative annual members, as typed, with month and year."""
    return _with_calendar(take_positions(sheet, ANNUAL_LAYOUT), weekday=False)


def occasional_signups(sheet: DataFrame) -> DataFrame:
    """Daily new and cumulative 1, 3 and 5 day passes, as typed, with month and year."""
    return _with_calendar(take_positions(sheet, OCCASIONAL_LAYOUT), weekday=False)


def daily_usage(sheet: DataFrame) -> DataFrame:
    """Daily and cumulative rides, as typed, with month, weekday and year."""
    return _with_calendar(take_positions(sheet, USAGE_LAYOUT), weekday=True)


def daily_ledger(annual: DataFrame, occasional: DataFrame, usage: DataFrame) -> DataFrame:
    """Every annual row joined on the day with the pass and ride rows.

    Repeated days multiply, as in any equi-join; the calendar columns are the
    usage sheet's, so a day missing there keeps null month, weekday and year.
    """
    occ = occasional.select("day", *PASS_COLUMNS)
    use = usage.select("day", *RIDE_COLUMNS, "month", "weekday", "year")
    return (
        annual.select("day", *ANNUAL_COLUMNS)
        .join(occ, "day", "left")
        .join(use, "day", "left")
        .select(*LEDGER_COLUMNS)
    )


def ledger_gaps(sheets: dict[str, DataFrame]) -> DataFrame:
    """Missing and repeated days of each sheet over the period they cover together.

    ``sheets`` maps a sheet name to its raw rows (with a ``dia`` column).
    The calendar of the period is generated from its bounds, one row per day
    and sheet, and compared with the per-day row counts.
    """
    days = None
    for name, df in sheets.items():
        part = df.select(F.lit(name).alias("sheet"), F.col("dia").cast("date").alias("day"))
        days = part if days is None else days.unionByName(part)
    counts = days.groupBy("sheet", "day").agg(F.count(F.lit(1)).alias("copies"))
    names = F.array(*[F.lit(n) for n in sheets])
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    ).select(F.explode(names).alias("sheet"), "day")
    checked = calendar.join(counts, ["sheet", "day"], "left")
    return checked.where(F.col("copies").isNull() | (F.col("copies") > 1)).select(
        "sheet",
        "day",
        F.when(F.col("copies").isNull(), "missing").otherwise("repeated").alias("problem"),
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
    )


def profile_sheets(ledger: DataFrame) -> DataFrame:
    """Null count, quartiles, mean and range of every ledger column but the day."""
    return profile_columns(ledger, [c for c in ledger.columns if c != "day"])


def _sums(ledger: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return ledger.groupBy(*keys).agg(*[F.expr(f"{STRICT_SUM_SQL.format(m)} AS {m}") for m in measures])


def signups_by_month(ledger: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sums per month start (usage calendar), long; the null month is its own group."""
    wide = _sums(ledger, ["year", "month"], measures).selectExpr(
        "make_date(year, month, 1) AS month_start", *measures
    )
    return unpivot_long(wide, ["month_start"], measures)


def sums_by_year_complete(ledger: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sums per year; years with any missing value, and the null year, left out."""
    return _sums(ledger, ["year"], measures).dropna(how="any").select("year", *measures)


def annual_signups_by_month(ledger: DataFrame) -> DataFrame:
    return signups_by_month(ledger, ANNUAL_MEASURES)


def annual_signups_by_year(ledger: DataFrame) -> DataFrame:
    return sums_by_year_complete(ledger, ANNUAL_MEASURES)


def occasional_signups_by_month(ledger: DataFrame) -> DataFrame:
    return signups_by_month(ledger, PASS_MEASURES)


def occasional_signups_by_year(ledger: DataFrame) -> DataFrame:
    return sums_by_year_complete(ledger, PASS_MEASURES)


def usage_month_series(ledger: DataFrame) -> DataFrame:
    """Annual and occasional rides per year, month and ``yyyy-MM`` label, long.

    The label comes from the day itself, so it is never null even where the
    usage calendar is; nulls in the sums are kept as gaps.
    """
    measures = ["rides_annual", "rides_occasional"]
    labelled = ledger.selectExpr("year", "month", "date_format(day, 'yyyy-MM') AS label", *measures)
    wide = _sums(labelled, ["year", "month", "label"], measures)
    return unpivot_long(wide, ["year", "month", "label"], measures)


def usage_by_month(ledger: DataFrame) -> DataFrame:
    """Rides per year and month; months with any missing value left out."""
    return _sums(ledger, ["year", "month"], RIDE_MEASURES).dropna(how="any").select(
        "year", "month", *RIDE_MEASURES
    )


def usage_by_year(ledger: DataFrame, exclude_years: Sequence[int] = PARTIAL_YEARS) -> DataFrame:
    """Rides per complete year, long; excluded and unknown years left out."""
    cond = "year IS NOT NULL"
    if exclude_years:
        cond += f" AND year NOT IN ({', '.join(str(int(y)) for y in exclude_years)})"
    wide = _sums(ledger.where(cond), ["year"], RIDE_MEASURES)
    return unpivot_long(wide, ["year"], RIDE_MEASURES)


def usage_by_weekday(ledger: DataFrame) -> DataFrame:
    """Rides per weekday (Monday = 1) over all days, long; the null weekday is a group."""
    wide = _sums(ledger, ["weekday"], RIDE_MEASURES)
    return unpivot_long(wide, ["weekday"], RIDE_MEASURES)


def write_daily_ledger(ledger: DataFrame, path: str) -> None:
    """Write the ledger as headed CSV with nulls as ``NA``."""
    write_headed_csv(ledger.select(*LEDGER_COLUMNS), path)


def read_daily_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a written ledger back with its declared schema and header check."""
    return read_headed_csv(spark, path, LEDGER_SCHEMA)


# -- jobs over a data folder -------------------------------------------------

def run_annual_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_signups(tables.annual_sheet(spark, data_dir))


def run_occasional_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return occasional_signups(tables.occasional_sheet(spark, data_dir))


def run_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_usage(tables.usage_sheet(spark, data_dir))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ledger computed from the three sheets (no write)."""
    return daily_ledger(
        run_annual_signups(spark, data_dir), run_occasional_signups(spark, data_dir), run_daily_usage(spark, data_dir)
    )


def run_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the ledger CSV; return the written ledger."""
    path = fresh_path(spark, "daily_ledger")
    write_daily_ledger(ledger(spark, data_dir), path)
    return read_daily_ledger(spark, path)


def run_reload_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_path(spark, "daily_ledger")
    write_daily_ledger(ledger(spark, data_dir), path)
    return read_daily_ledger(spark, path)


def run_ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_gaps(
        {
            "annual_sheet": tables.annual_sheet(spark, data_dir),
            "occasional_sheet": tables.occasional_sheet(spark, data_dir),
            "usage_sheet": tables.usage_sheet(spark, data_dir),
        }
    )


def run_profile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_sheets(ledger(spark, data_dir))


def run_annual_signups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_signups_by_month(ledger(spark, data_dir))


def run_annual_signups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_signups_by_year(ledger(spark, data_dir))


def run_occasional_signups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return occasional_signups_by_month(ledger(spark, data_dir))


def run_occasional_signups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return occasional_signups_by_year(ledger(spark, data_dir))


def run_usage_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_month_series(ledger(spark, data_dir))


def run_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_by_month(ledger(spark, data_dir))


def run_usage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_by_year(ledger(spark, data_dir))


def run_usage_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_by_weekday(ledger(spark, data_dir))


# -- reference SQL (DuckDB) ---------------------------------------------------

ANNUAL_SIGNUPS_SQL = """
SELECT CAST(dia AS DATE) AS day, altas_sin_ttp AS annual_no_card, altas_con_ttp AS annual_card,
       altas_total AS annual_total, acum_altas_sin_ttp AS cum_annual_no_card,
       acum_altas_con_ttp AS cum_annual_card, acum_altas_total AS cum_annual_total,
       CAST(month(dia) AS INTEGER) AS month, CAST(year(dia) AS INTEGER) AS year
FROM annual_sheet
"""

OCCASIONAL_SIGNUPS_SQL = """
SELECT CAST(dia AS DATE) AS day, pase_1_dia AS pass_1d, pase_3_dias AS pass_3d, pase_5_dias AS pass_5d,
       pases_total AS pass_total, acum_pase_1_dia AS cum_pass_1d, acum_pase_3_dias AS cum_pass_3d,
       acum_pase_5_dias AS cum_pass_5d, acum_pases_total AS cum_pass_total,
       CAST(month(dia) AS INTEGER) AS month, CAST(year(dia) AS INTEGER) AS year
FROM occasional_sheet
"""

DAILY_USAGE_SQL = """
SELECT CAST(dia AS DATE) AS day, usos_abono_anual AS rides_annual, usos_abono_ocasional AS rides_occasional,
       usos_total AS rides_total, acum_usos_abono_anual AS cum_rides_annual,
       acum_usos_abono_ocasional AS cum_rides_occasional, acum_usos_total AS cum_rides_total,
       CAST(month(dia) AS INTEGER) AS month, CAST(isodow(dia) AS INTEGER) AS weekday,
       CAST(year(dia) AS INTEGER) AS year
FROM usage_sheet
"""

DAILY_LEDGER_SQL = f"""
WITH a AS ({ANNUAL_SIGNUPS_SQL}), o AS ({OCCASIONAL_SIGNUPS_SQL}), u AS ({DAILY_USAGE_SQL})
SELECT a.day, a.annual_no_card, a.annual_card, a.annual_total, a.cum_annual_no_card, a.cum_annual_card,
       a.cum_annual_total, o.pass_1d, o.pass_3d, o.pass_5d, o.pass_total, o.cum_pass_1d, o.cum_pass_3d,
       o.cum_pass_5d, o.cum_pass_total, u.rides_annual, u.rides_occasional, u.rides_total,
       u.cum_rides_annual, u.cum_rides_occasional, u.cum_rides_total, u.month, u.weekday, u.year
FROM a LEFT JOIN o ON a.day = o.day LEFT JOIN u ON a.day = u.day
"""

_LEDGER = f"WITH daily_ledger AS ({DAILY_LEDGER_SQL})"


def _strict(m: str) -> str:
    return f"CAST(CASE WHEN count({m}) = count(*) THEN sum({m}) END AS BIGINT) AS {m}"


def _long(keys: str, measures: list[str], source: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT {keys}, '{m}' AS series, {m} AS value FROM {source}" for m in measures)


def _by_month_sql(measures: list[str]) -> str:
    sums = ", ".join(_strict(m) for m in measures)
    return (
        f"{_LEDGER}, g AS (SELECT make_date(year, month, 1) AS month_start, {sums} "
        f"FROM daily_ledger GROUP BY year, month)\n" + _long("month_start", measures, "g")
    )


def _by_year_sql(measures: list[str]) -> str:
    sums = ", ".join(_strict(m) for m in measures)
    cols = ", ".join(measures)
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in ["year", *measures])
    return (
        f"{_LEDGER}, g AS (SELECT year, {sums} FROM daily_ledger GROUP BY year)\n"
        f"SELECT year, {cols} FROM g WHERE {nonnull}"
    )


ANNUAL_SIGNUPS_BY_MONTH_SQL = _by_month_sql(ANNUAL_MEASURES)
ANNUAL_SIGNUPS_BY_YEAR_SQL = _by_year_sql(ANNUAL_MEASURES)
OCCASIONAL_SIGNUPS_BY_MONTH_SQL = _by_month_sql(PASS_MEASURES)
OCCASIONAL_SIGNUPS_BY_YEAR_SQL = _by_year_sql(PASS_MEASURES)

USAGE_MONTH_SERIES_SQL = (
    f"{_LEDGER}, g AS (SELECT year, month, strftime(day, '%Y-%m') AS label, "
    f"{_strict('rides_annual')}, {_strict('rides_occasional')} FROM daily_ledger GROUP BY ALL)\n"
    + _long("year, month, label", ["rides_annual", "rides_occasional"], "g")
)

USAGE_BY_MONTH_SQL = (
    f"{_LEDGER}, g AS (SELECT year, month, {', '.join(_strict(m) for m in RIDE_MEASURES)} "
    f"FROM daily_ledger GROUP BY year, month)\n"
    f"SELECT * FROM g WHERE year IS NOT NULL AND month IS NOT NULL AND "
    + " AND ".join(f"{m} IS NOT NULL" for m in RIDE_MEASURES)
)

USAGE_BY_YEAR_SQL = (
    f"{_LEDGER}, g AS (SELECT year, {', '.join(_strict(m) for m in RIDE_MEASURES)} FROM daily_ledger "
    f"WHERE year IS NOT NULL AND year NOT IN (2020) GROUP BY year)\n" + _long("year", RIDE_MEASURES, "g")
)

USAGE_BY_WEEKDAY_SQL = (
    f"{_LEDGER}, g AS (SELECT weekday, {', '.join(_strict(m) for m in RIDE_MEASURES)} FROM daily_ledger "
    f"GROUP BY weekday)\n" + _long("weekday", RIDE_MEASURES, "g")
)

LEDGER_GAPS_SQL = """
WITH days AS (
  SELECT 'annual_sheet' AS sheet, CAST(dia AS DATE) AS day FROM annual_sheet
  UNION ALL SELECT 'occasional_sheet', CAST(dia AS DATE) FROM occasional_sheet
  UNION ALL SELECT 'usage_sheet', CAST(dia AS DATE) FROM usage_sheet
), counts AS (SELECT sheet, day, count(*) AS copies FROM days GROUP BY ALL),
cal AS (
  SELECT s.sheet, CAST(d.day AS DATE) AS day
  FROM (SELECT unnest(['annual_sheet', 'occasional_sheet', 'usage_sheet']) AS sheet) s,
       (SELECT unnest(generate_series((SELECT min(day) FROM days), (SELECT max(day) FROM days),
                                      INTERVAL 1 DAY)) AS day) d
)
SELECT cal.sheet, cal.day, CASE WHEN copies IS NULL THEN 'missing' ELSE 'repeated' END AS problem,
       CAST(coalesce(copies, 0) AS BIGINT) AS copies
FROM cal LEFT JOIN counts USING (sheet, day)
WHERE copies IS NULL OR copies > 1
"""

PROFILE_SHEETS_SQL = _LEDGER + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"min(CAST({c} AS DOUBLE)) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3, max(CAST({c} AS DOUBLE)) AS max FROM daily_ledger"
    for c in LEDGER_COLUMNS[1:]
)
