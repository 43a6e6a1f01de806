"""Trip extracts: cleaning, quarantine, de-duplication and station traffic.

Trips are the largest input, so every job here is one pass over the
extracts: filters and column selection reach the Parquet scan, and the only
shuffle in ``station_traffic`` carries per-task partial counts per station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.functions.timeparse import wallclock_sql
from dockwise.session import fresh_path
from dockwise.sources import tables

# Station 2008 is the workshop, not a public station.
WORKSHOP_STATIONS = (2008,)
# January trips are dropped: the extracts hold no January file, so January
# rows are early departures of the February file.
DROPPED_MONTHS = (1,)

CLEAN_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_oid", T.StringType()),
        T.StructField("user_type", T.IntegerType()),
        T.StructField("origin_id", T.LongType()),
        T.StructField("dest_id", T.LongType()),
        T.StructField("unplug_ts", T.TimestampNTZType()),
        T.StructField("travel_time", T.LongType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)
CLEAN_TRIP_COLUMNS = [f.name for f in CLEAN_TRIP_SCHEMA.fields]
RAW_COLUMNS = [
    "trip_oid", "user_day_code", "idunplug_station", "idunplug_base", "idplug_station",
    "idplug_base", "unplug_hourtime", "travel_time", "user_type", "age_range", "zip_code",
    "source_file",
]


def _in_list(values: Sequence[int]) -> str:
    return ", ".join(str(int(v)) for v in values)


UNPLUG_TS_SQL = wallclock_sql("unplug_hourtime")

CALENDAR_SQL = [
    "CAST(hour(unplug_ts) AS INT) AS hour",
    "CAST(weekday(unplug_ts) + 1 AS INT) AS weekday",
    "CAST(month(unplug_ts) AS INT) AS month",
    "CAST(dayofmonth(unplug_ts) AS INT) AS day_of_month",
    "CAST(year(unplug_ts) AS INT) AS year",
]


def clean_trips(extracts: DataFrame, bad_stations: Sequence[int] = WORKSHOP_STATIONS,
                bad_months: Sequence[int] = DROPPED_MONTHS, extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned trips: parsed departure time, calendar fields, unusable rows dropped.

    Repeated extract rows stay repeated.  A row is dropped when its time is
    unreadable, when either station is null or a workshop station, or when
    it departs in a dropped month.  The station tests are pushed into the
    Parquet scan.  Expressions are given as SQL text, so the plan is built
    with a handful of calls to the JVM.  ``extra`` names raw columns to keep.
    """
    bad = _in_list(bad_stations)
    staged = extracts.where(
        "idunplug_station IS NOT NULL AND idplug_station IS NOT NULL "
        f"AND idunplug_station NOT IN ({bad}) AND idplug_station NOT IN ({bad})"
    ).selectExpr(
        "trip_oid",
        "user_type",
        "idunplug_station AS origin_id",
        "idplug_station AS dest_id",
        f"{UNPLUG_TS_SQL} AS unplug_ts",
        "travel_time",
        "age_range",
        *extra,
    )
    return staged.where(
        f"unplug_ts IS NOT NULL AND month(unplug_ts) NOT IN ({_in_list(bad_months)})"
    ).selectExpr(*staged.columns, *CALENDAR_SQL)


def quarantine_reason_sql(bad_stations: Sequence[int] = WORKSHOP_STATIONS,
                          bad_months: Sequence[int] = DROPPED_MONTHS) -> str:
    """First rule a raw row fails, in rule order; null for a kept row."""
    bad = _in_list(bad_stations)
    return (
        f"CASE WHEN {UNPLUG_TS_SQL} IS NULL THEN 'bad_time' "
        "WHEN idunplug_station IS NULL OR idplug_station IS NULL THEN 'missing_station' "
        f"WHEN idunplug_station IN ({bad}) OR idplug_station IN ({bad}) THEN 'workshop_station' "
        f"WHEN month({UNPLUG_TS_SQL}) IN ({_in_list(bad_months)}) THEN 'january' END"
    )


def trip_quarantine(extracts: DataFrame, bad_stations: Sequence[int] = WORKSHOP_STATIONS,
                    bad_months: Sequence[int] = DROPPED_MONTHS) -> DataFrame:
    """The raw rows that ``clean_trips`` drops, each with its first failed rule."""
    reason = quarantine_reason_sql(bad_stations, bad_months)
    return extracts.selectExpr(*RAW_COLUMNS, f"{reason} AS reason").where("reason IS NOT NULL")


def dedupe_trip_extracts(extracts: DataFrame) -> DataFrame:
    """One raw row per trip record id.

    Rows sharing an id are identical copies, so removing repeated whole rows
    leaves one row per id.  Grouping on the plain columns is a hash
    aggregation (keeping the first value per id would need a sort-based one
    over the whole table), and it combines copies inside each task before
    the shuffle, so a trip exported many times sends at most one row per
    task.
    """
    return extracts.select(*RAW_COLUMNS).distinct()


EVENT_SERIES = ("departure1", "arrival1", "departure2", "arrival2", "departure3", "arrival3")


def station_event_counts(trips: DataFrame) -> DataFrame:
    """Raw departure and arrival counts per station for user types 1, 2 and 3.

    Each trip becomes two station events (its departure and its arrival) and
    one aggregation counts all six series, so the trips are scanned once and
    partial counts are combined in every task before the shuffle; a round
    trip counts once in each direction.  Counts here may be 0; the streaming
    job keeps these as its state.
    """
    ends = trips.where("user_type IN (1, 2, 3)").selectExpr(
        "inline(array(named_struct('station_id', origin_id, 'departing', true, 'user_type', user_type), "
        "named_struct('station_id', dest_id, 'departing', false, 'user_type', user_type)))"
    )
    counts = [
        F.expr(f"count_if({'' if d else 'NOT '}departing AND user_type = {k}) AS {'departure' if d else 'arrival'}{k}")
        for k in (1, 2, 3)
        for d in (True, False)
    ]
    return ends.groupBy("station_id").agg(*counts)


def traffic_from_counts(counts: DataFrame) -> DataFrame:
    """Station traffic from raw counts: zero counts become null, and only
    stations with an annual-member departure are listed."""
    nulled = counts.selectExpr("station_id", *[f"nullif({c}, 0) AS {c}" for c in EVENT_SERIES])
    return traffic_totals(nulled.where("departure1 IS NOT NULL"))


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and user type, with totals.

    A station is listed only when it has an annual-member departure; a
    series with no trips is null, and the totals over annual and occasional
    users are null when a part is.
    """
    return traffic_from_counts(station_event_counts(trips))


def traffic_totals(counts: DataFrame) -> DataFrame:
    """Add the totals over annual and occasional users to per-station counts."""
    return counts.selectExpr(
        "CAST(station_id AS BIGINT) AS station_id",
        *[f"CAST({c} AS BIGINT) AS {c}" for c in EVENT_SERIES],
        "CAST(departure1 + departure2 AS BIGINT) AS total_departure",
        "CAST(arrival1 + arrival2 AS BIGINT) AS total_arrival",
        "CAST(departure1 + departure2 + arrival1 + arrival2 AS BIGINT) AS total_attendance",
    )


def write_clean_trips(trips: DataFrame, path: str) -> None:
    """Write cleaned trips as Parquet partitioned by year and month.

    The write is map-only: extract files are monthly, so each scan task
    holds about one month and writes about one file per month it holds;
    a shuffle only to merge files would move the whole table.
    """
    trips.write.partitionBy("year", "month").parquet(path)


def read_clean_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned trip table with its declared schema and column order."""
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(path).select(*CLEAN_TRIP_COLUMNS)


def write_trip_quarantine(rows: DataFrame, path: str) -> None:
    """Write quarantined rows, partitioned by reason, apart from the clean table."""
    rows.write.partitionBy("reason").parquet(path)


# -- jobs over a data folder -------------------------------------------------

def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extracts, write the partitioned trip table, return it."""
    path = fresh_path(spark, "clean_trips")
    write_clean_trips(clean_trips(tables.trip_extracts(spark, data_dir)), path)
    return read_clean_trips(spark, path)


def run_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped extract rows with their reason, return them."""
    path = fresh_path(spark, "trip_quarantine")
    write_trip_quarantine(trip_quarantine(tables.trip_extracts(spark, data_dir)), path)
    schema = T.StructType(
        [f for f in tables.schemas.TRIP_EXTRACT_SCHEMA.fields] + [T.StructField("reason", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path).select(*RAW_COLUMNS, "reason")


def run_dedupe_trip_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_trip_extracts(tables.trip_extracts(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips computed from the extracts (no write), for report plans."""
    return clean_trips(tables.trip_extracts(spark, data_dir))


def run_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_traffic(cleaned(spark, data_dir))


# -- reference SQL (DuckDB, over views named as the input tables) ------------

CLEAN_TRIPS_SQL = r"""
WITH parsed AS (
  SELECT *, try_strptime(nullif(regexp_extract(unplug_hourtime,
           '^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), ''),
           '%Y-%m-%d %H:%M:%S') AS ts
  FROM trip_extracts
)
SELECT trip_oid, user_type, idunplug_station AS origin_id, idplug_station AS dest_id,
       CAST(ts AS TIMESTAMP) AS unplug_ts, travel_time, age_range,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) AS INTEGER) AS weekday,
       CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(year(ts) AS INTEGER) AS year
FROM parsed
WHERE ts IS NOT NULL AND idunplug_station IS NOT NULL AND idplug_station IS NOT NULL
  AND idunplug_station <> 2008 AND idplug_station <> 2008 AND month(ts) <> 1
"""

TRIP_QUARANTINE_SQL = r"""
WITH parsed AS (
  SELECT *, try_strptime(nullif(regexp_extract(unplug_hourtime,
           '^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), ''),
           '%Y-%m-%d %H:%M:%S') AS ts
  FROM trip_extracts
), reasoned AS (
  SELECT *, CASE
      WHEN ts IS NULL THEN 'bad_time'
      WHEN idunplug_station IS NULL OR idplug_station IS NULL THEN 'missing_station'
      WHEN idunplug_station = 2008 OR idplug_station = 2008 THEN 'workshop_station'
      WHEN month(ts) = 1 THEN 'january' END AS reason
  FROM parsed
)
SELECT trip_oid, user_day_code, idunplug_station, idunplug_base, idplug_station, idplug_base,
       unplug_hourtime, travel_time, user_type, age_range, zip_code, source_file, reason
FROM reasoned WHERE reason IS NOT NULL
"""

DEDUPE_TRIP_EXTRACTS_SQL = """
SELECT trip_oid, user_day_code, idunplug_station, idunplug_base, idplug_station, idplug_base,
       unplug_hourtime, travel_time, user_type, age_range, zip_code, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY trip_oid) AS rn FROM trip_extracts)
WHERE rn = 1
"""

STATION_TRAFFIC_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}),
ends AS (
  SELECT origin_id AS station_id, TRUE AS departing, user_type FROM clean_trips
  UNION ALL
  SELECT dest_id, FALSE, user_type FROM clean_trips
),
counts AS (
  SELECT station_id,
    nullif(count(*) FILTER (WHERE departing AND user_type = 1), 0) AS departure1,
    nullif(count(*) FILTER (WHERE NOT departing AND user_type = 1), 0) AS arrival1,
    nullif(count(*) FILTER (WHERE departing AND user_type = 2), 0) AS departure2,
    nullif(count(*) FILTER (WHERE NOT departing AND user_type = 2), 0) AS arrival2,
    nullif(count(*) FILTER (WHERE departing AND user_type = 3), 0) AS departure3,
    nullif(count(*) FILTER (WHERE NOT departing AND user_type = 3), 0) AS arrival3
  FROM ends GROUP BY station_id
)
SELECT CAST(station_id AS BIGINT) AS station_id,
  CAST(departure1 AS BIGINT) AS departure1, CAST(arrival1 AS BIGINT) AS arrival1,
  CAST(departure2 AS BIGINT) AS departure2, CAST(arrival2 AS BIGINT) AS arrival2,
  CAST(departure3 AS BIGINT) AS departure3, CAST(arrival3 AS BIGINT) AS arrival3,
  CAST(departure1 + departure2 AS BIGINT) AS total_departure,
  CAST(arrival1 + arrival2 AS BIGINT) AS total_arrival,
  CAST(departure1 + departure2 + arrival1 + arrival2 AS BIGINT) AS total_attendance
FROM counts WHERE departure1 IS NOT NULL
"""
