"""Stations over time: dated versions of their attributes, and spells without bikes or free docks.

Both jobs compare each reading of a station with the one before.  Readings are
shuffled by station, so a task sorts the feed's readings of a few stations, and
the sort can spill.  Runs are then counted on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans.stations import INGEST_STATION_SNAPSHOTS_SQL, flatten_snapshots
from dockwise.session import fresh_path
from dockwise.sources import tables


def problem_readings(readings: DataFrame) -> DataFrame:
    """Per reading and problem (empty, full), whether the station shows it; unknown counts are left out."""
    return readings.selectExpr(
        "station_id",
        "snapshot_ts",
        "inline(array(named_struct('problem', 'empty', 'shown', dock_bikes = 0), "
        "named_struct('problem', 'full', 'shown', free_bases = 0)))",
    ).where("shown IS NOT NULL")


def outage_runs(readings: DataFrame) -> DataFrame:
    """Every outage with the time of the last reading that shows it (``last_at``); see ``station_outages``."""
    series = "OVER (PARTITION BY station_id, problem ORDER BY snapshot_ts)"
    return (
        problem_readings(readings)
        .selectExpr("*", f"lag(shown, 1, false) {series} AS before", f"lead(snapshot_ts) {series} AS next_ts")
        .selectExpr("*", f"count_if(shown AND NOT before) {series} AS run")
        .where("shown")
        .groupBy("station_id", "problem", "run")
        .agg(
            F.min("snapshot_ts").alias("started_at"),
            F.max("snapshot_ts").alias("last_at"),
            F.expr("max_by(next_ts, snapshot_ts) AS ended_at"),
            F.count("*").alias("readings"),
        )
    )


def station_outages(readings: DataFrame) -> DataFrame:
    """Longest runs of readings in which a station had no bike (empty) or no free dock (full).

    ``readings`` has one row per snapshot and station (``flatten_snapshots``).
    A reading whose count is unknown is left out, and a snapshot without the
    station ends nothing.  An outage ends at the first later reading without
    the problem; one that lasts has no end and no length.
    """
    length = "CAST(CAST(ended_at - started_at AS INTERVAL SECOND) AS DECIMAL(18, 6))"
    return outage_runs(readings).selectExpr(
        "station_id", "problem", "started_at", "ended_at", "readings", f"CAST({length} AS DOUBLE) / 60 AS minutes"
    )


def station_history(readings: DataFrame) -> DataFrame:
    """Dated versions of every station's number, name, address and docks.

    A version starts at a station's first reading and wherever one of the four
    differs from the reading before; a return to earlier values is a new
    version.  ``valid_to`` is the start of the next version, null for the last.
    """
    series = "OVER (PARTITION BY station_id ORDER BY snapshot_ts)"
    return (
        readings.selectExpr("station_id", "snapshot_ts", "struct(number, name, address, total_bases) AS entry")
        .selectExpr("*", f"NOT (entry <=> lag(entry) {series}) AS changed")
        .selectExpr("*", f"CAST(count_if(changed) {series} AS INT) AS version")
        .groupBy("station_id", "version")
        .agg(
            F.expr("any_value(entry) AS entry"),
            F.min("snapshot_ts").alias("valid_from"),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .selectExpr(
            "station_id",
            "version",
            "entry.*",
            "valid_from",
            "lead(valid_from) OVER (PARTITION BY station_id ORDER BY version) AS valid_to",
            "last_seen",
        )
    )


# -- jobs over a data folder -------------------------------------------------

def run_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_outages(flatten_snapshots(tables.station_snapshots(spark, data_dir)))


def run_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station history table, return it."""
    history = station_history(flatten_snapshots(tables.station_snapshots(spark, data_dir)))
    path = fresh_path(spark, "station_history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


# -- reference SQL (DuckDB, over views named as the input tables) ------------

STATION_OUTAGES_SQL = f"""
WITH flat AS ({INGEST_STATION_SNAPSHOTS_SQL}),
p AS (
  SELECT station_id, snapshot_ts, 'empty' AS problem, dock_bikes = 0 AS shown FROM flat WHERE dock_bikes IS NOT NULL
  UNION ALL
  SELECT station_id, snapshot_ts, 'full', free_bases = 0 FROM flat WHERE free_bases IS NOT NULL
), ends AS (
  -- The next reading without the problem names the run.
  SELECT *, min(CASE WHEN NOT shown THEN snapshot_ts END) OVER (
    PARTITION BY station_id, problem ORDER BY snapshot_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
  FROM p
)
SELECT station_id, problem, min(snapshot_ts) AS started_at, ended_at, count(*) AS readings,
       date_diff('microsecond', min(snapshot_ts), ended_at) / 60e6 AS minutes
FROM ends WHERE shown GROUP BY station_id, problem, ended_at
"""

STATION_HISTORY_SQL = f"""
WITH flat AS ({INGEST_STATION_SNAPSHOTS_SQL}),
o AS (SELECT *, row_number() OVER w AS n, lag(number) OVER w AS number0, lag(name) OVER w AS name0,
             lag(address) OVER w AS address0, lag(total_bases) OVER w AS bases0
      FROM flat WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_ts)),
starts AS (
  SELECT station_id, CAST(row_number() OVER w AS INTEGER) AS version, number, name, address, total_bases,
         snapshot_ts AS valid_from, lead(snapshot_ts) OVER w AS valid_to
  FROM o WHERE n = 1 OR number IS DISTINCT FROM number0 OR name IS DISTINCT FROM name0
     OR address IS DISTINCT FROM address0 OR total_bases IS DISTINCT FROM bases0
  WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_ts))
SELECT s.*, (SELECT max(f.snapshot_ts) FROM flat f WHERE f.station_id = s.station_id
             AND (s.valid_to IS NULL OR f.snapshot_ts < s.valid_to)) AS last_seen
FROM starts s
"""
