"""What outages cost: how long they last, and the trips lost while a station stood empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.plans import trips as trip_plans
from dockwise.plans.station_history import STATION_OUTAGES_SQL, outage_runs, station_outages
from dockwise.plans.stations import INGEST_STATION_SNAPSHOTS_SQL, flatten_snapshots
from dockwise.plans.trips import CLEAN_TRIPS_SQL
from dockwise.sources import tables


def outage_survival(runs: DataFrame) -> DataFrame:
    """Share of outages that last longer than each length at which one ended, per problem.

    ``runs`` are outages with the last reading that shows them.  One that had
    not ended yet counts as at risk up to that reading, as it lasted so long at
    least.  Lengths are full minutes, so what is ordered is one row per problem
    and minute, however many outages there are.
    """
    length = "CAST(floor(CAST(CAST(coalesce(ended_at, last_at) - started_at AS INTERVAL SECOND) AS DECIMAL(18, 6)) / 60) AS BIGINT)"
    lengths = runs.groupBy("problem", F.expr(length).alias("minutes")).agg(
        F.count("*").alias("n"), F.count("ended_at").alias("ended")
    )
    longer = Window.partitionBy("problem").orderBy(F.desc("minutes"))
    shorter = Window.partitionBy("problem").orderBy("minutes")
    return (
        lengths.withColumn("at_risk", F.sum("n").over(longer))
        .where("ended > 0")
        .withColumn("lasting_share", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
        .select("problem", "minutes", "at_risk", "ended", "lasting_share")
    )


def lost_departures(outages: DataFrame, trips: DataFrame) -> DataFrame:
    """Departures that each station would usually have had while it stood empty.

    Each clock hour that an outage touches adds the station's mean departures
    in that hour of day, times the part of the hour that it covers.  Trips are
    counted per station and hour of day first, so only those counts are joined.
    """
    riders = trips.where("user_type IN (1, 2)")
    days = riders.select(F.count_distinct(F.to_date("unplug_ts"))).scalar()
    usual = riders.groupBy(F.col("origin_id").alias("station_id"), "hour").agg((F.count("*") / days).alias("usual"))
    empty = outages.where("problem = 'empty' AND ended_at IS NOT NULL").select("station_id", "started_at", "ended_at", "minutes")
    hours = empty.selectExpr(
        "*", "explode(sequence(date_trunc('HOUR', started_at), date_trunc('HOUR', ended_at), INTERVAL 1 HOUR)) AS clock"
    ).selectExpr(
        "station_id",
        "hour(clock) AS hour",
        "CAST(CAST(least(ended_at, clock + INTERVAL 1 HOUR) - greatest(started_at, clock) AS INTERVAL SECOND) AS DECIMAL(18, 6)) / 3600 AS part",
    )
    lost = (
        hours.groupBy("station_id", "hour")
        .agg(F.sum("part").cast("double").alias("hours"))
        .join(usual, ["station_id", "hour"])
        .groupBy("station_id")
        .agg(F.sum(F.col("hours") * F.col("usual")).alias("lost_departures"))
    )
    return (
        empty.groupBy("station_id")
        .agg(F.count("*").alias("outages"), F.sum("minutes").alias("minutes_empty"))
        .join(lost, "station_id", "left")
        .na.fill(0.0, ["lost_departures"])
    )


# -- jobs over a data folder -------------------------------------------------

def run_outage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return outage_survival(outage_runs(flatten_snapshots(tables.station_snapshots(spark, data_dir))))


def run_lost_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    outages = station_outages(flatten_snapshots(tables.station_snapshots(spark, data_dir)))
    return lost_departures(outages, trip_plans.cleaned(spark, data_dir))


# -- reference SQL (DuckDB, over views named as the input tables) ------------

OUTAGE_SURVIVAL_SQL = f"""
WITH outages AS ({STATION_OUTAGES_SQL}), flat AS ({INGEST_STATION_SNAPSHOTS_SQL}),
lengths AS (
  SELECT problem, ended_at, CAST(floor(date_diff('microsecond', started_at, coalesce(ended_at, (
    SELECT max(snapshot_ts) FROM flat f WHERE f.station_id = o.station_id AND f.snapshot_ts >= o.started_at
      AND CASE problem WHEN 'empty' THEN dock_bikes ELSE free_bases END = 0))) / 60e6) AS BIGINT) AS minutes
  FROM outages o
), steps AS (
  SELECT problem, minutes, (SELECT count(*) FROM lengths a WHERE a.problem = l.problem AND a.minutes >= l.minutes) AS at_risk,
         count(ended_at) AS ended
  FROM lengths l GROUP BY problem, minutes HAVING count(ended_at) > 0
)
SELECT problem, minutes, at_risk, ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM steps b WHERE b.problem = s.problem AND b.minutes <= s.minutes) AS lasting_share
FROM steps s
"""

LOST_DEPARTURES_SQL = f"""
WITH outages AS (SELECT * FROM ({STATION_OUTAGES_SQL}) WHERE problem = 'empty' AND ended_at IS NOT NULL),
trips AS (SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE user_type IN (1, 2)),
usual AS (SELECT origin_id, hour, count(*) / (SELECT count(DISTINCT CAST(unplug_ts AS DATE)) FROM trips) AS usual FROM trips GROUP BY ALL),
touched AS (
  SELECT *, unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS clock FROM outages
), lost AS (
  SELECT t.station_id, sum(usual * date_diff('microsecond', greatest(started_at, clock), least(ended_at, clock + INTERVAL 1 HOUR)) / 3600e6) AS lost
  FROM touched t JOIN usual u ON u.origin_id = t.station_id AND u.hour = hour(clock) GROUP BY t.station_id
)
SELECT station_id, count(*) AS outages, sum(minutes) AS minutes_empty, coalesce(any_value(lost), 0) AS lost_departures
FROM outages LEFT JOIN lost USING (station_id) GROUP BY station_id
"""
