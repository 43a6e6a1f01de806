"""How completely the trip extracts cover the rides the service counts itself.

The usage sheet holds the service's own daily ride counts for annual and
occasional members; the extracts hold one row per exported trip.  Comparing
the two per day shows days the extracts miss or over-count.  Extract copies
are removed first, as the sheet counts each ride once.  Every trip with a
readable time counts, also those that trip cleaning leaves out of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans import ledger as ledger_plans
from dockwise.plans.ledger import DAILY_USAGE_SQL
from dockwise.plans.trips import UNPLUG_TS_SQL
from dockwise.sources import tables


def distinct_trips_per_day(trips: DataFrame) -> DataFrame:
    """Distinct annual and occasional trips per departure day.

    Trips are narrowed to (id, day, user type) before the copies are
    removed, so the one shuffle keyed by trip id moves three columns; it
    combines copies inside each task first.
    """
    narrow = trips.where("user_type IN (1, 2) AND unplug_ts IS NOT NULL").selectExpr(
        "trip_oid", "to_date(unplug_ts) AS day", "user_type"
    )
    return (
        narrow.dropDuplicates(["trip_oid"])
        .groupBy("day")
        .agg(
            F.expr("CAST(count_if(user_type = 1) AS BIGINT) AS annual_trips"),
            F.expr("CAST(count_if(user_type = 2) AS BIGINT) AS occasional_trips"),
        )
    )


def ride_coverage(day_trips: DataFrame, usage: DataFrame) -> DataFrame:
    """Extract trips against the sheet's rides per day, with their ratios.

    Every sheet day from the first to the last trip is listed, so a day the
    extracts miss shows 0 trips and ratio 0.  A day missing from the sheet, or
    with no rides there, has null rides or a null ratio.  Repeated sheet
    rows for one day are copies and count once.  Both sides hold one row per
    calendar day, so the join moves no trip rows.
    """
    rides = usage.groupBy("day").agg(
        F.min("rides_annual").alias("annual_rides"),
        F.min("rides_occasional").alias("occasional_rides"),
    )
    span = day_trips.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    inside = rides.join(F.broadcast(span), F.expr("day BETWEEN first_day AND last_day")).drop("first_day", "last_day")
    zero = {"annual_trips": 0, "occasional_trips": 0}
    return day_trips.join(inside, "day", "full").na.fill(zero).selectExpr(
        "day",
        "annual_trips",
        "occasional_trips",
        "annual_rides",
        "occasional_rides",
        "annual_trips / nullif(annual_rides, 0) AS annual_coverage",
        "occasional_trips / nullif(occasional_rides, 0) AS occasional_coverage",
    )


def run_ride_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = tables.trip_extracts(spark, data_dir).selectExpr("trip_oid", "user_type", f"{UNPLUG_TS_SQL} AS unplug_ts")
    day_trips = distinct_trips_per_day(timed)
    return ride_coverage(day_trips, ledger_plans.daily_usage(tables.usage_sheet(spark, data_dir)))


# -- reference SQL (DuckDB, over views named as the input tables) ------------

RIDE_COVERAGE_SQL = rf"""
WITH timed AS (
  SELECT trip_oid, user_type, CAST(try_strptime(nullif(regexp_extract(unplug_hourtime,
           '^(\d{{4}}-\d{{1,2}}-\d{{1,2}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}})', 1), ''), '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM trip_extracts
),
t AS (SELECT DISTINCT trip_oid, day, user_type FROM timed WHERE user_type IN (1, 2) AND day IS NOT NULL),
d AS (SELECT day, count(*) FILTER (WHERE user_type = 1) AS annual, count(*) FILTER (WHERE user_type = 2) AS occasional
      FROM t GROUP BY day),
u AS (SELECT day, min(rides_annual) AS annual_rides, min(rides_occasional) AS occasional_rides
      FROM ({DAILY_USAGE_SQL}) GROUP BY day HAVING day BETWEEN (SELECT min(day) FROM d) AND (SELECT max(day) FROM d)),
j AS (SELECT coalesce(d.day, u.day) AS day, CAST(coalesce(annual, 0) AS BIGINT) AS annual_trips,
             CAST(coalesce(occasional, 0) AS BIGINT) AS occasional_trips, annual_rides, occasional_rides
      FROM d FULL JOIN u ON d.day = u.day)
SELECT *, annual_trips / nullif(annual_rides, 0) AS annual_coverage,
       occasional_trips / nullif(occasional_rides, 0) AS occasional_coverage
FROM j
"""
