"""Departures to expect at every station in each hour of a week."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.plans import trips as trip_plans

DAYS = 7
HALF_LIFE = 90  # days after which a day counts half
CITY_TRIPS = 30.0  # weight of the city's pattern, in trips


def hourly_departures(trips: DataFrame) -> DataFrame:
    """Trips leaving each station in each hour of each day (station_id, day, hour, n)."""
    return trips.groupBy(F.col("origin_id").alias("station_id"), F.to_date("unplug_ts").alias("day"), "hour").agg(
        F.count("*").alias("n")
    )


def city_pattern(past: DataFrame) -> DataFrame:
    """For each weekday and hour: ``weight`` of the past days, and the ``city``'s trips in that hour of one such day.

    Only days with any trip count, so months that no extract covers do not
    pull the forecast down.  A weekday is mixed with one average day, which
    also stands in for a weekday that the past lacks.  168 rows.
    """
    days = past.select("day", "weight").distinct().groupBy(F.weekday("day").alias("weekday")).agg(F.sum("weight").alias("weight"))
    counts = past.groupBy(F.weekday("day").alias("weekday"), "hour").agg(F.sum(F.col("n") * F.col("weight")).alias("n"))
    week = past.sparkSession.range(DAYS * 24).selectExpr("int(id div 24) AS weekday", "int(id % 24) AS hour")
    hour = Window.partitionBy("hour")
    return (
        week.join(days, "weekday", "left")
        .join(counts, ["weekday", "hour"], "left")
        .na.fill(0.0, ["weight", "n"])
        .withColumn("average", F.sum("n").over(hour) / F.sum("weight").over(hour))
        .select("weekday", "hour", "weight", ((F.col("n") + F.col("average")) / (F.col("weight") + 1)).alias("city"))
    )


def demand_forecast(trips: DataFrame, start: datetime.date | None = None) -> DataFrame:
    """Expected and actual departures per station, day and hour of the week from ``start`` on.

    ``start`` is six days before the last departure unless given.  A station
    is expected to follow the city's pattern of weekday and hour, scaled to its
    own share of trips; the more trips it has had in an hour, the more its own
    mean counts instead.  Recent days weigh more.  Nothing from ``start`` on
    enters ``expected``.  The trips are read once, into counts per hour.
    """
    hourly = hourly_departures(trips).checkpoint()
    if start is None:
        last = hourly.agg(F.max("day")).first()[0]
        start = last and last - datetime.timedelta(days=DAYS - 1)
    first = F.lit(start).cast("date")
    past = hourly.where(F.col("day") < first).withColumn("weight", F.pow(F.lit(0.5), F.datediff(first, "day") / HALF_LIFE))
    weighted = F.sum(F.col("n") * F.col("weight"))
    every = past.select(weighted).scalar()
    stations = past.groupBy("station_id").agg((weighted / every).alias("part"))
    own = past.groupBy("station_id", F.weekday("day").alias("weekday"), "hour").agg(weighted.alias("own"))
    hours = stations.select("station_id", "part", F.explode(F.sequence(first, F.date_add(first, DAYS - 1))).alias("day")).select(
        "*", F.weekday("day").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    usual = F.col("part") * F.col("city")
    expected = (F.coalesce("own", F.lit(0.0)) + CITY_TRIPS) * usual / (F.col("weight") * usual + CITY_TRIPS)
    return (
        hours.join(F.broadcast(city_pattern(past)), ["weekday", "hour"])
        .join(own, ["station_id", "weekday", "hour"], "left")
        .join(hourly, ["station_id", "day", "hour"], "left")
        .select("station_id", "day", "hour", F.coalesce("n", F.lit(0)).alias("actual"), expected.alias("expected"))
    )


def run_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast(trip_plans.cleaned(spark, data_dir))
