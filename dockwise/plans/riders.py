"""Distinct riders of any group of stations, from one stored summary per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans.station_state import cells, distance_m
from dockwise.plans.stations import latest_stations
from dockwise.plans.trips import quarantine_reason_sql
from dockwise.session import fresh_path
from dockwise.sources import tables

WALK_M = 500
SKETCH_BITS = 14  # standard error of about 0.8 %, in at most 16 KB per station


def rider_summaries(extracts: DataFrame) -> DataFrame:
    """(station_id, riders): a sketch of the distinct riders by day that set off from each station.

    Sketches of several stations can be merged, and a rider who used more than
    one of them counts once.  Only rows that trip cleaning keeps are taken.
    Tasks build partial sketches, so a busy station sends one per task.
    """
    return (
        extracts.where(f"{quarantine_reason_sql()} IS NULL")
        .groupBy(F.col("idunplug_station").alias("station_id"))
        .agg(F.hll_sketch_agg("user_day_code", SKETCH_BITS).alias("riders"))
    )


def riders_of_groups(summaries: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """(``key``, stations, riders) for groups given as rows of (``key``, station_id); reads no trips."""
    return (
        groups.join(summaries, "station_id", "left")
        .groupBy(key)
        .agg(F.count("*").alias("stations"), F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("riders"))
        .na.fill(0, ["riders"])
    )


def walking_groups(stations: DataFrame, radius_m: float = WALK_M) -> DataFrame:
    """(centre_id, station_id): every station with itself and all others at most ``radius_m`` away."""
    placed = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("station_id", "latitude", "longitude")
    centres = cells(placed, radius_m, around=True).toDF("centre_id", "centre_latitude", "centre_longitude", "cell")
    near = distance_m("centre_latitude", "centre_longitude", "latitude", "longitude") <= radius_m
    return cells(placed, radius_m, around=False).join(centres, "cell").where(near).select("centre_id", "station_id")


def nearby_riders(summaries: DataFrame, stations: DataFrame, radius_m: float = WALK_M) -> DataFrame:
    """Distinct riders who set off within walking distance of each station."""
    return riders_of_groups(summaries, walking_groups(stations, radius_m), "centre_id").withColumnRenamed("centre_id", "station_id")


def run_nearby_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summaries, then answer from them."""
    summaries = rider_summaries(tables.trip_extracts(spark, data_dir))
    path = fresh_path(spark, "rider_summaries")
    summaries.write.parquet(path)
    stored = spark.read.schema(summaries.schema).parquet(path)
    return nearby_riders(stored, latest_stations(tables.station_snapshots(spark, data_dir)))
