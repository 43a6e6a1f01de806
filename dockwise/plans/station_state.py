"""What a station looked like at a given moment: when a rider set off, and where else there was room."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.plans import trips as trip_plans
from dockwise.plans.stations import INGEST_STATION_SNAPSHOTS_SQL, flatten_snapshots
from dockwise.plans.trips import CLEAN_TRIPS_SQL
from dockwise.session import fresh_path
from dockwise.sources import tables

EARTH_RADIUS_M = 6_371_000
NEAREST = 3
FIRST_REACH_M = 1_000
REACH_GROWTH = 4


def trip_station_state(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Every trip with the last reading of its departure station before or at its departure.

    A reading counts however old it is; without one the last four columns are
    null.  Departures are rounded to the hour, so many trips share a station
    and a time.  These moments, not the trips, are put in one order with the
    station's readings.  The trips then join on both, which spreads a station
    with very many trips over its hours.
    """
    moments = trips.select(F.col("origin_id").alias("station_id"), F.col("unplug_ts").alias("at")).distinct()
    state = F.struct(F.col("snapshot_ts").alias("read_at"), "total_bases", "dock_bikes", "free_bases")
    series = readings.select("station_id", F.col("snapshot_ts").alias("at"), state.alias("state"))
    series = series.unionByName(moments, allowMissingColumns=True)
    # A reading comes before the departures of its own time.
    so_far = Window.partitionBy("station_id").orderBy("at", F.col("state").isNull())
    known = (
        series.select("station_id", "at", F.col("state").isNull().alias("asked"), F.last("state", ignorenulls=True).over(so_far).alias("state"))
        .where("asked AND state IS NOT NULL")
        .select(F.col("station_id").alias("origin_id"), F.col("at").alias("unplug_ts"), "state.*")
    )
    return trips.select("trip_oid", "user_type", "origin_id", "unplug_ts").join(known, ["origin_id", "unplug_ts"], "left").select(
        "trip_oid", "user_type", "origin_id", "unplug_ts", "read_at", "total_bases", "dock_bikes", "free_bases"
    )


def distance_m(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    return F.expr(
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, pow(sin(radians({other_latitude} - {latitude}) / 2), 2) + "
        f"cos(radians({latitude})) * cos(radians({other_latitude})) * pow(sin(radians({other_longitude} - {longitude}) / 2), 2))))"
    )


def cells(points: DataFrame, size_m: float, around: bool) -> DataFrame:
    """``points`` with the cube of space they are in as ``cell``, or one row for each of the 27 cubes ``around`` them.

    Cubes cut the globe into cells of one size everywhere, with no seam at a
    pole or a meridian.  Two points less than ``size_m`` apart are in cubes that
    touch.
    """
    axes = [
        "cos(radians(latitude)) * cos(radians(longitude))",
        "cos(radians(latitude)) * sin(radians(longitude))",
        "sin(radians(latitude))",
    ]
    at = [f"floor({EARTH_RADIUS_M} * {axis} / {size_m})" for axis in axes]
    if not around:
        return points.selectExpr("*", f"struct({', '.join(f'{a} AS c{i}' for i, a in enumerate(at))}) AS cell")
    steps = "sequence(-1, 1)"
    near = f"transform({steps}, z -> struct({at[0]} + x AS c0, {at[1]} + y AS c1, {at[2]} + z AS c2))"
    return points.selectExpr("*", f"explode(flatten(flatten(transform({steps}, x -> transform({steps}, y -> {near}))))) AS cell")


def nearest_free_docks(readings: DataFrame, k: int = NEAREST) -> DataFrame:
    """For every full station, the ``k`` nearest stations with free docks in the same snapshot, nearest first.

    Full stations look for others in the cells around them.  What they find is
    certain once ``k`` stations, or all that have room, are closer than a
    cell is wide; the others look again in cells four times as wide.  So a
    station is compared with its neighbourhood and not with the whole city.
    Equal distances go by station id.
    """
    placed = readings.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "snapshot_ts", "station_id", "free_bases", "latitude", "longitude"
    )
    free = placed.where("free_bases > 0")
    rooms = free.groupBy("snapshot_ts").agg(F.count("*").alias("rooms"))
    open_cases = placed.where("free_bases = 0").drop("free_bases").join(rooms, "snapshot_ts").checkpoint()
    reach, found = FIRST_REACH_M, None
    order = Window.partitionBy("snapshot_ts", "station_id").orderBy("distance_m", "near_id")
    while True:
        last = reach > 2 * EARTH_RADIUS_M
        offered = cells(free, reach, around=False).select(
            "snapshot_ts", "cell", F.col("station_id").alias("near_id"), "free_bases",
            F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"),
        )
        near = (
            cells(open_cases, reach, around=True)
            .join(offered, ["snapshot_ts", "cell"])
            .withColumn("distance_m", distance_m("latitude", "longitude", "near_latitude", "near_longitude"))
            .withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
        )
        # The way over the ground is never shorter than the straight one, so no station within reach is missed.
        case = Window.partitionBy("snapshot_ts", "station_id")
        near = near.withColumn("sure", (F.count("*").over(case) == F.least("rooms", F.lit(k))) & (F.max("distance_m").over(case) <= reach))
        near = near.checkpoint()
        sure = near if last else near.where("sure")
        found = sure if found is None else found.union(sure)
        if not last:
            done = sure.select("snapshot_ts", "station_id").distinct()
            open_cases = open_cases.join(done, ["snapshot_ts", "station_id"], "left_anti").checkpoint()
        if last or open_cases.isEmpty():
            return found.select("snapshot_ts", "station_id", "position", "near_id", "free_bases", "distance_m")
        reach *= REACH_GROWTH


# -- jobs over a data folder -------------------------------------------------

def written_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened feed, written so that Spark knows its size and unpacks it once."""
    readings = flatten_snapshots(tables.station_snapshots(spark, data_dir)).select(
        "snapshot_ts", "station_id", "total_bases", "dock_bikes", "free_bases", "latitude", "longitude"
    )
    path = fresh_path(spark, "readings")
    readings.write.parquet(path)
    return spark.read.schema(readings.schema).parquet(path)


def run_trip_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_station_state(trip_plans.cleaned(spark, data_dir), written_readings(spark, data_dir))


def run_nearest_free_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_free_docks(written_readings(spark, data_dir))


# -- reference SQL (DuckDB, over views named as the input tables) ------------

TRIP_STATION_STATE_SQL = f"""
WITH trips AS ({CLEAN_TRIPS_SQL}), flat AS ({INGEST_STATION_SNAPSHOTS_SQL})
SELECT trip_oid, user_type, origin_id, unplug_ts, snapshot_ts AS read_at, total_bases, dock_bikes, free_bases
FROM trips ASOF LEFT JOIN flat ON flat.station_id = trips.origin_id AND flat.snapshot_ts <= trips.unplug_ts
"""

NEAREST_FREE_DOCKS_SQL = f"""
WITH flat AS ({INGEST_STATION_SNAPSHOTS_SQL}), placed AS (SELECT * FROM flat WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT f.snapshot_ts, f.station_id, o.station_id AS near_id, o.free_bases,
         2 * {EARTH_RADIUS_M} * asin(sqrt(pow(sin(radians(o.latitude - f.latitude) / 2), 2)
           + cos(radians(f.latitude)) * cos(radians(o.latitude)) * pow(sin(radians(o.longitude - f.longitude) / 2), 2))) AS distance_m
  FROM placed f JOIN placed o USING (snapshot_ts) WHERE f.free_bases = 0 AND o.free_bases > 0
), ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, station_id ORDER BY distance_m, near_id) AS n FROM pairs)
SELECT snapshot_ts, station_id, CAST(n AS INTEGER) AS position, near_id, free_bases, distance_m FROM ranked WHERE n <= {NEAREST}
"""
