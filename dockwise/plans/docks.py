"""Docks that are probably broken: unused for long although their station stayed busy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.joins import MAX_BROADCAST_ROWS
from dockwise.plans.stations import LATEST_STATIONS_SQL, latest_stations
from dockwise.plans.trips import CLEAN_TRIPS_SQL, clean_trips
from dockwise.sources import tables

MAX_CHANCE = 0.001
DOCKS = ("idunplug_base", "idplug_base")


def dock_uses(extracts: DataFrame) -> DataFrame:
    """Every use of a dock (station_id, dock, used_at), two per usable trip, copies of a trip counted once.

    Trips have no time of return, so both ends count at the departure.
    """
    return (
        clean_trips(extracts, extra=DOCKS)
        .select("trip_oid", "unplug_ts", "origin_id", "dest_id", *DOCKS)
        .distinct()
        .selectExpr(
            "unplug_ts AS used_at",
            "inline(array(named_struct('station_id', origin_id, 'dock', idunplug_base), "
            "named_struct('station_id', dest_id, 'dock', idplug_base)))",
        )
        .where("dock IS NOT NULL")
    )


def silent_docks(uses: DataFrame, stations: DataFrame, max_chance: float = MAX_CHANCE) -> DataFrame:
    """Docks that riders would have passed over so often with a chance below ``max_chance`` if they worked.

    Judged are docks 1 to ``total_bases`` of each listed station.  A sound dock
    is passed over by one use with chance ``1 - 1 / total_bases``.

    Uses after a dock's last one are counted without ordering a station's uses:
    the last uses of its docks cut time into a few stretches, and every task
    counts the uses in each stretch before anything is shuffled.
    """
    last = uses.groupBy("station_id", "dock").agg(F.max("used_at").alias("last_used"))
    docks = (
        stations.where("total_bases > 0")
        .selectExpr("station_id", "total_bases", "explode(sequence(1, total_bases)) AS dock")
        .join(last, ["station_id", "dock"], "left")
    )
    cuts = docks.groupBy("station_id").agg(F.sort_array(F.collect_set("last_used")).alias("cuts"))
    side = F.broadcast(cuts) if stations.count() <= MAX_BROADCAST_ROWS else cuts
    stretches = uses.join(side, "station_id").groupBy("station_id", F.expr("size(filter(cuts, c -> c < used_at)) AS stretch")).count()
    counted = stretches.groupBy("station_id").agg(F.collect_list(F.struct("stretch", "count")).alias("stretches"))
    return (
        docks.join(cuts.join(counted, "station_id", "left"), "station_id")
        .withColumn("own", F.expr("coalesce(array_position(cuts, last_used), 0)"))
        .selectExpr(
            "station_id",
            "dock",
            "total_bases",
            "last_used",
            "coalesce(aggregate(filter(stretches, s -> s.stretch >= own), 0L, (n, s) -> n + s.count), 0L) AS uses_since",
        )
        .where(F.expr("pow(1 - 1 / total_bases, uses_since)") < max_chance)
    )


def run_silent_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    return silent_docks(dock_uses(tables.trip_extracts(spark, data_dir)), latest_stations(tables.station_snapshots(spark, data_dir)))


# Reference SQL (DuckDB, over views named as the input tables).
SILENT_DOCKS_SQL = f"""
WITH kept AS (SELECT DISTINCT trip_oid, unplug_ts FROM ({CLEAN_TRIPS_SQL})),
raw AS (SELECT DISTINCT trip_oid, idunplug_station, idunplug_base, idplug_station, idplug_base FROM trip_extracts),
uses AS (
  SELECT idunplug_station AS station_id, idunplug_base AS dock, unplug_ts FROM kept JOIN raw USING (trip_oid) WHERE idunplug_base IS NOT NULL
  UNION ALL
  SELECT idplug_station, idplug_base, unplug_ts FROM kept JOIN raw USING (trip_oid) WHERE idplug_base IS NOT NULL
), docks AS (
  SELECT station_id, total_bases, CAST(unnest(range(1, total_bases + 1)) AS INTEGER) AS dock FROM ({LATEST_STATIONS_SQL})
), last AS (
  SELECT d.*, (SELECT max(unplug_ts) FROM uses u WHERE u.station_id = d.station_id AND u.dock = d.dock) AS last_used FROM docks d
), since AS (
  SELECT l.station_id, l.dock, l.total_bases, l.last_used, count(u.unplug_ts) AS uses_since
  FROM last l LEFT JOIN uses u ON u.station_id = l.station_id AND (l.last_used IS NULL OR u.unplug_ts > l.last_used) GROUP BY ALL
)
SELECT * FROM since WHERE pow(1 - 1 / total_bases, uses_since) < {MAX_CHANCE}
"""
