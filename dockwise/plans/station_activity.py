"""Station activity over time: hourly departures and arrivals, and dock occupancy.

These jobs answer the rebalancing question "where and when do stations run
empty or full".  The hourly flow reads the trips once and counts both ends
of every trip in one aggregation; the occupancy jobs read the feed's own
dock counts over every snapshot, overall and per hour of day.  Each output
holds one row per station (and hour); the trip-side shuffles carry partial
counts, and the feed-side one removes repeated readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans import trips as trip_plans
from dockwise.plans.stations import INGEST_STATION_SNAPSHOTS_SQL, LATEST_STATIONS_SQL, flatten_snapshots, latest_stations
from dockwise.plans.trips import CLEAN_TRIPS_SQL
from dockwise.sources import tables

# User types counted at stations: annual members, occasional passes, employees.
COUNTED_USER_TYPES = (1, 2, 3)

# Share of an hour's readings without bikes (or free docks) from which a station is at risk.
MIN_RISK_SHARE = 0.05


def hourly_station_flow(trips: DataFrame, user_types: Sequence[int] = COUNTED_USER_TYPES) -> DataFrame:
    """Departures, arrivals and net inflow per station and hour of departure.

    The extracts carry only the departure hour, so a trip's arrival is
    counted in the hour its trip departed; a round trip adds one departure
    and one arrival to its station.  Each trip becomes two station events
    and one aggregation counts both directions, with partial counts in every
    task before the shuffle, so a busy station costs one row per task.
    """
    kinds = ", ".join(str(int(k)) for k in user_types)
    ends = trips.where(f"user_type IN ({kinds})").selectExpr(
        "hour",
        "inline(array(named_struct('station_id', origin_id, 'departing', true), "
        "named_struct('station_id', dest_id, 'departing', false)))",
    )
    counted = ends.groupBy("station_id", "hour").agg(
        F.expr("count_if(departing) AS departures"),
        F.expr("count_if(NOT departing) AS arrivals"),
    )
    return counted.selectExpr(
        "station_id",
        "hour",
        "CAST(departures AS BIGINT) AS departures",
        "CAST(arrivals AS BIGINT) AS arrivals",
        "CAST(arrivals - departures AS BIGINT) AS net_inflow",
    )


def dock_reports(snapshots: DataFrame) -> DataFrame:
    """Distinct (snapshot_ts, station id, bikes, free docks) readings of the feed.

    The station id and the two counts are taken from the nested list as
    whole-array field extractions, so the scan reads three of the thirteen
    station fields.  A snapshot delivered twice gives its readings once; a
    station listed twice in one snapshot with different counts gives two
    readings.  The de-duplication keys on plain columns, so it is a hash
    aggregation that combines copies in each task before the shuffle.
    """
    zipped = F.arrays_zip(
        F.col("stations.id").alias("station_id"),
        F.col("stations.dock_bikes").alias("dock_bikes"),
        F.col("stations.free_bases").alias("free_bases"),
    )
    flat = snapshots.select("snapshot_ts", F.inline(zipped)).where("station_id IS NOT NULL")
    return flat.distinct()


def _occupancy(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Occupancy summary of the readable reports per ``keys``."""
    readable = readings.where("dock_bikes >= 0 AND free_bases >= 0").selectExpr(
        "station_id",
        "snapshot_ts",
        "hour(snapshot_ts) AS hour",
        "dock_bikes",
        "free_bases",
        "dock_bikes / nullif(dock_bikes + free_bases, 0) AS occupancy",
    )
    return readable.groupBy(*keys).agg(
        F.expr("CAST(count(1) AS BIGINT) AS reports"),
        F.expr("min(snapshot_ts) AS first_report"),
        F.expr("max(snapshot_ts) AS last_report"),
        F.expr("avg(dock_bikes) AS mean_dock_bikes"),
        F.expr("avg(free_bases) AS mean_free_bases"),
        F.expr("avg(occupancy) AS mean_occupancy"),
        F.expr("count_if(dock_bikes = 0) / count(1) AS empty_share"),
        F.expr("count_if(free_bases = 0) / count(1) AS full_share"),
    )


def station_occupancy(readings: DataFrame) -> DataFrame:
    """How full each station is over the snapshot series, from its dock counts.

    ``readings`` holds the feed's readings with copies removed
    (``dock_reports``).  A reading is a report when both the bike count and
    the free-dock count are known and not negative.  Occupancy is bikes over
    bikes plus free docks; a report with no usable dock has no occupancy.
    Empty and full shares are the fractions of reports with no bike and no
    free dock.  Stations with no countable report are absent.
    """
    return _occupancy(readings, ["station_id"])


def hourly_occupancy(readings: DataFrame) -> DataFrame:
    """The occupancy summary per station and hour of day of the snapshot.

    Same rules as ``station_occupancy``; it shows when in the day a station
    tends to run empty or full.  At most 24 rows per station.
    """
    return _occupancy(readings, ["station_id", "hour"]).drop("first_report", "last_report")


def rebalancing_watchlist(
    flow: DataFrame, readings: DataFrame, stations: DataFrame, min_share: float = MIN_RISK_SHARE
) -> DataFrame:
    """Stations and hours of day at risk of running out of bikes or of free docks.

    A station is at risk of being empty in an hour when more trips leave than
    arrive and it had no bike in at least ``min_share`` of that hour's
    readings; full is the same with arrivals and free docks.  Readings with an
    unknown count are left out of that share.  Both sides are added up per
    station and hour before they meet.
    """
    shares = readings.groupBy("station_id", F.expr("hour(snapshot_ts) AS hour")).agg(
        F.expr("count_if(dock_bikes = 0) / nullif(count(dock_bikes), 0) AS empty_share"),
        F.expr("count_if(free_bases = 0) / nullif(count(free_bases), 0) AS full_share"),
    )
    risk = (
        f"CASE WHEN net_inflow < 0 AND empty_share >= {float(min_share)!r}D THEN 'empty' "
        f"WHEN net_inflow > 0 AND full_share >= {float(min_share)!r}D THEN 'full' END AS risk"
    )
    return (
        flow.join(shares, ["station_id", "hour"])
        .selectExpr("*", risk)
        .where("risk IS NOT NULL")
        .join(stations.select("station_id", "name"), "station_id", "left")
        .select(
            "station_id", "name", "hour", "risk", "departures", "arrivals", "net_inflow", "empty_share", "full_share"
        )
    )


# -- jobs over a data folder -------------------------------------------------

def run_hourly_station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_station_flow(trip_plans.cleaned(spark, data_dir))


def run_station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_occupancy(dock_reports(tables.station_snapshots(spark, data_dir)))


def run_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_occupancy(dock_reports(tables.station_snapshots(spark, data_dir)))


def run_rebalancing_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = tables.station_snapshots(spark, data_dir)
    return rebalancing_watchlist(
        run_hourly_station_flow(spark, data_dir), flatten_snapshots(snapshots), latest_stations(snapshots)
    )


# -- reference SQL (DuckDB, over views named as the input tables) ------------

HOURLY_STATION_FLOW_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}),
ends AS (
  SELECT origin_id AS station_id, hour, 1 AS dep, 0 AS arr FROM clean_trips WHERE user_type IN (1, 2, 3)
  UNION ALL
  SELECT dest_id, hour, 0, 1 FROM clean_trips WHERE user_type IN (1, 2, 3)
)
SELECT CAST(station_id AS BIGINT) AS station_id, CAST(hour AS INTEGER) AS hour,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_inflow
FROM ends GROUP BY station_id, hour
"""

_READINGS_SQL = """
WITH flat AS (SELECT snapshot_ts, unnest(stations) AS s FROM station_snapshots),
readings AS (SELECT DISTINCT CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts, CAST(s.id AS BIGINT) AS station_id,
                    s.dock_bikes AS dock_bikes, s.free_bases AS free_bases FROM flat WHERE s.id IS NOT NULL),
r AS (SELECT *, CAST(hour(snapshot_ts) AS INTEGER) AS hour FROM readings WHERE dock_bikes >= 0 AND free_bases >= 0)"""

STATION_OCCUPANCY_SQL = f"""{_READINGS_SQL}
SELECT station_id, CAST(count(*) AS BIGINT) AS reports,
       min(snapshot_ts) AS first_report, max(snapshot_ts) AS last_report,
       avg(dock_bikes) AS mean_dock_bikes, avg(free_bases) AS mean_free_bases,
       avg(dock_bikes / nullif(dock_bikes + free_bases, 0)) AS mean_occupancy,
       count(*) FILTER (WHERE dock_bikes = 0) / count(*) AS empty_share,
       count(*) FILTER (WHERE free_bases = 0) / count(*) AS full_share
FROM r GROUP BY station_id
"""

HOURLY_OCCUPANCY_SQL = f"""{_READINGS_SQL}
SELECT station_id, hour, CAST(count(*) AS BIGINT) AS reports,
       avg(dock_bikes) AS mean_dock_bikes, avg(free_bases) AS mean_free_bases,
       avg(dock_bikes / nullif(dock_bikes + free_bases, 0)) AS mean_occupancy,
       count(*) FILTER (WHERE dock_bikes = 0) / count(*) AS empty_share,
       count(*) FILTER (WHERE free_bases = 0) / count(*) AS full_share
FROM r GROUP BY station_id, hour
"""

REBALANCING_WATCHLIST_SQL = f"""
WITH flow AS ({HOURLY_STATION_FLOW_SQL}), latest AS ({LATEST_STATIONS_SQL}), flat AS ({INGEST_STATION_SNAPSHOTS_SQL}),
shares AS (
  SELECT station_id, hour(snapshot_ts) AS hour,
         avg(CASE WHEN dock_bikes = 0 THEN 1.0 WHEN dock_bikes IS NOT NULL THEN 0.0 END) AS empty_share,
         avg(CASE WHEN free_bases = 0 THEN 1.0 WHEN free_bases IS NOT NULL THEN 0.0 END) AS full_share
  FROM flat GROUP BY ALL
)
SELECT f.station_id, l.name, f.hour, CASE WHEN net_inflow < 0 THEN 'empty' ELSE 'full' END AS risk,
       departures, arrivals, net_inflow, empty_share, full_share
FROM flow f JOIN shares s ON s.station_id = f.station_id AND s.hour = f.hour
LEFT JOIN latest l ON l.station_id = f.station_id
WHERE (net_inflow < 0 AND empty_share >= {MIN_RISK_SHARE}) OR (net_inflow > 0 AND full_share >= {MIN_RISK_SHARE})
"""
