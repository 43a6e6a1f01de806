"""Where riders live and where they set off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans.stations import LOCATED_STATIONS_SQL, run_located_stations
from dockwise.plans.trips import CLEAN_TRIPS_SQL, quarantine_reason_sql
from dockwise.sources import tables


def rider_catchment(extracts: DataFrame, located: DataFrame) -> DataFrame:
    """Riders and trips per home postcode and district of departure.

    Counts the extract rows that trip cleaning keeps.  A postcode is exactly
    five digits once spaces around it are gone; anything else is unknown
    (null), and so is the district of a station outside every district.
    ``riders`` counts riders by day, and trips exported twice count once.
    Spark removes repeats by rider and by trip first, so a postcode or
    district with most of the trips is spread over all tasks.
    """
    postcode = "CASE WHEN length(trim(zip_code)) = 5 AND trim(zip_code) RLIKE '^[0-9]{5}$' THEN trim(zip_code) END"
    trips = extracts.where(f"{quarantine_reason_sql()} IS NULL").selectExpr(
        f"{postcode} AS postcode", "idunplug_station AS station_id", "user_day_code", "trip_oid"
    )
    return (
        trips.join(located.select("station_id", "district"), "station_id", "left")
        .groupBy("postcode", "district")
        .agg(F.count_distinct("user_day_code").alias("riders"), F.count_distinct("trip_oid").alias("trips"))
    )


def run_rider_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station list is written first, so Spark knows its size when it picks the join."""
    return rider_catchment(tables.trip_extracts(spark, data_dir), run_located_stations(spark, data_dir))


# Reference SQL (DuckDB, over views named as the input tables).
RIDER_CATCHMENT_SQL = f"""
WITH kept AS (SELECT DISTINCT trip_oid FROM ({CLEAN_TRIPS_SQL})), located AS ({LOCATED_STATIONS_SQL})
SELECT CASE WHEN regexp_full_match(trim(zip_code, ' '), '[0-9]{{5}}') THEN trim(zip_code, ' ') END AS postcode, l.district,
       count(DISTINCT user_day_code) AS riders, count(DISTINCT e.trip_oid) AS trips
FROM trip_extracts e SEMI JOIN kept USING (trip_oid) LEFT JOIN located l ON l.station_id = e.idunplug_station
GROUP BY ALL
"""
