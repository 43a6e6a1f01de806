"""The nightly batch: from the raw inputs to the prepared tables, and from those to every report.

Both jobs publish what they write at once (``publishing``), so a report never
mixes tables of two runs, and a failed run leaves the earlier ones in use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans import flows, ledger, ridership, station_reports, stations, trips
from dockwise.plans.publishing import Edition, published
from dockwise.session import fresh_path
from dockwise.sources import tables

PREPARED = ("located_stations", "clean_trips", "station_profile", "daily_ledger")


def refresh_prepared_tables(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Rebuild and publish the located stations, cleaned trips, station profile and daily ledger.

    The profile is built from the cleaned trips and stations as written, so the
    extracts are read once.  Returns one row per table with its number of rows,
    and of rows with a null.
    """
    edition = Edition(spark, root)
    located = edition.write("located_stations", stations.located(spark, data_dir), stations.write_station_table)
    cleaned = edition.write("clean_trips", trips.cleaned(spark, data_dir), trips.write_clean_trips)
    profile = stations.station_profile(
        trips.station_traffic(trips.read_clean_trips(spark, cleaned)),
        stations.read_station_table(spark, located, stations.LOCATED_SCHEMA),
    )
    edition.write("station_profile", profile, stations.write_station_profile)
    edition.write("daily_ledger", ledger.ledger(spark, data_dir), ledger.write_daily_ledger)
    return edition.publish()


def prepared_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four prepared tables of the newest edition."""
    path = published(spark, root, PREPARED)
    return {
        "located_stations": stations.read_station_table(spark, path["located_stations"], stations.LOCATED_SCHEMA),
        "clean_trips": trips.read_clean_trips(spark, path["clean_trips"]),
        "station_profile": stations.read_station_profile(spark, path["station_profile"]),
        "daily_ledger": ledger.read_daily_ledger(spark, path["daily_ledger"]),
    }


# Each report by the prepared table it starts from, with the columns that name a row.
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], list[str]]] = {
    "district_capacity": ("station_profile", station_reports.district_capacity, ["district"]),
    "central_stations": ("station_profile", station_reports.central_stations, ["station_id"]),
    "top_stations": ("station_profile", station_reports.top_stations, ["position"]),
    "age_share_known": ("clean_trips", ridership.age_share_known, ["age_range"]),
    "age_share_all": ("clean_trips", ridership.age_share_all, ["age_range"]),
    "mean_trip_minutes": ("clean_trips", ridership.mean_trip_minutes, ["user_type"]),
    "user_type_share": ("clean_trips", ridership.user_type_share, ["user_type"]),
    "trips_by_month": ("clean_trips", ridership.trips_by_month, ["user_type", "month_position"]),
    "trips_by_weekday": ("clean_trips", ridership.trips_by_weekday, ["weekday", "user_type"]),
    "trips_by_hour": ("clean_trips", ridership.trips_by_hour, ["hour", "user_type"]),
    "flow_nodes": ("flows", flows.flow_nodes, ["node_id"]),
    "flow_links": ("flows", lambda f: flows.flow_links(f, flows.flow_nodes(f)), ["origin_district", "dest_district"]),
    "district_outflow": ("flows", flows.district_outflow, ["origin_district"]),
    "ranked_flows": ("flows", flows.ranked_flows, ["position"]),
    "annual_signups_by_month": ("daily_ledger", ledger.annual_signups_by_month, ["month_start", "series"]),
    "annual_signups_by_year": ("daily_ledger", ledger.annual_signups_by_year, ["year"]),
    "occasional_signups_by_month": ("daily_ledger", ledger.occasional_signups_by_month, ["month_start", "series"]),
    "occasional_signups_by_year": ("daily_ledger", ledger.occasional_signups_by_year, ["year"]),
    "usage_month_series": ("daily_ledger", ledger.usage_month_series, ["year", "month", "label", "series"]),
    "usage_by_month": ("daily_ledger", ledger.usage_by_month, ["year", "month"]),
    "usage_by_year": ("daily_ledger", ledger.usage_by_year, ["year", "series"]),
    "usage_by_weekday": ("daily_ledger", ledger.usage_by_weekday, ["weekday", "series"]),
}


def figures(report: str, rows: DataFrame, key: list[str]) -> DataFrame | None:
    """Every number of a report as (report, row_key, measure, value); None if it has only text beside its key."""
    numbers = [c for c, kind in rows.dtypes if c not in key and kind in ("int", "bigint", "double")]
    if not numbers:
        return None
    name = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in key])
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return rows.select(F.lit(report).alias("report"), name.alias("row_key"), F.inline(pairs))


def publish_reports(spark: SparkSession, prepared: dict[str, DataFrame], root: str, user_type: int = flows.OCCASIONAL) -> DataFrame:
    """Write every report as a table of its own, publish all at once, and return their figures as one list.

    Flows between districts are counted once for the four reports that use them.
    """
    located = prepared["located_stations"]
    between = flows.flows_between(prepared["clean_trips"], located, located.count(), user_type).checkpoint()
    edition, listed = Edition(spark, root), None
    for report, (source, build, key) in REPORTS.items():
        rows = build(between if source == "flows" else prepared[source])
        path = edition.write(report, rows, lambda df, path: df.write.parquet(path))
        found = figures(report, spark.read.schema(rows.schema).parquet(path), key)
        listed = found if listed is None else listed.union(found) if found is not None else listed
    edition.publish()
    return listed


def run_refresh_prepared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_prepared_tables(spark, data_dir, fresh_path(spark, "prepared"))


def run_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the tables, then publish the whole batch report from them."""
    root = fresh_path(spark, "prepared")
    refresh_prepared_tables(spark, data_dir, root)
    return publish_reports(spark, prepared_tables(spark, root), fresh_path(spark, "reports"))


# Reference SQL (DuckDB, over views named as the input tables).
def _counted(name: str, columns: list[str], sql: str) -> str:
    incomplete = " OR ".join(f"{c} IS NULL" for c in columns)
    return f"""SELECT '{name}' AS table_name, count(*) AS "rows", count(*) FILTER (WHERE {incomplete}) AS incomplete_rows FROM ({sql})"""


REFRESH_PREPARED_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _counted("located_stations", stations.LOCATED_SCHEMA.names, stations.LOCATED_STATIONS_SQL),
        _counted("clean_trips", trips.CLEAN_TRIP_COLUMNS, trips.CLEAN_TRIPS_SQL),
        _counted("station_profile", stations.PROFILE_COLUMNS, stations.STATION_PROFILE_SQL),
        _counted("daily_ledger", ledger.LEDGER_COLUMNS, ledger.DAILY_LEDGER_SQL),
    ]
)
