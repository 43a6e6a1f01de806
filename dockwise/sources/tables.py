"""Readers for the service's raw tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.session import table_path
from dockwise.sources import schemas


def read_trip_extracts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Trip extract rows, one per exported trip (copies included).

    ``fmt`` is ``parquet`` for the converted extracts or ``json`` for the
    service's one-document-per-line export files.
    """
    return spark.read.schema(schemas.TRIP_EXTRACT_SCHEMA).format(fmt).load(path)


def read_station_snapshots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Station feed snapshots with the nested station list, as delivered."""
    return spark.read.schema(schemas.SNAPSHOT_SCHEMA).format(fmt).load(path)


def read_district_shapes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """District polygons with their GeoJSON geometry text."""
    return spark.read.schema(schemas.DISTRICT_SHAPE_SCHEMA).format(fmt).load(path)


def trip_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_extracts(spark, table_path(data_dir, "trip_extracts"))


def station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_station_snapshots(spark, table_path(data_dir, "station_snapshots"))


def district_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_district_shapes(spark, table_path(data_dir, "district_shapes"))


def annual_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "annual_sheet"))


def occasional_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "occasional_sheet"))


def usage_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "usage_sheet"))
