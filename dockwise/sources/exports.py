"""Readers for the service's raw exports under their own field names.

Monthly trip files are headed CSV whose columns may stand in any order and
include a row number; the station feed is one JSON document per line with its
time in ``_id``.  Both give the columns the other jobs work on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockwise.sources.csv import _READ_OPTIONS, CsvHeaderError
from dockwise.sources.schemas import SNAPSHOT_SCHEMA

# One trip per line, so that Spark can split a large file.  Whole lines are parsed, as only then is half a
# record, left by a line break inside a value, known by its missing columns.
_LINE_OPTIONS = _READ_OPTIONS | {"multiLine": "false", "columnPruning": "false"}

# Column of an export file, and the column and type it becomes.
TRIP_COLUMNS = {
    "user_type": "user_type INT",
    "idplug_station": "idplug_station BIGINT",
    "idunplug_station": "idunplug_station BIGINT",
    "unplug_hourTime": "unplug_hourtime STRING",
    "travel_time": "travel_time BIGINT",
    "ageRange": "age_range INT",
}


def read_trip_exports(spark: SparkSession, path: str) -> DataFrame:
    """Trips of all CSV files under ``path``, by column name; further columns are ignored.

    Only the first line of each file is read to learn its columns.  Files with
    the same header are then read together.  A file that lacks a needed column
    raises ``CsvHeaderError``, and a record that is not one whole line fails the
    read.  The files have no trip record ids, so
    ``trip_oid`` is null.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    alike: dict[tuple[str, ...], list[str]] = {}
    for (file,) in files.toLocalIterator():  # one per month and export part
        header = tuple(spark.read.options(**_LINE_OPTIONS).csv(file).columns)
        missing = [c for c in TRIP_COLUMNS if c not in header]
        if missing:
            raise CsvHeaderError(f"{file} lacks {', '.join(missing)}")
        alike.setdefault(header, []).append(file)
    casts = [f"CAST(`{c}` AS {to.split()[1]}) AS {to.split()[0]}" for c, to in TRIP_COLUMNS.items()]
    trips = spark.createDataFrame([], "trip_oid STRING, " + ", ".join(TRIP_COLUMNS.values()))
    for header, own in alike.items():
        names = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = spark.read.options(**_LINE_OPTIONS).schema(names).csv(own)
        trips = trips.unionByName(rows.selectExpr("CAST(NULL AS STRING) AS trip_oid", *casts))
    return trips


def read_station_feed(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots of a feed of one JSON document per line; a document that cannot be read fails the job."""
    fields = T.StructType([T.StructField("_id", T.StringType()), SNAPSHOT_SCHEMA["stations"]])
    feed = spark.read.schema(fields).option("mode", "FAILFAST").json(path)
    return feed.selectExpr("CAST(_id AS TIMESTAMP_NTZ) AS snapshot_ts", "stations")
