"""Incremental loading of arriving extract files into the cleaned trip table.

Each load writes the cleaned rows of the files it has not seen before into
the trip table, partitioned by year, month and a fresh load id, and then
records ``(source_file, load_id)`` in a load log.  Readers take only the
rows of logged loads.  So a file offered again is skipped, and a load that
stops after writing rows but before logging them leaves rows that no reader
sees; the rerun writes the file again under a new load id.  Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.operators.joins import MAX_BROADCAST_ROWS
from dockwise.plans.trips import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, clean_trips
from dockwise.session import if_written

LOG_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("load_id", T.StringType())]
)
TABLE_SCHEMA = T.StructType([*CLEAN_TRIP_SCHEMA.fields, T.StructField("load_id", T.StringType())])


def load_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Committed loads: one row per loaded source file."""
    log = if_written(lambda: spark.read.schema(LOG_SCHEMA).json(log_path))
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def stage_files(arriving: DataFrame, files: list[str], table_path: str) -> str:
    """Write the cleaned rows of ``files`` under a new load id; return the id.

    The rows stay invisible to readers until ``commit_load`` logs them.
    """
    load_id = uuid.uuid4().hex
    rows = clean_trips(arriving.where(F.col("source_file").isin(*files)))
    rows.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy(
        "year", "month", "load_id"
    ).parquet(table_path)
    return load_id


def commit_load(spark: SparkSession, log_path: str, files: list[str], load_id: str) -> None:
    """Record that ``files`` are loaded under ``load_id`` (one small log file)."""
    spark.createDataFrame([(f, load_id) for f in files], LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).json(log_path)


def load_extract_files(spark: SparkSession, arriving: DataFrame, table_path: str, log_path: str) -> list[str]:
    """Load the files of ``arriving`` that are not loaded yet; return their names.

    ``arriving`` holds raw extract rows of one or more files, identified by
    ``source_file``; only the names of new files reach the driver.
    """
    offered = arriving.select("source_file").distinct()
    new = sorted(r.source_file for r in offered.join(load_log(spark, log_path), "source_file", "left_anti").collect())
    if new:
        load_id = stage_files(arriving, new, table_path)
        commit_load(spark, log_path, new, load_id)
    return new


def read_loaded_trips(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The cleaned trip table as committed: rows of logged loads only.

    The semi-join on the ``load_id`` partition column lets Spark prune the
    partitions of unlogged loads.  The log gains one id per load run; the
    ids are counted (a read of the small log) and broadcast only within the
    lookup bound, otherwise the semi-join shuffles.
    """
    committed = load_log(spark, log_path).select("load_id").distinct()
    table = if_written(lambda: spark.read.schema(TABLE_SCHEMA).parquet(table_path))
    if table is None:
        return spark.createDataFrame([], CLEAN_TRIP_SCHEMA)
    side = F.broadcast(committed) if committed.count() <= MAX_BROADCAST_ROWS else committed
    return table.join(side, "load_id", "left_semi").select(*CLEAN_TRIP_COLUMNS)
