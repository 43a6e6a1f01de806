"""A table kept current by a stream, one complete version per micro-batch.

The streaming jobs here aggregate to results bounded by the number of
stations, so each micro-batch writes the whole current result as a new
version instead of changing files in place.  A version is recorded under
``finished`` only after all its rows are written; readers look up the newest
record and open that version's folder alone.  A batch that stops half-way
leaves rows no reader sees, and its replay writes and records the version
again.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.session import if_written

FINISHED_SCHEMA = "batch bigint, attempt string"


def version_path(root: str, batch_id: int, attempt: str) -> str:
    return f"{root}/versions/batch={int(batch_id)}/attempt={attempt}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the version of micro-batch ``batch_id`` under ``root``, then record it."""
    attempt = uuid.uuid4().hex
    df.write.parquet(version_path(root, batch_id, attempt))
    record = df.sparkSession.range(1).select(F.lit(int(batch_id)).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt"))
    record.coalesce(1).write.mode("append").json(f"{root}/finished")


def read_latest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest finished version; empty when there is none."""
    finished = if_written(lambda: spark.read.schema(FINISHED_SCHEMA).json(f"{root}/finished"))
    newest = finished and finished.agg(F.max(F.struct("batch", "attempt")).alias("v")).first()["v"]
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, newest["batch"], newest["attempt"]))


def read_all_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every finished version with their ``batch``, for streams that write only what changed."""
    own = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    finished = if_written(lambda: spark.read.schema(FINISHED_SCHEMA).json(f"{root}/finished"))
    if finished is None:
        return spark.createDataFrame([], own).drop("attempt")
    # A replayed batch is recorded twice; both attempts hold the same rows.
    last = finished.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return spark.read.schema(own).parquet(f"{root}/versions").join(last, ["batch", "attempt"], "left_semi").drop("attempt")
