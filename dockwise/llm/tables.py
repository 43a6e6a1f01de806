"""Written intermediate tables and passes over whole texts, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dockwise.session import fresh_path

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
Batches = Iterator[pa.RecordBatch]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a rerun of
    the text pass behind it, and tells Spark the table's size before it picks
    a join.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(rows: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` for rows that hold whole texts.

    Spark's own batches of up to 64 MB exist several times at once, outside
    the heap and in the Python worker.  This sets the session's batch size to
    ``BATCH_BYTES``; a longer text still travels whole.
    """
    rows.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return rows.mapInArrow(function, schema)
