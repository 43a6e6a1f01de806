"""Station traffic kept current while trip records stream in.

Every arriving extract row is cleaned as in the batch job, with no
watermark: a trip whose time lies in an earlier month still counts, and
repeated rows count as often as they arrive.  The state is one row of raw
counts per station, so the complete result is written as a new version
each micro-batch.  The checkpoint records which input files were read and
the counts so far, so a stopped job restarts without losing or double
counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwise.plans.trips import EVENT_SERIES, clean_trips, station_event_counts, traffic_from_counts
from dockwise.sources.schemas import TRIP_EXTRACT_SCHEMA
from dockwise.streaming.versioned import read_latest_version, write_version

COUNT_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType())] + [T.StructField(c, T.LongType()) for c in EVENT_SERIES]
)


def read_extract_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Extract rows arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(TRIP_EXTRACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_station_traffic_stream(extract_stream: DataFrame, table_root: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the job; with ``available_now`` it stops once the arrived files are read."""
    counts = station_event_counts(clean_trips(extract_stream))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_version(df, table_root, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_station_traffic(spark: SparkSession, table_root: str) -> DataFrame:
    """Current station traffic, with the batch job's null rules and totals."""
    return traffic_from_counts(read_latest_version(spark, table_root, COUNT_SCHEMA))
