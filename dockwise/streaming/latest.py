"""The newest-snapshot station list kept current while snapshots stream in.

The stream keeps a single aggregate: the greatest snapshot time seen and
that snapshot's station list (``max_by``).  A late snapshot older than one
already seen, or a repeated delivery, leaves it unchanged.  Each
micro-batch flattens the current snapshot into the station table and writes
it as a new version; the checkpoint makes restarts neither lose nor repeat
snapshots.  The state is one snapshot's list, bounded by the fleet size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwise.plans.stations import STATION_COLUMNS, STATION_SCHEMA, flatten_snapshots
from dockwise.sources.schemas import SNAPSHOT_SCHEMA
from dockwise.streaming.versioned import read_latest_version, write_version


def read_snapshot_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Snapshot rows arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def newest_snapshot_state(snapshot_stream: DataFrame) -> DataFrame:
    """One row: the newest snapshot time and its station list so far."""
    listed = snapshot_stream.where(F.exists(F.col("stations")["id"], lambda i: i.isNotNull()))
    return listed.groupBy().agg(
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.max_by("stations", "snapshot_ts").alias("stations"),
    )


def _write_station_version(newest: DataFrame, table_root: str, batch_id: int) -> None:
    write_version(flatten_snapshots(newest).select(*STATION_COLUMNS), table_root, batch_id)


def start_latest_stations_stream(snapshot_stream: DataFrame, table_root: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    writer = (
        newest_snapshot_state(snapshot_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_station_version(df, table_root, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_station_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current station table."""
    return read_latest_version(spark, table_root, STATION_SCHEMA)
