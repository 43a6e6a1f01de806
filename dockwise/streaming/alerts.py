"""Alerts for stations that stand empty or full for too long, while snapshots stream in.

The state of each station and problem is its readings so far, 9 bytes each, as a
snapshot may arrive at any time later and split or join outages.  Every
micro-batch writes what it changed: alerts raised, and earlier ones that a late
snapshot disproved.  The alerts in force follow from these changes, and a
restart repeats none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dockwise.plans.station_history import STATION_OUTAGES_SQL, problem_readings
from dockwise.plans.stations import INGEST_STATION_SNAPSHOTS_SQL, unpack_snapshots
from dockwise.streaming.versioned import read_all_versions, write_version

WAIT_MINUTES = 60
ALERT = ["station_id", "problem", "started_at", "alert_at"]
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("problem", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("alert_at", T.TimestampNTZType()),
        T.StructField("raised", T.BooleanType()),
    ]
)


def due_alerts(times: np.ndarray, shown: np.ndarray, wait: int) -> set[tuple[int, int]]:
    """(start, first reading at least ``wait`` later) of each run of ``shown`` that lasts so long; times ascend."""
    starts = shown & ~np.r_[False, shown[:-1]]
    run = np.cumsum(starts) - 1
    late = np.flatnonzero(shown)
    late = late[times[late] - times[starts][run[late]] >= wait]
    runs, first = np.unique(run[late], return_index=True)
    return set(zip(times[starts][runs].tolist(), times[late[first]].tolist()))


def update_alerts(key: tuple, arriving: Iterator[pd.DataFrame], state: GroupState, wait: int) -> Iterator[pd.DataFrame]:
    """Add a station's new readings to its state, and return the alerts that this raises or withdraws."""
    times, shown = (np.frombuffer(b, t) for b, t in zip(state.get if state.exists else (b"", b""), (np.int64, np.bool_)))
    before = due_alerts(times, shown, wait)
    new = pd.concat(arriving)
    times, kept = np.unique(np.r_[times, new["snapshot_ts"].to_numpy("datetime64[us]").astype(np.int64)], return_index=True)
    shown = np.r_[shown, new["shown"].to_numpy(np.bool_)][kept]
    state.update((times.tobytes(), shown.tobytes()))
    now = due_alerts(times, shown, wait)
    changes = [(*a, True) for a in sorted(now - before)] + [(*a, False) for a in sorted(before - now)]
    if not changes:
        return
    out = pd.DataFrame(changes, columns=["started_at", "alert_at", "raised"])
    for column in ("started_at", "alert_at"):
        out[column] = out[column].to_numpy(np.int64).astype("datetime64[us]")
    out.insert(0, "station_id", key[0])
    out.insert(1, "problem", key[1])
    yield out


def alert_changes(snapshot_stream: DataFrame, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """Alerts raised and withdrawn as the snapshots of ``snapshot_stream`` arrive."""
    return (
        problem_readings(unpack_snapshots(snapshot_stream))
        .groupBy("station_id", "problem")
        .applyInPandasWithState(
            partial(update_alerts, wait=wait_minutes * 60_000_000),
            CHANGE_SCHEMA,
            "times binary, shown binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def start_outage_alerts(snapshot_stream: DataFrame, table_root: str, checkpoint: str,
                        wait_minutes: int = WAIT_MINUTES, available_now: bool = True) -> StreamingQuery:
    writer = (
        alert_changes(snapshot_stream, wait_minutes)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_version(df, table_root, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outage_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """The alerts in force: raised, and not withdrawn since."""
    changes = read_all_versions(spark, table_root, CHANGE_SCHEMA)
    return changes.groupBy(*ALERT).agg(F.max_by("raised", "batch").alias("raised")).where("raised").select(*ALERT)


# Reference SQL (DuckDB, over views named as the input tables).
OUTAGE_ALERTS_SQL = f"""
WITH flat AS ({INGEST_STATION_SNAPSHOTS_SQL})
SELECT o.station_id, problem, started_at, min(snapshot_ts) AS alert_at
FROM ({STATION_OUTAGES_SQL}) o JOIN flat f ON f.station_id = o.station_id
 AND snapshot_ts >= started_at + INTERVAL {WAIT_MINUTES} MINUTE AND (ended_at IS NULL OR snapshot_ts < ended_at)
WHERE CASE problem WHEN 'empty' THEN dock_bikes ELSE free_bases END = 0
GROUP BY o.station_id, problem, started_at
"""
