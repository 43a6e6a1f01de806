"""Outage alerts from snapshots that arrive late and more than once; the snapshots are made up for the tests."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from dockwise.sources.schemas import SNAPSHOT_SCHEMA
from dockwise.streaming.alerts import CHANGE_SCHEMA, read_outage_alerts, start_outage_alerts
from dockwise.streaming.latest import read_snapshot_stream
from dockwise.streaming.versioned import read_all_versions


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2019, 5, 1, hour, minute)


def snapshot(when: datetime, bikes: int | None):
    fields = SNAPSHOT_SCHEMA["stations"].dataType.elementType.names
    values = {"id": 1, "dock_bikes": bikes, "free_bases": 3}
    return when, [tuple(values.get(f) for f in fields)]


def test_late_snapshots_correct_alerts(spark, scratch):
    source, table, checkpoint = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(3))

    def arrive(*snapshots):
        """The alerts after these snapshots; every call restarts the stream."""
        spark.createDataFrame(snapshots, SNAPSHOT_SCHEMA).write.mode("append").parquet(source)
        start_outage_alerts(read_snapshot_stream(spark, source), table, checkpoint).awaitTermination()
        return sorted(tuple(r) for r in read_outage_alerts(spark, table).collect())

    assert read_outage_alerts(spark, table).count() == 0
    assert arrive(snapshot(at(8), 0), snapshot(at(8, 30), 0)) == []
    first = (1, "empty", at(8), at(9, 10))
    assert arrive(snapshot(at(9, 10), 0)) == [first]
    # A repeated snapshot, a later one and one without a count raise nothing more.
    assert arrive(snapshot(at(9, 10), 0), snapshot(at(9, 40), 0), snapshot(at(9, 20), None)) == [first]
    assert read_all_versions(spark, table, CHANGE_SCHEMA).count() == 1
    # There were bikes at 8:40, so the station had not been empty for an hour.
    assert arrive(snapshot(at(8, 40), 2)) == []
    assert arrive(snapshot(at(10, 15), 0), snapshot(at(11), 4)) == [(1, "empty", at(9, 10), at(10, 15))]
