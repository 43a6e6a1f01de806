"""Streaming jobs: late, repeated and restarted deliveries."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import types as T

from dockwise.plans import stations, trips
from dockwise.sources.schemas import FEED_STATION_SCHEMA, SNAPSHOT_SCHEMA, TRIP_EXTRACT_SCHEMA
from dockwise.streaming import latest, traffic, versioned


def _dirs(scratch, *names):
    return [os.path.join(scratch, f"{n}-{uuid.uuid4().hex}") for n in names]


def test_traffic_stream_equals_batch_after_restarts(spark, scratch):
    source, table, ckpt = _dirs(scratch, "src", "table", "ckpt")
    rows = [
        ("a", "u", 1, 1, 2, 1, "2019-03-01 08:00:00", 60, 1, 1, "", "f1"),
        ("a", "u", 1, 1, 2, 1, "2019-03-01 08:00:00", 60, 1, 1, "", "f1"),
        ("b", "u", 2, 1, 1, 1, "2019-02-28 08:00:00", 60, 2, 1, "", "f2"),
        ("c", "u", 3, 1, 1, 1, "2019-03-02 08:00:00", 60, 1, 1, "", "f2"),
        ("d", "u", 1, 1, 1, 1, "2018-11-29 23:00:00", 60, 3, 1, "", "f3"),
        ("e", "u", 2008, 1, 1, 1, "2019-03-02 08:00:00", 60, 1, 1, "", "f3"),
    ]
    ext = spark.createDataFrame(rows, TRIP_EXTRACT_SCHEMA)
    assert traffic.read_station_traffic(spark, table).count() == 0
    for n, f in enumerate(["f3", "f1", "f2"]):
        ext.where(ext.source_file == f).write.parquet(f"{source}/delivery={n}")
        stream = traffic.read_extract_stream(spark, source, files_per_batch=1)
        traffic.start_station_traffic_stream(stream, table, ckpt).awaitTermination()
    got = traffic.read_station_traffic(spark, table)
    assert sorted(got.collect()) == sorted(trips.station_traffic(trips.clean_trips(ext)).collect())


def _station(i, name):
    return (i, str(i), name, "Calle", 20, 1, 1, 0, 1, 1, 0, "40.4", "-3.7")


def test_latest_stream_ignores_late_and_repeated_snapshots(spark, scratch):
    source, table, ckpt = _dirs(scratch, "src", "table", "ckpt")
    new = (dt.datetime(2019, 6, 2), [_station(1, "new"), _station(2, "new")])
    old = (dt.datetime(2019, 6, 1), [_station(1, "old"), _station(3, "old")])
    deliveries = [[new], [old], [new, new]]
    for n, rows in enumerate(deliveries):
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(f"{source}/delivery={n}")
        stream = latest.read_snapshot_stream(spark, source, files_per_batch=1)
        latest.start_latest_stations_stream(stream, table, ckpt).awaitTermination()
        got = sorted((r.station_id, r.name) for r in latest.read_latest_station_table(spark, table).collect())
        assert got == [(1, "new"), (2, "new")]
    batch = spark.createDataFrame([new, old, new], SNAPSHOT_SCHEMA)
    assert sorted(latest.read_latest_station_table(spark, table).collect()) == sorted(
        stations.latest_stations(batch).collect())
    assert T.StructType(FEED_STATION_SCHEMA.fields)


def test_unfinished_version_is_not_read(spark, scratch):
    (table,) = _dirs(scratch, "table")
    schema = T.StructType([T.StructField("id", T.LongType())])
    versioned.write_version(spark.range(10), table, 4)
    # What a stopped write of a newer batch leaves behind: some rows, no record.
    spark.range(3).write.parquet(versioned.version_path(table, 5, "zzzz"))
    assert versioned.read_latest_version(spark, table, schema).count() == 10
    versioned.write_version(spark.range(7), table, 5)
    assert versioned.read_latest_version(spark, table, schema).count() == 7
