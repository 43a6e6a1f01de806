"""Extract and feed files as JSON lines give the same tables as Parquet."""

from __future__ import annotations

import os
import uuid

from dockwise.plans import stations, trips
from dockwise.sources import tables


def test_json_lines_read_like_parquet(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    ext = tables.trip_extracts(spark, folder)
    snaps = tables.station_snapshots(spark, folder)
    ext_json = os.path.join(scratch, f"extracts-{uuid.uuid4().hex}")
    snap_json = os.path.join(scratch, f"feed-{uuid.uuid4().hex}")
    ext.write.json(ext_json)
    snaps.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(snap_json)
    ext2 = tables.read_trip_extracts(spark, ext_json, fmt="json")
    snaps2 = tables.read_station_snapshots(spark, snap_json, fmt="json")
    assert sorted(trips.clean_trips(ext2).collect()) == sorted(trips.clean_trips(ext).collect())
    assert sorted(stations.latest_stations(snaps2).collect()) == sorted(stations.latest_stations(snaps).collect())
