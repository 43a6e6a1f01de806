"""Invariants over the sample tables: totals add up and partitioning changes nothing."""

from __future__ import annotations

import math
import os

from dockwise.plans import  stations, trips
from dockwise.sources import tables


def test_repartitioned_input_gives_the_same_traffic_and_stations(spark, data_root):
    folder = os.path.join(data_root, "odd")
    ext = tables.trip_extracts(spark, folder)
    base = sorted(trips.station_traffic(trips.clean_trips(ext)).collect())
    for parts in (1, 7):
        assert sorted(trips.station_traffic(trips.clean_trips(ext.repartition(parts))).collect()) == base
    snaps = tables.station_snapshots(spark, folder)
    shapes = tables.district_shapes(spark, folder)
    located = sorted(stations.located_stations(snaps, shapes).collect())
    assert sorted(stations.located_stations(snaps.repartition(5), shapes.repartition(3)).collect()) == located


def test_flat_snapshots_land_in_their_day_folders(spark, data_root):
    from dockwise.session import fresh_path

    folder = os.path.join(data_root, "odd")
    snapshots = tables.station_snapshots(spark, folder)
    path = fresh_path(spark, "flat_snapshots_test")
    stations.write_flat_snapshots(snapshots, path)
    written = spark.read.parquet(path)
    assert written.where("to_date(snapshot_ts) != snapshot_day").count() == 0
    assert sorted(stations.read_flat_snapshots(spark, path).collect()) == sorted(stations.flatten_snapshots(snapshots).collect())
