"""Outages, dated station versions and idle stations on readings made up for the tests."""

from __future__ import annotations

from datetime import datetime

from dockwise.plans.station_activity import rebalancing_watchlist
from dockwise.plans.station_history import station_history, station_outages
from dockwise.plans.stations import idle_stations
from dockwise.plans.trips import station_traffic


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2019, 5, 1, hour, minute)


def test_outages(spark):
    rows = [(1, at(8), 0, 5), (1, at(9), None, 0), (1, at(10), 0, 3), (1, at(10, 30), 2, 0), (2, at(8), 4, 4), (2, at(9), 0, 0)]
    readings = spark.createDataFrame(rows, "station_id bigint, snapshot_ts timestamp_ntz, dock_bikes int, free_bases int")
    assert sorted(map(tuple, station_outages(readings).collect()), key=lambda r: r[:3]) == [
        (1, "empty", at(8), at(10, 30), 2, 150.0),
        (1, "full", at(9), at(10), 1, 60.0),
        (1, "full", at(10, 30), None, 1, None),
        (2, "empty", at(9), None, 1, None),
        (2, "full", at(9), None, 1, None),
    ]


def test_versions_return_and_compare_nulls(spark):
    rows = [(1, at(8), "a", 10), (1, at(9), "a", 10), (1, at(10), None, 10), (1, at(11), None, 10), (1, at(12), "a", 10)]
    readings = spark.createDataFrame(rows, "station_id bigint, snapshot_ts timestamp_ntz, name string, total_bases int")
    found = station_history(readings.selectExpr("*", "'1' AS number", "CAST(NULL AS STRING) AS address")).orderBy("version")
    assert [(r["version"], r["name"], r["valid_from"], r["valid_to"], r["last_seen"]) for r in found.collect()] == [
        (1, "a", at(8), at(10), at(9)),
        (2, None, at(10), at(12), at(11)),
        (3, "a", at(12), None, at(12)),
    ]


def test_watchlist_needs_both_signs(spark):
    flow = spark.createDataFrame(
        [(1, 8, 5, 2, -3), (1, 9, 2, 5, 3), (2, 8, 5, 2, -3), (3, 8, 1, 1, 0)],
        "station_id bigint, hour int, departures bigint, arrivals bigint, net_inflow bigint",
    )
    readings = spark.createDataFrame(
        [(1, at(8), 0, 9), (1, at(8, 30), 1, None), (1, at(9), 0, 9), (2, at(8), 3, 0), (3, at(8), 0, 0)],
        "station_id bigint, snapshot_ts timestamp_ntz, dock_bikes int, free_bases int",
    )
    names = spark.createDataFrame([(2, "b")], "station_id bigint, name string")
    found = rebalancing_watchlist(flow, readings, names, min_share=0.5).collect()
    assert list(map(tuple, found)) == [(1, None, 8, "empty", 5, 2, -3, 0.5, 0.0)]


def test_stations_without_annual_departures_are_idle(spark):
    listed = spark.createDataFrame([(1,), (2,), (3,), (4,)], "station_id bigint")
    # 1 has an annual member's departure, 2 only an arrival, 3 only an occasional rider's departure.
    trips = spark.createDataFrame([(1, 1, 2), (2, 3, 1)], "user_type int, origin_id bigint, dest_id bigint")
    assert sorted(r[0] for r in idle_stations(listed, station_traffic(trips)).collect()) == [2, 3, 4]
