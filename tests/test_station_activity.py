"""Hand-computed cases for hourly station flow, dock occupancy and duration quartiles."""

from __future__ import annotations

import datetime as dt

import pytest

from dockwise.plans import station_activity

TRIPS = "trip_oid string, user_type int, origin_id bigint, dest_id bigint, travel_time bigint, hour int"
LOCATED = "station_id bigint, district string"
FLAT = "snapshot_ts timestamp_ntz, station_id bigint, dock_bikes int, free_bases int"


def test_round_trip_counts_both_ends_in_departure_hour(spark):
    t = spark.createDataFrame(
        [
            ("a", 1, 1, 1, 300, 8),   # round trip at station 1
            ("b", 2, 1, 2, 600, 8),
            ("c", 3, 2, 1, 900, 9),
            ("d", 0, 1, 2, 60, 8),    # unknown user type: not counted
            ("e", 1, 2, 2, None, 9),  # duration does not matter here
        ],
        TRIPS,
    )
    got = {(r.station_id, r.hour): (r.departures, r.arrivals, r.net_inflow)
           for r in station_activity.hourly_station_flow(t).collect()}
    assert got == {
        (1, 8): (2, 1, -1),
        (2, 8): (0, 1, 1),
        (2, 9): (2, 1, -1),
        (1, 9): (0, 1, 1),
    }


def test_occupancy_skips_unknown_counts_and_empty_docks(spark):
    ts = [dt.datetime(2019, 6, 1, h) for h in range(5)]
    flat = spark.createDataFrame(
        [
            (ts[0], 7, 0, 10),      # empty
            (ts[1], 7, 10, 0),      # full
            (ts[2], 7, 5, 5),
            (ts[3], 7, None, 4),    # unknown bike count: not a report
            (ts[4], 7, 0, 0),       # no usable dock: a report without occupancy
            (ts[0], 8, -1, 3),      # negative count: not a report
        ],
        FLAT,
    )
    rows = station_activity.station_occupancy(flat).collect()
    assert [r.station_id for r in rows] == [7]
    r = rows[0]
    assert r.reports == 4
    assert (r.first_report, r.last_report) == (ts[0], ts[4])
    assert r.mean_dock_bikes == pytest.approx(15 / 4)
    assert r.mean_free_bases == pytest.approx(15 / 4)
    assert r.mean_occupancy == pytest.approx((0 + 1 + 0.5) / 3)
    assert r.empty_share == pytest.approx(2 / 4)
    assert r.full_share == pytest.approx(2 / 4)


def test_dock_readings_drop_copies_and_elements_without_id(spark):
    from dockwise.sources.schemas import SNAPSHOT_SCHEMA

    fields = [f.name for f in SNAPSHOT_SCHEMA["stations"].dataType.elementType.fields]

    def station(sid, bikes, free):
        values = {"id": sid, "dock_bikes": bikes, "free_bases": free}
        return tuple(values.get(f) for f in fields)

    ts = dt.datetime(2019, 6, 1, 8)
    one = (ts, [station(1, 3, 7), station(None, 9, 9), station(2, 0, 12)])
    snaps = spark.createDataFrame([one, one], SNAPSHOT_SCHEMA)  # the same snapshot delivered twice
    got = sorted(tuple(r) for r in station_activity.dock_reports(snaps).collect())
    assert got == [(ts, 1, 3, 7), (ts, 2, 0, 12)]


def test_hourly_occupancy_splits_by_snapshot_hour(spark):
    flat = spark.createDataFrame(
        [
            (dt.datetime(2019, 6, 1, 8, 0), 7, 0, 10),
            (dt.datetime(2019, 6, 2, 8, 30), 7, 5, 5),
            (dt.datetime(2019, 6, 1, 18, 0), 7, 10, 0),
        ],
        FLAT,
    )
    got = {r.hour: r for r in station_activity.hourly_occupancy(flat).collect()}
    assert set(got) == {8, 18}
    assert got[8].reports == 2 and got[8].mean_occupancy == pytest.approx(0.25)
    assert got[8].empty_share == pytest.approx(0.5)
    assert got[18].full_share == pytest.approx(1.0)
