"""Docks that riders pass over, on uses made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from dockwise.plans import docks
from dockwise.plans.docks import dock_uses, silent_docks
from dockwise.sources.schemas import TRIP_EXTRACT_SCHEMA

START = datetime(2019, 5, 1)


def at(minute: int) -> datetime:
    return START + timedelta(minutes=minute)


@pytest.mark.parametrize("bound", [200_000, 0])
def test_docks_passed_over(spark, monkeypatch, bound):
    monkeypatch.setattr(docks, "MAX_BROADCAST_ROWS", bound)
    # Station 1: dock 1 is used to the end, dock 2 last at minute 5, dock 3 never, and dock 9 is not listed.
    uses = [(at(m), 1, 1) for m in range(20)] + [(at(5), 1, 2), (at(30), 1, 9)]
    # Station 2 has one dock, and station 3 no uses at all.
    uses += [(at(1), 2, 1)]
    stations = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, None), (5, 0)], "station_id bigint, total_bases int")
    found = silent_docks(spark.createDataFrame(uses, "used_at timestamp_ntz, station_id bigint, dock int"), stations, 0.01)
    # 15 uses passed over dock 2: (2/3) ** 15 = 0.002; 22 passed over dock 3.
    assert sorted(map(tuple, found.collect())) == [(1, 2, 3, at(5), 15), (1, 3, 3, None, 22)]


def test_uses_count_copies_once_and_leave_out_unknown_docks(spark):
    trip = ("a", "u", 1, 4, 2, None, "2019-05-01 08:00:00", 60, 1, 1, "", "f")
    workshop = ("b", "u", 2008, 1, 2, 1, "2019-05-01 08:00:00", 60, 1, 1, "", "f")
    uses = dock_uses(spark.createDataFrame([trip, trip, workshop], TRIP_EXTRACT_SCHEMA))
    assert [(r["station_id"], r["dock"]) for r in uses.collect()] == [(1, 4)]
