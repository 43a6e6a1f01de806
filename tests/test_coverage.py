"""Hand-computed cases for the daily ride coverage and the weekday-hour matrix."""

from __future__ import annotations

import datetime as dt

import pytest

from dockwise.plans import coverage
from dockwise.plans.trips import UNPLUG_TS_SQL
from dockwise.sources.schemas import TRIP_EXTRACT_SCHEMA

TRIPS = "trip_oid string, user_type int, unplug_ts timestamp_ntz, weekday int, hour int"
USAGE = "day date, rides_annual bigint, rides_occasional bigint"


def _at(day: int, hour: int = 8) -> dt.datetime:
    return dt.datetime(2019, 3, day, hour)


def test_copies_count_once_and_missing_or_zero_rides_give_null_ratio(spark):
    trips = spark.createDataFrame(
        [
            ("a", 1, _at(1), 5, 8), ("a", 1, _at(1), 5, 8),  # one trip exported twice
            ("b", 1, _at(1), 5, 9), ("c", 2, _at(1), 5, 9),
            ("d", 3, _at(1), 5, 9),                           # employee: not a member ride
            ("e", 2, _at(2), 6, 7),                           # day with no annual rides in the sheet
            ("f", 1, _at(3), 7, 7),                           # day missing from the sheet
            ("g", 1, None, 7, 7),                             # unreadable time
            ("h", 1, _at(6), 7, 7),
        ],
        TRIPS,
    )
    usage = spark.createDataFrame(
        [
            (dt.date(2019, 3, 1), 4, 2), (dt.date(2019, 3, 1), 4, 2),  # a repeated sheet row
            (dt.date(2019, 3, 2), 0, 1),
            (dt.date(2019, 3, 5), 7, 0),                               # a day the extracts miss
            (dt.date(2019, 3, 9), 7, 7),                               # after the last trip: not listed
        ],
        USAGE,
    )
    got = {r.day.day: r for r in coverage.ride_coverage(coverage.distinct_trips_per_day(trips), usage).collect()}
    assert set(got) == {1, 2, 3, 5, 6}
    d1 = got[1]
    assert (d1.annual_trips, d1.occasional_trips, d1.annual_rides, d1.occasional_rides) == (2, 1, 4, 2)
    assert (d1.annual_coverage, d1.occasional_coverage) == pytest.approx((0.5, 0.5))
    d2 = got[2]
    assert (d2.annual_trips, d2.occasional_trips) == (0, 1)
    assert d2.annual_coverage is None and d2.occasional_coverage == pytest.approx(1.0)
    d3 = got[3]
    assert d3.annual_rides is None and d3.annual_coverage is None
    d5 = got[5]
    assert (d5.annual_trips, d5.annual_coverage, d5.occasional_trips, d5.occasional_coverage) == (0, 0.0, 0, None)


def test_january_and_workshop_trips_count(spark):
    """Trip cleaning drops both, but the sheet counts them."""
    trip = ("a", "u", 2008, 1, 2, 1, "2019-01-05 08:00:00", 60, 1, 1, "", "f1")
    sheet = spark.createDataFrame([(dt.date(2019, 1, 5), 2, 1)], USAGE)
    timed = spark.createDataFrame([trip], TRIP_EXTRACT_SCHEMA).selectExpr("trip_oid", "user_type", f"{UNPLUG_TS_SQL} AS unplug_ts")
    row = coverage.ride_coverage(coverage.distinct_trips_per_day(timed), sheet).first()
    assert (row.annual_trips, row.annual_coverage) == (1, 0.5)
