"""Small hand-computed cases for the rules the jobs follow."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from dockwise.functions.projection import utm_points_to_lonlat
from dockwise.functions.timeparse import wallclock_sql
from dockwise.operators.spatial import locate_points
from dockwise.plans import ledger, stations, trips
from dockwise.sources.schemas import TRIP_EXTRACT_SCHEMA

TRIP_COLS = "trip_oid string, user_type int, origin_id bigint, dest_id bigint, travel_time bigint, age_range int, weekday int, hour int, month int"


def _trips(spark, rows):
    """Cleaned-trip rows (user_type, origin, dest) with fillers."""
    full = [(f"t{i}", t, o, d, 60, 1, 1, 8, 3) for i, (t, o, d) in enumerate(rows)]
    return spark.createDataFrame(full, TRIP_COLS)


def test_strict_sums_null_a_year_and_drop_it(spark):
    led = spark.createDataFrame(
        [(2018, 1, 1, 1, 5), (2018, 1, 1, 1, None), (2019, 1, 1, 1, 4)],
        "year int, pass_1d bigint, pass_3d bigint, pass_5d bigint, pass_total bigint",
    )
    sums = {r.year: r.pass_total for r in ledger._sums(led, ["year"], ledger.PASS_MEASURES).collect()}
    assert sums == {2018: None, 2019: 4}
    assert [r.year for r in ledger.occasional_signups_by_year(led).collect()] == [2019]


def test_first_segment_anchors_traffic(spark):
    t = _trips(spark, [(1, 1, 2), (1, 2, 1), (2, 1, 1), (2, 3, 2), (3, 1, 2)])
    got = {r.station_id: r for r in trips.station_traffic(t).collect()}
    assert set(got) == {1, 2}
    s1, s2 = got[1], got[2]
    assert (s1.total_departure, s1.total_arrival, s1.total_attendance) == (2, 2, 4)
    assert (s1.departure1, s1.arrival1, s1.departure2, s1.arrival2, s1.departure3, s1.arrival3) == (1, 1, 1, 1, 1, None)
    assert s2.departure2 is None and s2.total_departure is None and s2.total_attendance is None
    assert s2.total_arrival == 2


def test_day_missing_from_usage_has_null_calendar(spark):
    annual = spark.createDataFrame(
        [(dt.date(2019, 1, 1), 1, 1, 2, 1, 1, 2), (dt.date(2019, 1, 2), 1, 1, 2, 2, 2, 4)],
        "day date, " + ", ".join(f"{c} bigint" for c in ledger.ANNUAL_COLUMNS),
    )
    occ = spark.createDataFrame([], "day date, " + ", ".join(f"{c} bigint" for c in ledger.PASS_COLUMNS))
    use = spark.createDataFrame(
        [(dt.date(2019, 1, 1), 3, 4, 7, 3, 4, 7, 1, 2, 2019)],
        "day date, " + ", ".join(f"{c} bigint" for c in ledger.RIDE_COLUMNS) + ", month int, weekday int, year int",
    )
    led = ledger.daily_ledger(annual, occ, use)
    rows = {r.day: r for r in led.collect()}
    assert rows[dt.date(2019, 1, 2)].year is None and rows[dt.date(2019, 1, 2)].month is None
    assert rows[dt.date(2019, 1, 2)].weekday is None
    by_month = {(r.month_start, r.series): r.value for r in ledger.annual_signups_by_month(led).collect()}
    assert by_month[(None, "annual_total")] == 2
    assert by_month[(dt.date(2019, 1, 1), "annual_total")] == 2
    assert [r.year for r in ledger.annual_signups_by_year(led).collect()] == [2019]


def test_only_the_newest_snapshot_lists_stations(spark):
    station = T.StructType(stations.tables.schemas.FEED_STATION_SCHEMA.fields)

    def st(i, name):
        return (i, str(i), name, "Calle " + name, 20, 1, 1, 0, 1, 1, 0, "40.4", "-3.7")

    snaps = spark.createDataFrame(
        [
            (dt.datetime(2019, 6, 1, 10), [st(1, "a"), st(2, "b")]),
            (dt.datetime(2019, 6, 2, 10), [st(1, "a2")]),
            (dt.datetime(2019, 6, 2, 10), [st(1, "a2")]),
            (dt.datetime(2019, 6, 3, 10), [(None,) + st(3, "x")[1:]]),
        ],
        T.StructType([T.StructField("snapshot_ts", T.TimestampNTZType()), T.StructField("stations", T.ArrayType(station))]),
    )
    got = stations.latest_stations(snaps).collect()
    assert [(r.station_id, r.name) for r in got] == [(1, "a2")]
    flat = stations.flatten_snapshots(snaps)
    assert flat.count() == 3


@pytest.mark.parametrize(
    "text,hour",
    [
        ("2019-06-01 01:00:00.000", 1),
        ("2019-6-1 1:00:00", 1),
        ("2019-03-31 02:00:00", 2),
        ("2019-06-01T01:00:00Z", None),
        ("junk", None),
        ("2019-02-30 10:00:00", None),
        ("2019-06-01 24:00:00", None),
        ("", None),
        (None, None),
    ],
)
def test_departure_time_parsing(spark, text, hour):
    got = spark.createDataFrame([(text,)], "s string").selectExpr(f"hour({wallclock_sql('s')}) AS h").first()
    assert got.h == hour


def test_cleaning_drops_bad_rows_and_quarantine_explains_them(spark):
    rows = [
        ("a", "u", 1, 1, 2, 1, "2019-06-01 08:00:00", 60, 1, 1, "", "f"),
        ("b", "u", 1, 1, 2, 1, "junk", 60, 1, 1, "", "f"),
        ("c", "u", None, 1, 2, 1, "2019-06-01 08:00:00", 60, 1, 1, "", "f"),
        ("d", "u", 2008, 1, 2, 1, "2019-06-01 08:00:00", 60, 1, 1, "", "f"),
        ("e", "u", 1, 1, 2, 1, "2019-01-31 08:00:00", 60, 1, 1, "", "f"),
        ("a", "u", 1, 1, 2, 1, "2019-06-01 08:00:00", 60, 1, 1, "", "f"),
        ("g", "u", 2008, 1, None, 1, None, 60, 1, 1, "", "f"),
    ]
    ext = spark.createDataFrame(rows, TRIP_EXTRACT_SCHEMA)
    clean = trips.clean_trips(ext)
    assert sorted(r.trip_oid for r in clean.collect()) == ["a", "a"]
    r = clean.first()
    assert (r.hour, r.weekday, r.month, r.day_of_month, r.year) == (8, 6, 6, 1, 2019)
    q = {r.trip_oid: r.reason for r in trips.trip_quarantine(ext).collect()}
    assert q == {"b": "bad_time", "c": "missing_station", "d": "workshop_station", "e": "january", "g": "bad_time"}
    assert clean.count() + len(q) == ext.count()
    assert trips.dedupe_trip_extracts(ext).count() == 6


def test_ring_with_a_notch(spark):
    ring = [(0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4)]
    edges = spark.createDataFrame(
        [(7, float(a[0]), float(a[1]), float(b[0]), float(b[1])) for a, b in zip(ring, ring[1:] + ring[:1])],
        "poly int, x1 double, y1 double, x2 double, y2 double",
    )
    pts = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 1.0, 3.0), (3, 0.0, 1.0), (4, 3.0, 3.0), (5, 4.0, 1.0), (6, None, 1.0)],
        "pid int, x double, y double",
    )
    for band in (0.5, 10.0):
        inside = {r.pid for r in locate_points(pts, "pid", "x", "y", edges, "poly", band).collect()}
        assert inside == {1, 2, 3}


def test_projection_of_known_points(spark):
    # The zone's centre on the equator, 40 degrees north of it (an arc of 4429529.0302 m), and both sides of it.
    arc = 0.9996 * 4429529.0302
    df = spark.createDataFrame([([[500000.0, 0.0], [500000.0, arc], [440000.0, 4474000.0], [560000.0, 4474000.0]],)], "p array<array<double>>")
    centre, north, west, east = df.select(utm_points_to_lonlat("p", "30", "true").alias("q")).first().q
    assert math.isclose(centre[0], -3.0, abs_tol=1e-12) and math.isclose(centre[1], 0.0, abs_tol=1e-12)
    assert math.isclose(north[0], -3.0, abs_tol=1e-12) and math.isclose(north[1], 40.0, abs_tol=1e-8)
    assert math.isclose(west[0], -3.7071991234064394, abs_tol=1e-8) and math.isclose(west[1], 40.41446049407926, abs_tol=1e-8)
    assert math.isclose(west[0] + east[0], -6.0, abs_tol=1e-9) and math.isclose(west[1], east[1], abs_tol=1e-9)


def test_coordinates_are_decimal_text_only(spark):
    texts = ["40.4", " -3.7 ", "4e1", "40.4d", "0x1p3", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.selectExpr(stations.decimal_degrees_sql("t")).collect()]
    assert got == [40.4, -3.7, 40.0, None, None, None, None, None, None]
