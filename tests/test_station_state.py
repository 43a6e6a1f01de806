"""Free docks nearby, riders of station groups, outage lengths and ridership shifts, on rows made up for the tests."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from dockwise.plans import outages, riders, shifts, station_state
from dockwise.plans.stations import latest_stations
from dockwise.plans.trips import CLEAN_TRIPS_SQL
from dockwise.sources import tables
from tests.conftest import duck_for

READINGS = "snapshot_ts timestamp_ntz, station_id bigint, free_bases int, latitude double, longitude double"
NOON = datetime(2019, 5, 1, 12)


def test_search_for_free_docks_widens_until_it_is_sure(spark):
    later = NOON + timedelta(hours=1)
    rows = [
        (NOON, 1, 0, 40.0, -3.7),
        (NOON, 2, 4, 40.0, -3.7),  # the same place
        (NOON, 3, 4, 40.0, -3.7),
        (NOON, 4, 1, 41.5, -3.7),  # another town
        (NOON, 5, 1, 40.5, -3.7),
        (NOON, 6, 9, None, -3.7),
        (NOON, 7, None, 40.0, -3.7),
        (NOON, 8, 0, -40.0, 176.3),  # the other side of the globe
        (later, 1, 0, 40.0, -3.7),
        (later, 2, 1, 40.001, -3.7),
        (later + timedelta(hours=1), 1, 0, 40.0, -3.7),
    ]
    found = station_state.nearest_free_docks(spark.createDataFrame(rows, READINGS)).collect()
    assert sorted((r.snapshot_ts, r.station_id, r.position, r.near_id) for r in found) == [
        (NOON, 1, 1, 2), (NOON, 1, 2, 3), (NOON, 1, 3, 5), (NOON, 8, 1, 4), (NOON, 8, 2, 5), (NOON, 8, 3, 2), (later, 1, 1, 2),
    ]
    assert next(r.distance_m for r in found if r.snapshot_ts == later) == pytest.approx(111.19, abs=0.1)


def test_riders_of_groups_are_close_to_the_exact_number(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    listed = latest_stations(tables.station_snapshots(spark, folder))
    groups = riders.walking_groups(listed, 800).toPandas()
    found = {r.station_id: r for r in riders.nearby_riders(riders.rider_summaries(tables.trip_extracts(spark, folder)), listed, 800).collect()}
    con = duck_for(folder)
    con.register("members", groups)
    exact = con.execute(
        f"""WITH kept AS (SELECT DISTINCT trip_oid FROM ({CLEAN_TRIPS_SQL})),
        used AS (SELECT DISTINCT idunplug_station AS station_id, user_day_code FROM trip_extracts SEMI JOIN kept USING (trip_oid))
        SELECT centre_id, count(DISTINCT m.station_id), count(DISTINCT user_day_code) FROM members m LEFT JOIN used USING (station_id) GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(found) and max(stations for _, stations, _ in exact) > 1
    for station, stations, number in exact:
        assert found[station].stations == stations
        assert abs(found[station].riders - number) <= max(0.05 * number, 2)


def test_survival_counts_unfinished_outages_as_at_risk(spark):
    def at(minutes: float) -> datetime:
        return NOON + timedelta(minutes=minutes)

    rows = [("empty", at(0), at(5), at(10)), ("empty", at(0), at(5), at(10.9)), ("empty", at(0), at(15), None), ("empty", at(0), at(19), at(20)), ("full", at(0), at(3), None)]
    found = outages.outage_survival(spark.createDataFrame(rows, "problem string, started_at timestamp_ntz, last_at timestamp_ntz, ended_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("empty", 10, 4, 2, 0.5), ("empty", 20, 1, 1, 0.0)]


def cost(ratios: np.ndarray, starts: tuple[int, ...], price: float) -> float:
    parts = np.split(ratios, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts)


def test_periods_match_every_possible_division():
    pick = np.random.default_rng(1)
    for _ in range(20):
        ratios = np.round(pick.normal(size=14) / 10 + np.repeat(pick.integers(0, 3, 7), 2), 2)
        price = 2.0 * np.mean(np.diff(ratios) ** 2) / 2
        options = [(0, *cut) for n in range(5) for cut in combinations(range(1, 14), n)]
        options = [o for o in options if min(np.diff([*o, 14])) >= 3]
        best = min(cost(ratios, o, price) for o in options)
        assert cost(ratios, tuple(shifts.period_starts(ratios, 2.0, 3)), price) == pytest.approx(best)
    assert shifts.period_starts(np.full(200, 0.1), 50.0) == [0]


def test_a_lasting_change_is_found_and_weekdays_raise_no_alarm(spark):
    pick, first = np.random.default_rng(2), date(2017, 1, 2)
    rows = []
    for i in range(3 * 364):
        usual = 1000 if (first + timedelta(days=i)).weekday() < 5 else 400
        level = 1.5 if i >= 2 * 364 + 100 else 1.0
        rows.append((first + timedelta(days=i), int(usual * level * pick.normal(1, 0.05)), usual if i != 400 else None))
    rows.append(rows[-1])
    found = sorted(shifts.ridership_shifts(spark.createDataFrame(rows, "day date, rides_annual bigint, rides_occasional bigint")).collect())
    annual = [r for r in found if r.series == "rides_annual"]
    assert [r.days for r in annual][1:] == [264] and annual[1].started_on == first + timedelta(days=2 * 364 + 100)
    assert annual[1].ratio == pytest.approx(1.5, abs=0.02)
    assert [(r.days, r.ratio) for r in found if r.series == "rides_occasional"] == [(2 * 364 - 2, 1.0)]
