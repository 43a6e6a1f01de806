"""Long-run shares against an exact solution, and forecasts against planted patterns."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import numpy as np
import pytest

from dockwise.plans import demand, drift

PAIRS = "origin_id bigint, dest_id bigint"


def exact_shares(trips: list[tuple[int, int]], ride_share: float) -> dict[int, float]:
    """Shares from a system of linear equations."""
    stations = sorted({s for t in trips for s in t})
    n, leaving = len(stations), Counter(o for o, _ in trips)
    move = np.full((n, n), 1 / n)
    for i, station in enumerate(stations):
        if leaving[station]:
            move[i] = (1 - ride_share) / n
    for (origin, dest), count in Counter(trips).items():
        move[stations.index(origin), stations.index(dest)] += ride_share * count / leaving[origin]
    system = np.vstack([move.T - np.eye(n), np.ones(n)])
    return dict(zip(stations, np.linalg.lstsq(system, np.r_[np.zeros(n), 1], rcond=None)[0]))


# 4 has only arrivals, 5 only departures, 6 and 7 only each other; repeated trips count.
TRIPS = [(1, 2)] * 5 + [(2, 1), (2, 3), (3, 3), (3, 4), (1, 4), (5, 1), (6, 7), (7, 6), (7, 7)]


@pytest.mark.parametrize("ride_share", [0, 0.85])
def test_drift_matches_the_exact_solution_under_any_ids(spark, ride_share):
    expected = exact_shares(TRIPS, ride_share)
    for rename in (lambda s: s, lambda s: 1000 - 7 * s):
        df = spark.createDataFrame([(rename(o), rename(d)) for o, d in TRIPS], PAIRS)
        shares = {r.station_id: r.share for r in drift.bike_drift(df, ride_share).collect()}
        assert shares == pytest.approx({rename(s): x for s, x in expected.items()}, rel=1e-4)
        assert sum(shares.values()) == pytest.approx(1)


def test_drift_without_trips(spark):
    assert drift.bike_drift(spark.createDataFrame([], PAIRS)).collect() == []
    with pytest.raises(ValueError):
        drift.bike_drift(spark.createDataFrame([], PAIRS), 1.0)


FIRST = datetime.datetime(2019, 3, 4)  # a Monday
TIMED = "origin_id bigint, unplug_ts timestamp_ntz, hour int"


def week_trips(weeks: range, rush: int) -> list[tuple]:
    """Made-up trips: station 1 has a rush at 8 on working days, station 2 one trip each noon."""
    rows = []
    for day in (FIRST + datetime.timedelta(days=7 * w + d) for w in weeks for d in range(7)):
        rows += [(1, day.replace(hour=8), 8)] * (rush if day.weekday() < 5 else 1)
        rows.append((2, day.replace(hour=12), 12))
    return rows


def test_forecast_follows_weekday_and_hour_and_ignores_later_trips(spark):
    past = week_trips(range(12), 40)
    start = FIRST.date() + datetime.timedelta(days=7 * 12)
    one = demand.demand_forecast(spark.createDataFrame(past + week_trips(range(12, 13), 40), TIMED)).collect()
    assert len(one) == 2 * 7 * 24 and {r.day for r in one} == {start + datetime.timedelta(days=i) for i in range(7)}
    busy = {r.day.weekday(): (r.actual, r.expected) for r in one if (r.station_id, r.hour) == (1, 8)}
    assert all(actual == 40 and 36 < expected < 41 for day, (actual, expected) in busy.items() if day < 5)
    assert all(actual == 1 and expected < 5 for day, (actual, expected) in busy.items() if day > 4)
    assert all(r.expected >= 0 for r in one) and sum(r.actual for r in one) == 5 * 40 + 2 + 7
    late = week_trips(range(12, 14), 3) + [(3, FIRST + datetime.timedelta(days=90), 0)]
    other = demand.demand_forecast(spark.createDataFrame(past + late, TIMED), start).collect()
    assert {(r.station_id, r.day, r.hour): r.expected for r in other} == pytest.approx(
        {(r.station_id, r.day, r.hour): r.expected for r in one}
    )


def test_forecast_of_an_hour_or_weekday_without_history(spark):
    rows = [(1, FIRST.replace(hour=9), 9), (2, FIRST + datetime.timedelta(days=1), 0)]
    found = demand.demand_forecast(spark.createDataFrame(rows, TIMED), FIRST.date() + datetime.timedelta(days=1)).collect()
    assert len(found) == 7 * 24 and all(r.expected >= 0 for r in found)
    assert demand.demand_forecast(spark.createDataFrame([], TIMED)).collect() == []


def test_forecast_beats_the_stations_own_means(spark, data_root):
    rows = demand.run_demand_forecast(spark, os.path.join(data_root, "sf0.1")).toPandas()
    mean = rows.groupby("station_id").actual.transform("mean")
    assert ((rows.expected - rows.actual) ** 2).sum() <= 0.8 * ((mean - rows.actual) ** 2).sum()
