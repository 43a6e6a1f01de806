"""Overnight moves against every possible assignment, and their totals on the sample tables."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest

from dockwise.plans import rebalancing, station_state


def test_total_distance_is_the_least_possible():
    pick = np.random.default_rng(3)
    for _ in range(60):
        surplus, need = (pick.multinomial(pick.integers(1, 6), [1 / 3] * 3) for _ in range(2))
        distance = pick.integers(0, 9, (3, 3)).astype(float)  # many ties
        moved = rebalancing.least_moves(surplus, need, distance)
        assert (moved >= 0).all() and (moved.sum(1) <= surplus).all() and (moved.sum(0) <= need).all()
        assert moved.sum() == min(surplus.sum(), need.sum())
        givers, takers = np.repeat(range(3), surplus), np.repeat(range(3), need)
        few, many, costs = (givers, takers, distance) if len(givers) <= len(takers) else (takers, givers, distance.T)
        least = min(sum(costs[a, b] for a, b in zip(few, order)) for order in permutations(many, len(few)))
        assert (moved * distance).sum() == pytest.approx(least)


def test_plan_uses_the_last_snapshot_of_each_day_and_known_stations(spark):
    early, late, next_day = datetime(2019, 5, 1, 8), datetime(2019, 5, 1, 23), datetime(2019, 5, 2, 23)
    rows = [
        (early, 1, 10, 0, 40.0, -3.7),
        (late, 1, 11, 9, 40.0, -3.7),  # goal 5: 4 to give
        (late, 2, 10, 2, 40.01, -3.7),  # 3 to take
        (late, 3, 10, 0, 40.1, -3.7),  # 5 to take, further away
        (late, 4, 10, 0, None, -3.7),
        (late, 5, None, 0, 40.0, -3.7),
        (late, 6, 10, None, 40.0, -3.7),
        (next_day, 1, 10, 5, 40.0, -3.7),
        (next_day, 2, 10, 0, 40.0, -3.7),
    ]
    schema = "snapshot_ts timestamp_ntz, station_id bigint, total_bases int, dock_bikes int, latitude double, longitude double"
    found = rebalancing.rebalancing_moves(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.day.day, r.from_id, r.to_id, r.bikes) for r in found) == [(1, 1, 2, 3), (1, 1, 3, 1)]
    assert min(r.distance_m for r in found) == pytest.approx(1111.9, abs=0.5)


def test_every_day_moves_all_it_can(spark, data_root):
    readings = station_state.written_readings(spark, os.path.join(data_root, "sf0.01"))
    rows = readings.toPandas()
    rows["day"] = rows.snapshot_ts.dt.date
    rows = rows[rows.snapshot_ts == rows.groupby("day").snapshot_ts.transform("max")].dropna()
    rows = rows[(rows.total_bases > 0) & (rows.dock_bikes >= 0)]
    rows["extra"] = rows.dock_bikes - rows.total_bases // 2
    extra = rows.set_index(["day", "station_id"]).extra
    found = rebalancing.rebalancing_moves(readings).toPandas()
    assert (found.bikes > 0).all()
    assert all(n <= extra[key] for key, n in found.groupby(["day", "from_id"]).bikes.sum().items())
    assert all(n <= -extra[key] for key, n in found.groupby(["day", "to_id"]).bikes.sum().items())
    possible = extra.groupby("day").agg(lambda e: min(e[e > 0].sum(), -e[e < 0].sum()))
    assert found.groupby("day").bikes.sum().to_dict() == possible[possible > 0].to_dict()
