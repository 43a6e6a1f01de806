"""Which stations should give bikes to which others overnight, over the least distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans.station_state import EARTH_RADIUS_M, written_readings

TARGET = 0.5  # share of a station's docks that should hold a bike
MOVE_SCHEMA = "day date, from_id bigint, to_id bigint, bikes bigint, distance_m double"


def distances_m(latitude: np.ndarray, longitude: np.ndarray, to_latitude: np.ndarray, to_longitude: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres from every first point to every second one, given in degrees."""
    a, b, c, d = map(np.radians, (latitude[:, None], longitude[:, None], to_latitude[None], to_longitude[None]))
    half = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))


def least_moves(surplus: np.ndarray, need: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Bikes to carry from each giver to each taker, so that as many as possible move over the least total distance.

    Bikes are sent along the shortest way still open, one way after another.  A
    way may pass through earlier moves backwards and so undo them; that keeps
    the total least after every step.
    """
    moved = np.zeros(distance.shape, np.int64)
    surplus, need = surplus.copy(), need.copy()
    while surplus.any() and need.any():
        given, taken = np.where(surplus > 0, 0.0, np.inf), np.full(len(need), np.inf)
        giver, taker = np.zeros(len(need), int), np.full(len(surplus), -1)
        undo = np.where(moved > 0, -distance, np.inf)
        while True:
            ways = given[:, None] + distance
            shorter = ways.min(0) < taken - 1e-6
            taken[shorter], giver[shorter] = ways.min(0)[shorter], ways.argmin(0)[shorter]
            back = taken[None] + undo
            shorter = back.min(1) < given - 1e-6
            if not shorter.any():
                break
            given[shorter], taker[shorter] = back.min(1)[shorter], back.argmin(1)[shorter]
        end = int(np.where(need > 0, taken, np.inf).argmin())
        forward, backward, to = [], [], end
        while True:
            source = int(giver[to])
            forward.append((source, to))
            if taker[source] < 0:
                break
            to = int(taker[source])
            backward.append((source, to))
        bikes = min(surplus[source], need[end], *(moved[b] for b in backward))
        for way in forward:
            moved[way] += bikes
        for way in backward:
            moved[way] -= bikes
        surplus[source] -= bikes
        need[end] -= bikes
    return moved


def moves_of_day(stations: pd.DataFrame) -> pd.DataFrame:
    """The plan for one day, from its stations with their bikes above (or below) the goal."""
    stations = stations.sort_values("station_id")
    giving, taking = stations[stations["extra"] > 0], stations[stations["extra"] < 0]
    places = [side[c].to_numpy() for side in (giving, taking) for c in ("latitude", "longitude")]
    distance = distances_m(*places)
    moved = least_moves(giving["extra"].to_numpy(), -taking["extra"].to_numpy(), distance)
    a, b = np.nonzero(moved)
    return pd.DataFrame(
        {
            "day": stations["day"].iloc[0],
            "from_id": giving["station_id"].to_numpy()[a],
            "to_id": taking["station_id"].to_numpy()[b],
            "bikes": moved[a, b],
            "distance_m": distance[a, b],
        }
    )


def rebalancing_moves(readings: DataFrame, target: float = TARGET) -> DataFrame:
    """Bikes to carry between stations each night, by the last snapshot of the day.

    Every station should hold ``target`` of its docks in bikes, rounded down.
    Those above that give and those below take until one side has none left.
    Stations without coordinates or known counts take no part.  A day's plan is
    made in one task, which holds one row per station.
    """
    day = F.to_date("snapshot_ts")
    last = readings.groupBy(day.alias("day")).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    extra = F.col("dock_bikes") - F.floor(F.lit(target) * F.col("total_bases"))
    return (
        readings.join(last, "snapshot_ts")
        .where("total_bases > 0 AND dock_bikes >= 0 AND latitude IS NOT NULL AND longitude IS NOT NULL")
        .select("day", "station_id", "latitude", "longitude", extra.cast("bigint").alias("extra"))
        .where("extra <> 0")
        .groupBy("day")
        .applyInPandas(moves_of_day, MOVE_SCHEMA)
    )


def run_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalancing_moves(written_readings(spark, data_dir))
