"""Days on which ridership changed lastingly against the year before."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans.ledger import daily_usage
from dockwise.sources import tables

YEAR_DAYS = 364  # full weeks, so a day meets its own weekday
MIN_DAYS = 28
STRENGTH = 50.0
SERIES = ["rides_annual", "rides_occasional"]
PERIOD_SCHEMA = "series string, started_on date, ended_on date, days bigint, ratio double"


def period_starts(ratios: np.ndarray, strength: float, min_days: int = MIN_DAYS) -> list[int]:
    """First indexes of the periods that fit ``ratios`` best.

    The sum of squared distances from each period's mean, plus a price per
    period, is least; the price is ``strength`` times the usual variation from
    one day to the next.  Of equally good divisions the one with fewer periods
    wins.
    """
    n = len(ratios)
    if n < 2 * min_days:
        return [0]
    price = strength * float(np.mean(np.diff(ratios) ** 2)) / 2
    centred = ratios - ratios.mean()
    total, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    same = 1e-12 * squares[-1]  # rounding errors of the sums
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min_days, n + 1):
        begin = np.arange(end - min_days + 1)
        spread = squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        sums = cost[begin] + np.maximum(spread, 0) + price
        good = np.flatnonzero(sums <= sums.min() + same)
        best = good[np.argmin(periods[good])]
        cost[end], periods[end], start[end] = sums[best], periods[best] + 1, best
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def periods(days: pd.DataFrame, strength: float) -> pd.DataFrame:
    """The periods of one series, from its ratios by day."""
    days = days.sort_values("day")
    ratios = days["ratio"].to_numpy()
    first = period_starts(ratios, strength)
    end = [*first[1:], len(ratios)]
    return pd.DataFrame(
        {
            "series": days["series"].iloc[0],
            "started_on": days["day"].to_numpy()[first],
            "ended_on": days["day"].to_numpy()[[e - 1 for e in end]],
            "days": np.subtract(end, first),
            "ratio": [ratios[a:b].mean() for a, b in zip(first, end)],
        }
    )


def ridership_shifts(usage: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Periods in which a series ran at one level against 364 days earlier; a lasting change starts a new one.

    The comparison cancels weekday and season.  Days without a known count, or
    without a count above 0 the year before, are left out.  A series has one
    row per day, so the search for its periods fits one task.
    """
    values = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("rides")) for s in SERIES])
    daily = usage.select("day", *SERIES).distinct().select("day", F.inline(values)).where("day IS NOT NULL AND rides IS NOT NULL")
    earlier = daily.where("rides > 0").select("series", F.date_add("day", YEAR_DAYS).alias("day"), F.col("rides").alias("earlier"))
    return (
        daily.join(earlier, ["series", "day"])
        .select("series", "day", (F.col("rides") / F.col("earlier")).alias("ratio"))
        .groupBy("series")
        .applyInPandas(partial(periods, strength=strength), PERIOD_SCHEMA)
    )


def run_ridership_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership_shifts(daily_usage(tables.usage_sheet(spark, data_dir)))
