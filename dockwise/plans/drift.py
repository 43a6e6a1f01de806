"""Where bikes gather in the long run if mostly riders move them.

A bike makes one of the trips that leave its station, each equally likely, or
is now and then put at any station by the crews.  The share of time it spends
at each station is found by following all bikes at once, step by step, until
more steps change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.joins import MAX_BROADCAST_ROWS
from dockwise.plans import trips as trip_plans

RIDE_SHARE = 0.85
PRECISION = 1e-5  # of the smallest share
STEPS_PER_ROUND = 8


def bike_drift(trips: DataFrame, ride_share: float = RIDE_SHARE) -> DataFrame:
    """Long-run share of bikes per station (station_id, share); the shares sum to 1.

    With probability ``ride_share`` a bike makes one of the trips leaving its
    station; otherwise, and where no trip leaves, it is put at any station.
    Trips are counted per pair of stations once.  Each step then multiplies
    that table by the present shares: one join and one aggregation.  Bikes at
    a station without departures need no rule of their own, as they go where
    the crews put all others, which only scales the result.

    A step shrinks any error by ``ride_share`` at least, so the change over one
    round of steps bounds the distance to the exact shares.  Rounds go on until
    that is below ``PRECISION`` of the smallest share.
    """
    if not 0 <= ride_share < 1:
        raise ValueError("ride_share must be at least 0 and below 1")
    moves = trips.groupBy("origin_id", "dest_id").agg(F.count("*").alias("n"))
    leaving = moves.groupBy("origin_id").agg(F.sum("n").alias("leaving"))
    moves = moves.join(leaving, "origin_id").select("*", (ride_share * F.col("n") / F.col("leaving")).alias("part")).checkpoint()
    arrivals = (
        moves.selectExpr("inline(array(struct(dest_id AS station_id, n), struct(origin_id AS station_id, 0L AS n)))")
        .groupBy("station_id")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    size = arrivals.agg(F.count("*").alias("stations"), F.sum("n").alias("trips")).first()
    lookup = F.broadcast if size.stations <= MAX_BROADCAST_ROWS else lambda df: df
    placed = arrivals.select("station_id", F.lit(1.0).alias("bikes"))
    # Bikes in proportion to arrivals, as many as the crews' placements keep on the move: close to the result.
    moving = size.stations * ride_share / (1 - ride_share) / (size.trips or 1)
    bikes = arrivals.select("station_id", (1 + moving * F.col("n")).alias("bikes"))
    while True:
        before = bikes
        for _ in range(STEPS_PER_ROUND):
            arriving = moves.join(lookup(bikes.withColumnRenamed("station_id", "origin_id")), "origin_id").select(
                F.col("dest_id").alias("station_id"), (F.col("part") * F.col("bikes")).alias("bikes")
            )
            bikes = arriving.union(placed).groupBy("station_id").agg(F.sum("bikes").alias("bikes"))
        bikes = bikes.checkpoint()
        change = (
            bikes.join(before.withColumnRenamed("bikes", "earlier"), "station_id")
            .agg(F.sum(F.abs(F.col("bikes") - F.col("earlier"))).alias("change"), F.min("bikes").alias("least"), F.sum("bikes").alias("total"))
            .first()
        )
        kept = ride_share**STEPS_PER_ROUND
        if not change.total or change.change * kept / (1 - kept) <= PRECISION * change.least:
            return bikes.select("station_id", (F.col("bikes") / F.lit(change.total)).alias("share"))


def run_bike_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_drift(trip_plans.cleaned(spark, data_dir))
