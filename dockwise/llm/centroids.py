"""Centroid clustering of vectors in whole numbers, with Orchard's search for the nearest centroid.

Every centroid has a list of all others, nearest first.  A vector starts at
some centroid and goes down its list; when a closer centroid turns up it jumps
to that one's list, and passes over those already seen.  It stops at the first
centroid that is more than twice as far from the present one as the vector is:
by the triangle inequality, none from there on can be closer.

Vectors are multiplied by ``SCALE`` and rounded down once, so all sums and
distances are exact and the result does not depend on how rows are spread.
Each round is one pass over the vectors; tasks return a count and a sum per
centroid, and only these reach Spark's driver, with the centroids.

Vectors are left out if they are null, have another number of components, or
have one that is null, not finite, or ``LIMIT`` or more in size, where distances
would not fit 64 bits.  Rows repeated under one id count each.  With fewer
vectors than centroids asked for, every vector starts a centroid; an empty table
gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import written
from dockwise.session import table_path

SCALE = 256
LIMIT = 1 << 19
DIMENSIONS, CENTROIDS, ROUNDS, SEED = 64, 40, 5, 2


@dataclass
class Orchard:
    """Centroids with their lists of neighbours."""

    centroids: np.ndarray

    def __post_init__(self):
        apart = self.centroids[:, None] - self.centroids[None]
        gaps = (apart * apart).sum(2)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) of each vector; of equally near centroids the one with the smallest number."""
        k, rows = len(self.centroids), np.arange(len(vectors))
        at, step = np.zeros((2, len(vectors)), np.int64)
        distance = self.squares(vectors, at)
        seen = np.zeros((len(vectors), k), bool)
        seen[:, 0] = True
        while len(rows):
            # Twice the distance is four times its square.
            rows = rows[step[rows] < k]
            rows = rows[self.gaps[at[rows], step[rows]] <= 4 * distance[rows]]
            other = self.lists[at[rows], step[rows]]
            step[rows] += 1
            new = ~seen[rows, other]
            asked, other = rows[new], other[new]
            seen[asked, other] = True
            found = self.squares(vectors[asked], other)
            closer = (found < distance[asked]) | ((found == distance[asked]) & (other < at[asked]))
            jump = asked[closer]
            at[jump], distance[jump], step[jump] = other[closer], found[closer], 0
        return at, distance

    def squares(self, vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        apart = vectors - self.centroids[centroid]
        return np.einsum("ij,ij->i", apart, apart)


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def sums(batches: Iterator[pa.RecordBatch], orchard: Orchard) -> Iterator[pa.RecordBatch]:
    """(cluster, n, total per component) over a task's vectors."""
    k, dimensions = orchard.centroids.shape
    n, total = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
    for batch in batches:
        vectors = matrix(batch.column(0), dimensions)
        cluster, _ = orchard.nearest(vectors)
        n += np.bincount(cluster, minlength=k)
        for c in np.unique(cluster):
            total[c] += vectors[cluster == c].sum(0)
    some = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays(
        [pa.array(some), pa.array(n[some]), pa.array(list(total[some]), pa.list_(pa.int64()))], names=["cluster", "n", "total"]
    )


def distances(batches: Iterator[pa.RecordBatch], orchard: Orchard) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = orchard.nearest(matrix(batch.column(1), orchard.centroids.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
        )


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, vector) of the usable vectors, in whole numbers."""
    usable = f"size(embedding) = {dimensions} AND forall(embedding, x -> coalesce(abs(x) < {LIMIT}, false))"
    return embeddings.where(usable).selectExpr(
        "vec_id", f"transform(embedding, x -> CAST(floor({SCALE} * CAST(x AS double)) AS bigint)) AS vector"
    )


def clustered(
    vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the centroids."""
    drawn = F.expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    centroids = np.array([r.vector for r in vectors.orderBy(drawn, "vector").limit(k).collect()], np.int64)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    dimensions = range(centroids.shape[1])
    for _ in range(rounds):
        found = (
            vectors.select("vector")
            .mapInArrow(partial(sums, orchard=Orchard(centroids)), "cluster bigint, n bigint, total array<bigint>")
            .groupBy("cluster")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in dimensions]).alias("total"))
        )
        for row in found.collect():
            centroids[row.cluster] = [t // row.n for t in row.total]
    schema = f"vec_id {dict(vectors.dtypes)['vec_id']}, cluster int, distance bigint"
    return vectors.mapInArrow(partial(distances, orchard=Orchard(centroids)), schema), centroids


def run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the spread of its cluster and of all."""
    vectors = written(whole_vectors(spark.read.parquet(table_path(data_dir, "embeddings"))), "whole-vectors")
    members, centroids = clustered(vectors)
    members = written(members, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    spread = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid.
    facts = spread.withColumn("inertia", spread.select(F.sum("cluster_inertia")).scalar()).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"
    )
    return members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
