"""Clusters against the full table of distances, on small vectors with odd ones among them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from dockwise.llm import centroids
from tests.llm.rows import saved

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, n string"


def by_hand(vectors: list[tuple], k: int, rounds: int) -> set[tuple]:
    """(vec_id, cluster, distance) from distances to every centroid."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    points = np.array([v for _, v in order])
    middle = points[:k].copy()
    for turn in range(rounds + 1):
        squares = ((points[:, None] - middle[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        for c in set(nearest.tolist()) if turn < rounds else ():
            middle[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    return {(i, int(c), int(s)) for (i, _), c, s in zip(order, nearest, squares.min(1))}


@pytest.mark.parametrize("n, k", [(3, 5), (400, 12)])
def test_clusters_match_the_full_table_of_distances(spark, n, k):
    pick = np.random.default_rng(4)
    # Coarse steps make many equal distances and equal vectors.
    rows = [(i, (pick.integers(-3, 4, 6) / 4).tolist(), "c", "n") for i in range(n)]
    odd = [None, [], [0.0] * 5, [0.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6]
    df = spark.createDataFrame(rows + [(1000 + i, v, "c", "n") for i, v in enumerate(odd)], SCHEMA)
    found, _ = centroids.clustered(centroids.whole_vectors(df, 6), k)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows]
    assert {tuple(r) for r in found.collect()} == by_hand(whole, k, centroids.ROUNDS)


def test_search_passes_over_far_centroids():
    middle = np.array([[0], [10], [1000], [2000]])
    search = centroids.Orchard(middle)
    asked = []
    squares = search.squares
    search.squares = lambda vectors, c: asked.extend(c.tolist()) or squares(vectors, c)
    assert [int(x[0]) for x in search.nearest(np.array([[9]]))] == [1, 1]
    assert asked == [0, 1]


def test_report_adds_up_and_an_empty_table_gives_no_rows(spark, tmp_path):
    pick = np.random.default_rng(5)
    rows = [(i, pick.normal(size=64).tolist(), "c", "n") for i in range(200)]
    folder = saved(str(tmp_path / "full"), embeddings=spark.createDataFrame(rows, SCHEMA))
    found = centroids.run_clusters(spark, folder).collect()
    assert len(found) == 200 and {r.inertia for r in found} == {sum(r.distance for r in found)}
    own: dict[int, int] = {}
    for r in found:
        own[r.cluster] = own.get(r.cluster, 0) + r.distance
    assert all(r.cluster_inertia == own[r.cluster] and len(r.centroid_sha256) == 64 for r in found)
    assert centroids.run_clusters(spark, saved(str(tmp_path / "none"), embeddings=spark.createDataFrame([], SCHEMA))).collect() == []
