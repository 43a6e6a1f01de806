"""The banded point-in-polygon join against a brute-force ray test."""

from __future__ import annotations

import random

from dockwise.operators.spatial import locate_points, polygon_rings, polygon_vertices, ring_edges


def _inside(px, py, rings):
    odd = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
    return odd


def test_banded_join_equals_brute_force(spark):
    rnd = random.Random(7)
    polys = {}
    for pid in range(6):
        cx, cy = rnd.uniform(0, 10), rnd.uniform(0, 10)
        outer = [(cx + r * __import__("math").cos(a), cy + r * __import__("math").sin(a))
                 for a, r in ((k * 0.7, rnd.uniform(0.5, 3)) for k in range(9))]
        rings = [outer]
        if pid % 2 == 0:
            rings.append([(cx - 0.3, cy - 0.3), (cx + 0.3, cy - 0.3), (cx + 0.3, cy + 0.3), (cx - 0.3, cy + 0.3)])
        polys[pid] = rings
    edge_rows = []
    for pid, rings in polys.items():
        for ring in rings:
            for i in range(len(ring)):
                (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % len(ring)]
                edge_rows.append((pid, x1, y1, x2, y2))
    edges = spark.createDataFrame(edge_rows, "poly int, x1 double, y1 double, x2 double, y2 double")
    points = [(i, rnd.uniform(-1, 11), rnd.uniform(-1, 11)) for i in range(400)]
    pts = spark.createDataFrame(points, "pid int, x double, y double").repartition(5)
    expected = {}
    for i, x, y in points:
        hits = [pid for pid, rings in polys.items() if _inside(x, y, rings)]
        if hits:
            expected[i] = min(hits)
    for band in (0.25, 1.0, 100.0):
        got = {r.pid: r.poly for r in locate_points(pts, "pid", "x", "y", edges, "poly", band).collect()}
        assert got == expected


def test_geojson_rings_and_vertices(spark):
    shapes = spark.createDataFrame(
        [
            (1, '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,0]],[[1,1],[2,1],[2,2],[1,1]]]}'),
            (2, '{"type":"MultiPolygon","coordinates":[[[[10,0],[11,0],[11,1],[10,0]]],[[[20,0],[21,0],[21,1],[20,0]]]]}'),
        ],
        "district_id int, geometry string",
    )
    rings = polygon_rings(shapes, ["district_id"])
    verts = polygon_vertices(rings, ["district_id"]).collect()
    assert len(verts) == 16
    keys = {(v.district_id, v.part, v.ring, v.vertex, v.is_hole) for v in verts}
    assert (1, 0, 1, 3, True) in keys and (2, 1, 0, 0, False) in keys
    edges = ring_edges(rings, ["district_id"]).collect()
    assert len(edges) == 16
