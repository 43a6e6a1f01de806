"""Polygons, vertices and the point-in-polygon join.

Polygons arrive as GeoJSON geometry text.  They are parsed with
``from_json`` into ``parts -> rings -> vertices -> [x, y]`` arrays (a
Polygon becomes a one-part MultiPolygon), flattened to vertex rows with
nested ``posexplode``, and turned into edges for the even-odd ray test.

The point-in-polygon join avoids a cross join: edges and points are both
keyed by horizontal band (``floor(y / band)``); an edge is copied into every
band its y-range touches.  Points then meet only the edges of their own
band in an equi-join, the edges crossed by each point's ray are gathered in
one aggregation per point, and a polygon crossed an odd number of times
holds the point (Shimrat, Algorithm 112, CACM 1962).  Edges are half-open
in y, so a point on a shared border lies in exactly one polygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def geometry_parts_sql(geometry: str) -> str:
    """GeoJSON Polygon or MultiPolygon text as ``array<array<array<array<double>>>>`` (SQL)."""
    kind = f"get_json_object({geometry}, '$.type')"
    poly = f"from_json({geometry}, 'coordinates array<array<array<double>>>').coordinates"
    multi = f"from_json({geometry}, 'coordinates array<array<array<array<double>>>>').coordinates"
    return f"CASE WHEN {kind} = 'Polygon' THEN array({poly}) WHEN {kind} = 'MultiPolygon' THEN {multi} END"


def polygon_rings(shapes: DataFrame, id_cols: list[str], geometry: str = "geometry") -> DataFrame:
    """One row per ring: ids, part, ring and its ``points`` (array of [x, y]).

    Part and ring are 0-based positions in the text; ring 0 of each part is
    its outer boundary and later rings are holes.
    """
    parts = shapes.selectExpr(*id_cols, f"posexplode({geometry_parts_sql(geometry)}) AS (part, rings)")
    rings = parts.selectExpr(*id_cols, "CAST(part AS INT) AS part", "posexplode(rings) AS (ring, points)")
    return rings.where("size(points) > 0").selectExpr(*id_cols, "part", "CAST(ring AS INT) AS ring", "points")


def polygon_vertices(rings: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per vertex: ids, part, ring, is_hole, vertex (0-based), x, y."""
    verts = rings.selectExpr(*id_cols, "part", "ring", "posexplode(points) AS (vertex, xy)")
    return verts.selectExpr(
        *id_cols, "part", "ring", "ring > 0 AS is_hole", "CAST(vertex AS INT) AS vertex", "xy[0] AS x", "xy[1] AS y"
    )


def ring_edges(rings: DataFrame, id_cols: list[str]) -> DataFrame:
    """Edges (x1, y1, x2, y2) of every ring, closing each ring.

    Vertex i meets vertex i + 1 (mod n), so an open ring is closed; an
    explicitly closed ring adds one zero-length edge, which never crosses a
    ray.
    """
    return rings.where("size(points) > 0").selectExpr(
        *id_cols,
        "part",
        "ring",
        "inline(transform(sequence(0, size(points) - 1), i -> named_struct("
        "'x1', points[i][0], 'y1', points[i][1], "
        "'x2', points[(i + 1) % size(points)][0], 'y2', points[(i + 1) % size(points)][1])))",
    )


def locate_points(points: DataFrame, point_key: str, x: str, y: str,
                  edges: DataFrame, polygon_key: str, band: float) -> DataFrame:
    """Key of the polygon holding each point (lowest key on overlap).

    Returns ``(point_key, polygon_key)`` for the points inside some polygon;
    points outside every polygon or with null coordinates are absent.
    """
    placed = place_points(points.select(point_key, x, y), x, y, edges, polygon_key, [polygon_key], band)
    return placed.where(f"{polygon_key} IS NOT NULL").select(point_key, polygon_key)


def place_points(points: DataFrame, x: str, y: str, edges: DataFrame, polygon_key: str,
                 polygon_cols: list[str], band: float) -> DataFrame:
    """Every point row with the ``polygon_cols`` of the polygon holding it.

    Points are left-joined to the edges of their band, and one aggregation
    per point keeps the polygons crossed an odd number of times by the ray
    to +x, taking the lowest ``polygon_key``.  Points outside every polygon
    or without coordinates keep nulls.  The crossing list of a point holds
    only edges of its own band, so its size depends on the polygons, not on
    the data.  ``points`` must hold one row per point.
    """
    b = repr(float(band))
    carried = list(dict.fromkeys([polygon_key, *polygon_cols]))
    banded = edges.where("y1 != y2").selectExpr(
        *carried, "x1", "y1", "x2", "y2",
        f"explode(sequence(CAST(floor(least(y1, y2) / {b}) AS BIGINT), "
        f"CAST(floor(greatest(y1, y2) / {b}) AS BIGINT))) AS band",
    )
    point_cols = points.columns
    pts = points.selectExpr("*", f"CAST(floor({y} / {b}) AS BIGINT) AS band")
    joined = pts.join(banded, "band", "left")
    hit = f"(y1 > {y}) != (y2 > {y}) AND {x} < x1 + ({y} - y1) * (x2 - x1) / (y2 - y1)"
    poly = "named_struct(" + ", ".join(f"'{c}', {c}" for c in carried) + ")"
    grouped = joined.groupBy(*point_cols).agg(F.expr(f"collect_list(CASE WHEN {hit} THEN {poly} END) AS hits"))
    inside = (
        "array_min(filter(array_distinct(hits), "
        "p -> size(filter(hits, q -> q = p)) % 2 = 1))"
    )
    return grouped.selectExpr(*point_cols, f"{inside} AS inside").selectExpr(
        *point_cols, *[f"inside.{c} AS {c}" for c in polygon_cols]
    )
