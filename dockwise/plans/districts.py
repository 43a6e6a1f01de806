"""District boundaries for drawing: an ordered vertex table in degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.spatial import polygon_vertices
from dockwise.plans.stations import DISTRICT_VERTICES_SQL, district_rings_lonlat
from dockwise.sources import tables


def district_outlines(shapes: DataFrame) -> DataFrame:
    """One row per vertex of every ring of every part, closing vertex included.

    Vertices keep their order in the text and are converted from the
    district's UTM zone to WGS84 longitude and latitude.
    """
    rings = district_rings_lonlat(shapes)
    verts = polygon_vertices(rings, ["district_id", "district_name"])
    return verts.select(
        "district_id", "district_name", "part", "ring", "is_hole", "vertex",
        F.col("x").alias("longitude"), F.col("y").alias("latitude"),
    )


def run_district_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_outlines(tables.district_shapes(spark, data_dir))


DISTRICT_OUTLINES_SQL = (
    "WITH v AS (" + DISTRICT_VERTICES_SQL + ")\n"
    "SELECT district_id, district_name, part, ring, is_hole, vertex, longitude, latitude FROM v"
)
