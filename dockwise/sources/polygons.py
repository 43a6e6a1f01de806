"""District polygons from GeoJSON features, one feature per line.

The polygon layer is exported as GeoJSON features.  Each line is read with a
declared schema in which ``geometry`` is text: Spark keeps a nested JSON
object declared as a string as its JSON text, which the spatial operators
then parse by geometry type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_geojson_features(spark: SparkSession, path: str, properties: T.StructType, crs: str) -> DataFrame:
    """Features as rows: the declared properties, ``crs`` and the geometry text."""
    schema = T.StructType(
        [T.StructField("properties", properties), T.StructField("geometry", T.StringType())]
    )
    feats = spark.read.schema(schema).json(path)
    return feats.selectExpr(
        *[f"properties.`{f.name}` AS `{f.name}`" for f in properties.fields],
        f"'{crs}' AS crs",
        "geometry",
    )
