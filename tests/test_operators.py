"""Small table operators: strict sums, unpivot, ranking, profiles."""

from __future__ import annotations

from dockwise.functions.strict import strict_sum


def test_strict_aggregates_null_a_group_with_a_missing_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 4)], "k string, v int")
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()}
    assert got == {"a": None, "b": 6}


def test_geojson_features_feed_the_district_job(spark, scratch):
    import os
    import uuid

    from pyspark.sql import types as T

    from dockwise.plans.stations import locate_stations
    from dockwise.sources.polygons import read_geojson_features

    path = os.path.join(scratch, f"districts-{uuid.uuid4().hex}.json")
    with open(path, "w", encoding="utf-8") as fh:
        # Two made-up square districts in UTM zone 30 metres.
        fh.write('{"type":"Feature","properties":{"district_id":1,"district_name":"Norte"},'
                 '"geometry":{"type":"Polygon","coordinates":[[[440000,4474000],[441000,4474000],'
                 '[441000,4475000],[440000,4475000],[440000,4474000]]]}}\n')
        fh.write('{"type":"Feature","properties":{"district_id":2,"district_name":"Sur - Este"},'
                 '"geometry":{"type":"MultiPolygon","coordinates":[[[[440000,4473000],[441000,4473000],'
                 '[441000,4474000],[440000,4474000],[440000,4473000]]]]}}\n')
    props = T.StructType([T.StructField("district_id", T.IntegerType()), T.StructField("district_name", T.StringType())])
    shapes = read_geojson_features(spark, path, props, "EPSG:25830")
    assert shapes.columns == ["district_id", "district_name", "crs", "geometry"]
    # Points near the middle of each square, in degrees.
    stations = spark.createDataFrame(
        [(1, -3.7055, 40.4175), (2, -3.7055, 40.4085), (3, -3.60, 40.50)],
        "station_id bigint, longitude double, latitude double",
    ).selectExpr("station_id", "'a' AS address", "'1' AS number", "'n' AS name", "20 AS total_bases", "latitude", "longitude")
    got = {r.station_id: r.district for r in locate_stations(stations, shapes).collect()}
    assert got == {1: "Norte", 2: "Sur - Este", 3: None}


def test_recommended_settings_reach_the_session(spark):
    from pyspark.sql import SparkSession

    from dockwise.session import RECOMMENDED_CONF, recommended

    session = recommended(SparkSession.builder).getOrCreate()
    assert {k: session.conf.get(k) for k in RECOMMENDED_CONF} == RECOMMENDED_CONF
