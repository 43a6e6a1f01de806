"""Station feed and station tables: flattening, newest list, districts, profile.

The feed is a series of snapshots, each a nested list of stations.  Jobs
here flatten it with ``inline``, keep the newest snapshot, place every
station in its district with the banded point-in-polygon join, and enrich
the station traffic into the station profile handed to the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.functions.projection import UTM_NORTH_SQL, UTM_ZONE_SQL, utm_points_to_lonlat
from dockwise.operators.spatial import place_points, polygon_rings, ring_edges
from dockwise.plans import trips as trip_plans
from dockwise.session import fresh_path
from dockwise.sources import tables
from dockwise.sources.csv import read_headed_csv, write_headed_csv

FLAT_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("number", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("total_bases", T.IntegerType()),
        T.StructField("dock_bikes", T.IntegerType()),
        T.StructField("free_bases", T.IntegerType()),
        T.StructField("reservations_count", T.IntegerType()),
        T.StructField("light", T.IntegerType()),
        T.StructField("activate", T.IntegerType()),
        T.StructField("no_available", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
FLAT_SNAPSHOT_COLUMNS = [f.name for f in FLAT_SNAPSHOT_SCHEMA.fields]

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("total_bases", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
STATION_COLUMNS = [f.name for f in STATION_SCHEMA.fields]
LOCATED_SCHEMA = T.StructType([*STATION_SCHEMA.fields, T.StructField("district", T.StringType())])
LOCATED_COLUMNS = [f.name for f in LOCATED_SCHEMA.fields]

TRAFFIC_COLUMNS = [
    "station_id", "departure1", "arrival1", "departure2", "arrival2", "departure3", "arrival3",
    "total_departure", "total_arrival", "total_attendance",
]
PROFILE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in TRAFFIC_COLUMNS]
    + [
        T.StructField("address", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("total_bases", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("district", T.StringType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

# Height of the horizontal bands of the point-in-polygon join, in degrees of
# latitude (about 550 m): a district edge is copied into the few bands it spans.
DISTRICT_BAND_DEG = 0.005


# Decimal text; a cast alone would also read suffixes and hexadecimal ('40.4d', '0x1p3').
DECIMAL_TEXT = "^ *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *$"


def decimal_degrees_sql(text: str) -> str:
    """Coordinate text as a finite double; null when null or not a decimal number."""
    d = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE '{DECIMAL_TEXT}' AND abs({d}) != double('infinity') THEN {d} END"


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot_ts, station id) over all reported stations.

    Snapshots of equal time are copies of one delivery, so copies are dropped
    while a snapshot is still a single row, and each list is unpacked last.
    """
    return unpack_snapshots(snapshots.groupBy("snapshot_ts").agg(F.min("stations").alias("stations")))


def unpack_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot row and station id.

    Elements without an id are left out.  Of several elements with one id the
    least is kept, so the choice is deterministic.
    """
    fields = ", ".join(f"'{c}', s.{'id' if c == 'station_id' else c}" for c in FLAT_SNAPSHOT_COLUMNS[1:])
    return (
        snapshots.selectExpr(
            "snapshot_ts",
            f"sort_array(transform(filter(stations, s -> s.id IS NOT NULL), s -> named_struct({fields}))) AS sorted",
        )
        .selectExpr(
            "snapshot_ts", "inline(filter(sorted, (s, i) -> i = 0 OR s.station_id <> get(sorted, i - 1).station_id))"
        )
        .withColumns({c: F.expr(decimal_degrees_sql(c)) for c in ("latitude", "longitude")})
    )


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The snapshot rows with the greatest time among those listing a station.

    The greatest time is a scalar subquery that reads only the time and the
    station ids (nested column pruning), and the equality filter then keeps
    only the newest delivery's rows.
    """
    listed = snapshots.where("exists(stations.id, i -> i IS NOT NULL)")
    newest = listed.selectExpr("max(snapshot_ts)").scalar()
    return listed.where(F.col("snapshot_ts") == newest)


def newest_station_count(snapshots: DataFrame) -> DataFrame:
    """One row: the number of stations listed in the newest snapshot.

    Every per-station table drawn from the newest snapshot has at most this
    many rows, so it bounds their size before a broadcast.
    """
    return newest_snapshot(snapshots).selectExpr("max(size(stations)) AS stations")


def station_list_bound(snapshots: DataFrame) -> int:
    """Rows of the newest station list (0 when empty), checked before a lookup drawn from it is broadcast."""
    return newest_station_count(snapshots).first()["stations"] or 0


def latest_stations(snapshots: DataFrame) -> DataFrame:
    """Stations of the newest snapshot: id, address, number, name, docks, coordinates.

    A station seen only in older snapshots is absent, retired or not.
    """
    flat = flatten_snapshots(newest_snapshot(snapshots))
    return flat.select(*STATION_COLUMNS)


def district_rings_lonlat(shapes: DataFrame) -> DataFrame:
    """District rings with every point moved from UTM metres to WGS84 degrees."""
    zoned = shapes.selectExpr(
        "district_id", "district_name", "geometry", f"{UTM_ZONE_SQL} AS zone", f"{UTM_NORTH_SQL} AS north"
    )
    rings = polygon_rings(zoned, ["district_id", "district_name", "zone", "north"])
    return rings.select(
        "district_id", "district_name", "zone", "north", "part", "ring",
        utm_points_to_lonlat("points", "zone", "north").alias("points"),
    )


def locate_stations(stations: DataFrame, shapes: DataFrame, band_deg: float = DISTRICT_BAND_DEG) -> DataFrame:
    """Stations with the name of the district holding them (null when none).

    Polygons are projected to longitude and latitude, so each station is
    tested where it is; the even-odd rule over all rings excludes holes, the
    lowest district id wins on overlap, and stations without coordinates or
    outside every district keep a null district.
    """
    rings = district_rings_lonlat(shapes)
    edges = ring_edges(rings, ["district_id", "district_name"]).withColumnRenamed("district_name", "district")
    placed = place_points(stations, "longitude", "latitude", edges, "district_id", ["district"], band_deg)
    return placed.select(*STATION_COLUMNS, "district")


def located_stations(snapshots: DataFrame, shapes: DataFrame) -> DataFrame:
    return locate_stations(latest_stations(snapshots), shapes)


def station_profile(traffic: DataFrame, located: DataFrame) -> DataFrame:
    """Traffic per station enriched with its located attributes.

    Stations without traffic are absent; a station missing from the station
    list keeps null attributes.  Both sides hold one row per station, so the
    join happens after the trip aggregation and moves no trip rows.
    """
    return traffic.join(located, "station_id", "left").select(*PROFILE_COLUMNS)


def idle_stations(listed: DataFrame, traffic: DataFrame) -> DataFrame:
    """Station ids of the station list without a row in the station traffic, and so in the profile."""
    return listed.select("station_id").subtract(traffic.select("station_id"))


def unlocated_traffic_stations(traffic: DataFrame, located: DataFrame) -> DataFrame:
    """Stations with traffic but no row in the newest station list."""
    return traffic.join(located.select("station_id"), "station_id", "left_anti").select(
        "station_id", "total_attendance"
    )


# -- writers and readers ------------------------------------------------------

def write_flat_snapshots(snapshots: DataFrame, path: str) -> None:
    """Flatten snapshots and write them, partitioned by snapshot day.

    Snapshots are dealt out by time while still one row each.  That one
    shuffle brings copies together and gives each task a contiguous stretch
    of time, so it writes into one or two day folders and not into all.
    """
    flat = flatten_snapshots(snapshots.repartitionByRange("snapshot_ts"))
    flat.selectExpr("*", "to_date(snapshot_ts) AS snapshot_day").write.partitionBy("snapshot_day").parquet(path)


def read_flat_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in FLAT_SNAPSHOT_SCHEMA.fields]
    )


def write_station_table(stations: DataFrame, path: str) -> None:
    stations.write.parquet(path)


def read_station_table(spark: SparkSession, path: str, schema: T.StructType = STATION_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def write_station_profile(profile: DataFrame, path: str) -> None:
    """Write the profile as headed CSV, nulls as ``NA``, text kept exactly."""
    write_headed_csv(profile.select(*PROFILE_COLUMNS), path)


def read_station_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a written profile back with its declared schema and header check."""
    return read_headed_csv(spark, path, PROFILE_SCHEMA)


# -- jobs over a data folder -------------------------------------------------

def run_ingest_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_path(spark, "station_snapshots_flat")
    write_flat_snapshots(tables.station_snapshots(spark, data_dir), path)
    return read_flat_snapshots(spark, path)


def run_latest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_path(spark, "stations")
    write_station_table(latest_stations(tables.station_snapshots(spark, data_dir)), path)
    return read_station_table(spark, path)


def located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located stations computed from the feed and the districts (no write)."""
    return located_stations(tables.station_snapshots(spark, data_dir), tables.district_shapes(spark, data_dir))


def run_located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_path(spark, "located_stations")
    write_station_table(located(spark, data_dir), path)
    return read_station_table(spark, path, LOCATED_SCHEMA)


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station profile computed from the inputs (no write), for report plans."""
    return station_profile(trip_plans.station_traffic(trip_plans.cleaned(spark, data_dir)), located(spark, data_dir))


def run_station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the profile CSV; return the written profile."""
    path = fresh_path(spark, "station_profile")
    write_station_profile(profile(spark, data_dir), path)
    return read_station_profile(spark, path)


def run_reload_station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile CSV, then read it back as the report jobs do."""
    path = fresh_path(spark, "station_profile")
    write_station_profile(profile(spark, data_dir), path)
    return read_station_profile(spark, path)


def run_idle_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic = trip_plans.station_traffic(trip_plans.cleaned(spark, data_dir))
    return idle_stations(latest_stations(tables.station_snapshots(spark, data_dir)), traffic)


def run_unlocated_traffic_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic = trip_plans.station_traffic(trip_plans.cleaned(spark, data_dir))
    return unlocated_traffic_stations(traffic, located(spark, data_dir))


# -- reference SQL (DuckDB) ---------------------------------------------------

INGEST_STATION_SNAPSHOTS_SQL = """
WITH flat AS (
  SELECT snapshot_ts, unnest(stations) AS s FROM station_snapshots
), typed AS (
  SELECT snapshot_ts, s.id AS station_id, s.number, s.name, s.address, s.total_bases, s.dock_bikes,
         s.free_bases, s.reservations_count, s.light, s.activate, s.no_available,
         CASE WHEN isfinite(try_cast(s.latitude AS DOUBLE)) THEN try_cast(s.latitude AS DOUBLE) END AS latitude,
         CASE WHEN isfinite(try_cast(s.longitude AS DOUBLE)) THEN try_cast(s.longitude AS DOUBLE) END AS longitude
  FROM flat WHERE s.id IS NOT NULL
)
SELECT DISTINCT ON (snapshot_ts, station_id) CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts,
       CAST(station_id AS BIGINT) AS station_id, number, name, address,
       total_bases, dock_bikes, free_bases, reservations_count, light, activate, no_available,
       latitude, longitude
FROM typed
"""

LATEST_STATIONS_SQL = f"""
WITH flat AS ({INGEST_STATION_SNAPSHOTS_SQL})
SELECT station_id, address, number, name, total_bases, latitude, longitude
FROM flat WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM flat)
"""


def utm_to_lonlat_sql(e: str, n: str, zone: str) -> tuple[str, str]:
    """The inverse projection of ``functions.projection`` as DuckDB SQL text."""
    from dockwise.functions import projection as p

    k = p.SCALE_K0 * p._A
    xi, eta = f"(({n}) / {k!r})", f"((({e}) - {p.FALSE_EASTING_M!r}) / {k!r})"
    xi_p = xi + "".join(f" - {b!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})" for j, b in enumerate(p._BETA, 1))
    eta_p = eta + "".join(f" - {b!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})" for j, b in enumerate(p._BETA, 1))
    chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
    phi = chi + "".join(f" + {d!r} * sin({2 * j} * {chi})" for j, d in enumerate(p._DELTA, 1))
    lam = f"radians(({zone}) * 6.0 - 183.0) + atan2(sinh({eta_p}), cos({xi_p}))"
    return f"degrees({lam})", f"degrees({phi})"


_LON_SQL, _LAT_SQL = utm_to_lonlat_sql("xy[1]", "xy[2]", "zone")

DISTRICT_VERTICES_SQL = f"""
WITH shapes AS (
  SELECT district_id, district_name,
         CAST(regexp_extract(crs, '(\\d+)$', 1) AS INTEGER) - 25800 AS zone,
         CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
              THEN [try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
              ELSE try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS parts
  FROM district_shapes
), p AS (
  SELECT district_id, district_name, zone, unnest(parts) AS rings, generate_subscripts(parts, 1) - 1 AS part
  FROM shapes
), r AS (
  SELECT district_id, district_name, zone, part, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring
  FROM p
), v AS (
  SELECT district_id, district_name, zone, part, ring, len(pts) AS n,
         unnest(pts) AS xy, generate_subscripts(pts, 1) - 1 AS vertex
  FROM r
)
SELECT district_id, district_name, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       ring > 0 AS is_hole, CAST(vertex AS INTEGER) AS vertex, n,
       {_LON_SQL} AS longitude, {_LAT_SQL} AS latitude
FROM v
"""

LOCATED_STATIONS_SQL = f"""
WITH latest AS ({LATEST_STATIONS_SQL}),
verts AS ({DISTRICT_VERTICES_SQL}),
edges AS (
  SELECT a.district_id, a.longitude AS x1, a.latitude AS y1, b.longitude AS x2, b.latitude AS y2
  FROM verts a JOIN verts b ON a.district_id = b.district_id AND a.part = b.part AND a.ring = b.ring
   AND b.vertex = (a.vertex + 1) % a.n
),
hits AS (
  SELECT s.station_id, e.district_id FROM latest s JOIN edges e
    ON (e.y1 > s.latitude) <> (e.y2 > s.latitude)
   AND s.longitude < e.x1 + (s.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
),
inside AS (
  SELECT station_id, min(district_id) AS district_id
  FROM (SELECT station_id, district_id FROM hits GROUP BY ALL HAVING count(*) % 2 = 1)
  GROUP BY station_id
)
SELECT l.station_id, l.address, l.number, l.name, l.total_bases, l.latitude, l.longitude,
       d.district_name AS district
FROM latest l LEFT JOIN inside i USING (station_id)
LEFT JOIN district_shapes d ON d.district_id = i.district_id
"""

STATION_PROFILE_SQL = f"""
WITH traffic AS ({trip_plans.STATION_TRAFFIC_SQL}), located AS ({LOCATED_STATIONS_SQL})
SELECT t.*, l.address, l.number, l.name, l.total_bases, l.latitude, l.longitude, l.district
FROM traffic t LEFT JOIN located l USING (station_id)
"""

IDLE_STATIONS_SQL = f"""
WITH located AS ({LOCATED_STATIONS_SQL}), profile AS ({STATION_PROFILE_SQL})
SELECT station_id FROM located EXCEPT SELECT station_id FROM profile
"""

UNLOCATED_TRAFFIC_STATIONS_SQL = f"""
WITH traffic AS ({trip_plans.STATION_TRAFFIC_SQL}), located AS ({LOCATED_STATIONS_SQL})
SELECT station_id, total_attendance FROM traffic
WHERE station_id NOT IN (SELECT station_id FROM located)
"""
