"""Declared schemas of the raw inputs.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters; nothing is inferred.
"""

from pyspark.sql import types as T

TRIP_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_oid", T.StringType()),
        T.StructField("user_day_code", T.StringType()),
        T.StructField("idunplug_station", T.LongType()),
        T.StructField("idunplug_base", T.IntegerType()),
        T.StructField("idplug_station", T.LongType()),
        T.StructField("idplug_base", T.IntegerType()),
        T.StructField("unplug_hourtime", T.StringType()),
        T.StructField("travel_time", T.LongType()),
        T.StructField("user_type", T.IntegerType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

FEED_STATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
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
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("stations", T.ArrayType(FEED_STATION_SCHEMA)),
    ]
)

DISTRICT_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("district_id", T.IntegerType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("shape_area", T.DoubleType()),
        T.StructField("shape_len", T.DoubleType()),
        T.StructField("crs", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)


def _sheet(names_and_types):
    return T.StructType([T.StructField(n, t) for n, t in names_and_types])


_L, _S, _D = T.LongType(), T.StringType(), T.DateType()

ANNUAL_SHEET_SCHEMA = _sheet(
    [
        ("dia", _D),
        ("altas_sin_ttp", _L),
        ("altas_con_ttp", _L),
        ("altas_total", _L),
        ("bajas", _L),
        ("acum_altas_sin_ttp", _L),
        ("acum_altas_con_ttp", _L),
        ("acum_altas_total", _L),
        ("mes", _S),
        ("dia_semana", _S),
        ("anio", _L),
        ("observaciones", _S),
    ]
)

OCCASIONAL_SHEET_SCHEMA = _sheet(
    [
        ("dia", _D),
        ("pase_1_dia", _L),
        ("pase_3_dias", _L),
        ("pase_5_dias", _L),
        ("pases_total", _L),
        ("importe_eur", _L),
        ("acum_pase_1_dia", _L),
        ("acum_pase_3_dias", _L),
        ("acum_pase_5_dias", _L),
        ("acum_pases_total", _L),
        ("mes", _S),
        ("dia_semana", _S),
        ("anio", _L),
        ("observaciones", _S),
    ]
)

USAGE_SHEET_SCHEMA = _sheet(
    [
        ("dia", _D),
        ("usos_abono_anual", _L),
        ("usos_abono_ocasional", _L),
        ("usos_total", _L),
        ("incidencias", _L),
        ("acum_usos_abono_anual", _L),
        ("acum_usos_abono_ocasional", _L),
        ("acum_usos_total", _L),
        ("mes", _S),
        ("dia_semana", _S),
        ("anio", _L),
        ("observaciones", _S),
    ]
)
