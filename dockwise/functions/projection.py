"""Transverse Mercator projection from UTM coordinates to WGS84 degrees.

It uses Krüger's series in the third flattening ``n`` to third
order (Krüger 1912; Karney, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 2011), which is accurate to about a millimetre within
the UTM zones.  The formulas are built as Spark SQL expression text and
handed to ``F.expr`` in one piece, so a plan with many of them is cheap to
build and they run inside the JVM.  No datum shift is applied: ETRS89 and
WGS84 agree to well under a metre.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 / GRS80 ellipsoid and the UTM constants.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563
SCALE_K0 = 0.9996
FALSE_EASTING_M = 500000.0
FALSE_NORTHING_SOUTH_M = 10000000.0

_N = FLATTENING / (2 - FLATTENING)
_A = SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)
_KA = SCALE_K0 * _A


def _north_offset(north: str) -> str:
    return f"(CASE WHEN {north} THEN 0.0D ELSE {FALSE_NORTHING_SOUTH_M!r}D END)"


def utm_points_to_lonlat(points: str, zone: str, north: str) -> Column:
    """Inverse projection of an array column of ``[easting, northing]`` points.

    Applied in two element-wise stages, so the series' intermediate values
    are computed once per point.
    """
    xi = f"((p[1] - {_north_offset(north)}) / {_KA!r}D)"
    eta = f"((p[0] - {FALSE_EASTING_M!r}D) / {_KA!r}D)"
    xi_p = xi + "".join(f" - {b!r}D * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})" for j, b in enumerate(_BETA, 1))
    eta_p = eta + "".join(f" - {b!r}D * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})" for j, b in enumerate(_BETA, 1))
    stage1 = f"transform({points}, p -> named_struct('xi_p', {xi_p}, 'eta_p', {eta_p}))"
    chi = "asin(sin(q.xi_p) / cosh(q.eta_p))"
    lam = f"radians(({zone}) * 6.0D - 183.0D) + atan2(sinh(q.eta_p), cos(q.xi_p))"
    phi = chi + "".join(f" + {d!r}D * sin({2 * j} * {chi})" for j, d in enumerate(_DELTA, 1))
    return F.expr(f"transform({stage1}, q -> array(degrees({lam}), degrees({phi})))")


_EPSG = "try_cast(regexp_extract(crs, '(\\\\d+)$', 1) AS INT)"
# UTM zone and hemisphere of an EPSG code text in a ``crs`` column, as SQL:
# ETRS89 / UTM (258zz) and WGS84 / UTM north (326zz) and south (327zz).
UTM_ZONE_SQL = (
    f"CASE WHEN {_EPSG} BETWEEN 25828 AND 25838 THEN {_EPSG} - 25800 "
    f"WHEN {_EPSG} BETWEEN 32601 AND 32660 THEN {_EPSG} - 32600 "
    f"WHEN {_EPSG} BETWEEN 32701 AND 32760 THEN {_EPSG} - 32700 END"
)
UTM_NORTH_SQL = f"NOT coalesce({_EPSG} BETWEEN 32701 AND 32760, false)"


def web_mercator_pixel(lon: Column, lat: Column, zoom: Column, tile_px: int = 256) -> tuple[Column, Column]:
    """Pixel position on a Web Mercator world ``tile_px * 2**zoom`` pixels wide."""
    width = F.lit(float(tile_px)) * F.pow(F.lit(2.0), zoom)
    phi = F.radians(lat)
    x = (lon + F.lit(180.0)) / F.lit(360.0) * width
    y = (F.lit(1.0) - F.ln(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0) * width
    return x, y
