"""Geometry as Spark column expressions: affine pixel mapping, UTM in both directions, polygons.

Everything here is built from ``pyspark.sql.functions`` so it stays inside the
JVM; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM projection constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

_N = WGS84_F / (2 - WGS84_F)
# Rectifying radius and the Krueger series of the inverse transverse Mercator (to n^4).
_RECT_A = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_BETA = [
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360,
    _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440,
    17 * _N ** 3 / 480 - 37 * _N ** 4 / 840,
    4397 * _N ** 4 / 161280,
]
# The forward series.
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
]
_DELTA = [
    2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3 + 116 * _N ** 4 / 45,
    7 * _N ** 2 / 3 - 8 * _N ** 3 / 5 - 227 * _N ** 4 / 45,
    56 * _N ** 3 / 15 - 136 * _N ** 4 / 35,
    4279 * _N ** 4 / 630,
]


def pixel_centre(transform: Column, px_row: Column, px_col: Column) -> tuple[Column, Column]:
    """Map coordinates of a pixel centre through an affine ``transform`` struct (a..f)."""
    col = px_col + F.lit(0.5)
    row = px_row + F.lit(0.5)
    x = transform["a"] * col + transform["b"] * row + transform["c"]
    y = transform["d"] * col + transform["e"] * row + transform["f"]
    return x, y


def utm_zone(crs: Column) -> Column:
    """Zone number of a 'EPSG:326NN' (WGS84 / UTM north) code, null for any other code."""
    return F.when(crs.rlike(r"^EPSG:326\d\d$"), F.substring(crs, 9, 2).cast("int"))


def utm_to_lonlat(x: Column, y: Column, zone: Column) -> tuple[Column, Column]:
    """Inverse transverse Mercator of UTM north coordinates, in degrees (lon, lat)."""
    xi = y / F.lit(UTM_K0 * _RECT_A)
    eta = (x - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * _RECT_A)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lon0 = zone.cast("double") * 6.0 - 183.0
    lon = lon0 + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(phi)


def lonlat_to_utm(lon: Column, lat: Column, zone: Column) -> tuple[Column, Column]:
    """Transverse Mercator of degrees in map coordinates (x, y) of a UTM zone north."""
    away = F.radians(lon - (zone.cast("double") * 6.0 - 183.0))
    sine, e = F.sin(F.radians(lat)), 2 * _N ** 0.5 / (1 + _N)
    t = F.sinh(F.atanh(sine) - F.lit(e) * F.atanh(F.lit(e) * sine))
    xi_p, eta_p = F.atan2(t, F.cos(away)), F.atanh(F.sin(away) / F.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    return F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _RECT_A) * eta, F.lit(UTM_K0 * _RECT_A) * xi


def _vertex(ring: Column, k: Column) -> Column:
    return F.element_at(ring, k + F.lit(1))


def _next_vertex(ring: Column, k: Column) -> Column:
    return F.element_at(ring, F.pmod(k + F.lit(1), F.size(ring)) + F.lit(1))


def polygon_area(ring: Column) -> Column:
    """Planar area of a simple polygon (shoelace), relative to the first vertex for precision."""
    x0, y0 = _vertex(ring, F.lit(0))["x"], _vertex(ring, F.lit(0))["y"]

    def term(k):
        v, w = _vertex(ring, k), _next_vertex(ring, k)
        return (v["x"] - x0) * (w["y"] - y0) - (w["x"] - x0) * (v["y"] - y0)

    edges = F.sequence(F.lit(0), F.size(ring) - F.lit(1))
    total = F.aggregate(edges, F.lit(0.0), lambda acc, k: acc + term(k))
    return F.abs(total) / F.lit(2.0)


def ring_extent(ring: Column) -> dict[str, Column]:
    """Bounding box of a ring of (x, y) points."""
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return {"min_x": F.array_min(xs), "max_x": F.array_max(xs),
            "min_y": F.array_min(ys), "max_y": F.array_max(ys)}

