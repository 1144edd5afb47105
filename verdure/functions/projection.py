"""Transverse Mercator on the WGS84 ellipsoid as Spark column expressions.

UTM coordinates follow Krüger's series to sixth order in the third
flattening (Karney 2011, "Transverse Mercator with an accuracy of a few
nanometres"), which is accurate to well under a millimetre within a UTM zone.
Everything is built from built-in functions, so projections run inside the
JVM over whole arrays of vertices with ``transform``. ``lonlat_of`` and ``utm_of``
are the same series for NumPy arrays of pixels.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM constants.
A_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
K0 = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING_SOUTH = 10000000.0

_N = FLATTENING / (2 - FLATTENING)
_E = math.sqrt(FLATTENING * (2 - FLATTENING))
_RECT = A_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)

# Krüger series coefficients: forward (alpha) and inverse (beta).
_n = _N
_ALPHA = (
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180 - 127 * _n**5 / 288 + 7891 * _n**6 / 37800,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440 + 281 * _n**5 / 630 - 1983433 * _n**6 / 1935360,
    61 * _n**3 / 240 - 103 * _n**4 / 140 + 15061 * _n**5 / 26880 + 167603 * _n**6 / 181440,
    49561 * _n**4 / 161280 - 179 * _n**5 / 168 + 6601661 * _n**6 / 7257600,
    34729 * _n**5 / 80640 - 3418889 * _n**6 / 1995840,
    212378941 * _n**6 / 319334400,
)
_BETA = (
    _n / 2 - 2 * _n**2 / 3 + 37 * _n**3 / 96 - _n**4 / 360 - 81 * _n**5 / 512 + 96199 * _n**6 / 604800,
    _n**2 / 48 + _n**3 / 15 - 437 * _n**4 / 1440 + 46 * _n**5 / 105 - 1118711 * _n**6 / 3870720,
    17 * _n**3 / 480 - 37 * _n**4 / 840 - 209 * _n**5 / 4480 + 5569 * _n**6 / 90720,
    4397 * _n**4 / 161280 - 11 * _n**5 / 504 - 830251 * _n**6 / 7257600,
    4583 * _n**5 / 161280 - 108847 * _n**6 / 3991680,
    20648693 * _n**6 / 638668800,
)


def utm_epsg(lon: Column, lat: Column) -> Column:
    """EPSG code of the UTM zone holding (lon, lat): 326zz north, 327zz south."""
    zone = F.floor((lon + 180.0) / 6.0).cast("int") + 1
    return F.when(lat >= 0, 32600 + zone).otherwise(32700 + zone).cast("int")


def central_meridian(epsg: Column) -> Column:
    zone = F.pmod(epsg, F.lit(100))
    return zone.cast("double") * 6.0 - 183.0


def is_south(epsg: Column) -> Column:
    return (epsg >= 32700) & (epsg < 32800)


def _forward(lon: Column, lat: Column, lon0: Column) -> tuple[Column, Column]:
    """(eta, xi) in units of the rectifying radius."""
    phi = F.radians(lat)
    lam = F.radians(lon - lon0)
    s = F.sin(phi)
    tau = F.sinh(F.atanh(s) - _E * F.atanh(_E * s))
    xi_p = F.atan2(tau, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(1 + tau * tau))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + a * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + a * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    return eta, xi


def to_utm(lon: Column, lat: Column, epsg: Column) -> tuple[Column, Column]:
    """Easting and northing in metres of WGS84 (lon, lat) in UTM zone ``epsg``."""
    eta, xi = _forward(lon, lat, central_meridian(epsg))
    x = FALSE_EASTING + K0 * _RECT * eta
    y = K0 * _RECT * xi + F.when(is_south(epsg), F.lit(FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    return x, y


def project_point(point: Column, epsg: Column) -> Column:
    """[x, y] of a [lon, lat] array."""
    x, y = to_utm(point[0], point[1], epsg)
    return F.array(x, y)


def project_geom(geom: Column, epsg: Column) -> Column:
    """Every vertex of a nested-array shape projected, order and structure kept."""
    return F.transform(
        geom, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda p: project_point(p, epsg)))
    )


def inverse_steps(df, x: str, y: str, epsg: str, lon: str = "lon", lat: str = "lat", iterations: int = 3):
    """Add WGS84 ``lon``/``lat`` columns for UTM columns ``x``, ``y`` of ``df``.

    The conformal latitude is inverted with Newton's method; each iteration is
    its own projection so the expression stays linear in size.
    """
    north = F.col(y) - F.when(is_south(F.col(epsg)), F.lit(FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    df = df.withColumn("__xi", north / (K0 * _RECT)).withColumn("__eta", (F.col(x) - FALSE_EASTING) / (K0 * _RECT))
    xi_p = F.col("__xi")
    eta_p = F.col("__eta")
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * F.col("__xi")) * F.cosh(2 * j * F.col("__eta"))
        eta_p = eta_p - b * F.cos(2 * j * F.col("__xi")) * F.sinh(2 * j * F.col("__eta"))
    df = df.withColumn("__xip", xi_p).withColumn("__etap", eta_p)
    df = df.withColumn(
        "__taup", F.sin("__xip") / F.sqrt(F.sinh("__etap") * F.sinh("__etap") + F.cos("__xip") * F.cos("__xip"))
    )
    df = df.withColumn("__lam", F.atan2(F.sinh("__etap"), F.cos("__xip")))
    df = df.withColumn("__tau", F.col("__taup"))
    e2 = _E * _E
    for _ in range(iterations):
        tau = F.col("__tau")
        sig = F.sinh(_E * F.atanh(_E * tau / F.sqrt(1 + tau * tau)))
        taup_i = tau * F.sqrt(1 + sig * sig) - sig * F.sqrt(1 + tau * tau)
        dtau = (F.col("__taup") - taup_i) / F.sqrt(1 + taup_i * taup_i) * (1 + (1 - e2) * tau * tau) / (
            (1 - e2) * F.sqrt(1 + tau * tau)
        )
        df = df.withColumn("__tau", tau + dtau)
    df = df.withColumn(lat, F.degrees(F.atan(F.col("__tau")))).withColumn(
        lon, F.degrees(F.col("__lam")) + central_meridian(F.col(epsg))
    )
    return df.drop("__xi", "__eta", "__xip", "__etap", "__taup", "__lam", "__tau")


def _meridian_and_north(epsg: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    epsg = np.asarray(epsg)
    return epsg % 100 * 6.0 - 183.0, np.where((epsg >= 32700) & (epsg < 32800), FALSE_NORTHING_SOUTH, 0.0)


def lonlat_of(x: np.ndarray, y: np.ndarray, epsg: np.ndarray | int, iterations: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """WGS84 longitude and latitude of UTM coordinates."""
    meridian, north = _meridian_and_north(epsg)
    xi, eta = (y - north) / (K0 * _RECT), (x - FALSE_EASTING) / (K0 * _RECT)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
        eta_p = eta_p - b * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
    across = np.sinh(eta_p)
    tau = tau_p = np.sin(xi_p) / np.sqrt(across * across + np.cos(xi_p) ** 2)
    for _ in range(iterations):
        root = np.sqrt(1 + tau * tau)
        sig = np.sinh(_E * np.arctanh(_E * tau / root))
        found = tau * np.sqrt(1 + sig * sig) - sig * root
        tau = tau + (tau_p - found) / np.sqrt(1 + found * found) * (1 + (1 - _E * _E) * tau * tau) / ((1 - _E * _E) * root)
    return np.degrees(np.arctan2(across, np.cos(xi_p))) + meridian, np.degrees(np.arctan(tau))


def utm_of(lon: np.ndarray, lat: np.ndarray, epsg: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Easting and northing in metres of WGS84 coordinates in UTM zone ``epsg``."""
    meridian, north = _meridian_and_north(epsg)
    lam, s = np.radians(lon - meridian), np.sin(np.radians(lat))
    tau = np.sinh(np.arctanh(s) - _E * np.arctanh(_E * s))
    xi = xi_p = np.arctan2(tau, np.cos(lam))
    eta = eta_p = np.arctanh(np.sin(lam) / np.sqrt(1 + tau * tau))
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + a * np.sin(2 * j * xi_p) * np.cosh(2 * j * eta_p)
        eta = eta + a * np.cos(2 * j * xi_p) * np.sinh(2 * j * eta_p)
    return FALSE_EASTING + K0 * _RECT * eta, K0 * _RECT * xi + north
