"""Map projections implemented as column expressions, which Spark's whole-stage codegen compiles into one loop.

The geostationary projection follows the CGMS LRIT/HRIT Global Specification with sweep axis y. The British
National Grid projection follows "A Guide to Coordinate Systems in Great Britain".
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    atan,
    atan2,
    atanh,
    col,
    cos,
    cosh,
    degrees,
    radians,
    rint,
    sin,
    sinh,
    sqrt,
    tan,
    when,
)

# Satellite height and the reference ellipsoid of its image grid, in metres.
SATELLITE_HEIGHT = 35_785_831.0
_EQUATOR_RADIUS = 6_378_169.0
_POLE_RADIUS = 6_356_583.8
_ORBIT_RADIUS = SATELLITE_HEIGHT + _EQUATOR_RADIUS
_AXIS_RATIO_SQUARED = (_EQUATOR_RADIUS / _POLE_RADIUS) ** 2

# Reference ellipsoids for GPS and the National Grid, as (equatorial radius, polar radius).
_WGS84 = (6_378_137.0, 6_356_752.314245)
_AIRY = (6_377_563.396, 6_356_256.909)
# Helmert transformation from WGS84 to OSGB36: translation in metres, scale factor and rotation in arcseconds.
_HELMERT_TRANSLATION = (-446.448, 125.157, -542.060)
_HELMERT_SCALE = 1 + 20.4894e-6
_HELMERT_ROTATION = (-0.1502, -0.2470, -0.8421)
# National Grid scale factor on the central meridian, and true origin in degrees and in grid metres.
_GRID_SCALE = 0.9996012717
_ORIGIN_LONGITUDE, _ORIGIN_LATITUDE = -2.0, 49.0
_ORIGIN_EASTING = 400_000.0
_ORIGIN_NORTHING = -100_000.0


def _fast_hypot(a: Column, b: Column) -> Column:
    """Compute ``hypot`` without overflow protection, which is slow and unnecessary for distances in metres."""
    return sqrt(a * a + b * b)


def _eccentricity_squared(ellipsoid: tuple[float, float]) -> float:
    return 1 - (ellipsoid[1] / ellipsoid[0]) ** 2


def with_lonlat(points: DataFrame) -> DataFrame:
    """Add ``longitude`` and ``latitude`` from geostationary ``x``, ``y`` and ``sub_lon``; null off the Earth's disc."""
    ray_east, ray_north, quadratic_coeff, depth = (
        col(name) for name in ("_east", "_north", "_square", "_depth")
    )
    discriminant = _ORBIT_RADIUS**2 - quadratic_coeff * (
        _ORBIT_RADIUS**2 - _EQUATOR_RADIUS**2
    )
    ecef_x = _ORBIT_RADIUS - depth
    ecef_y = depth * ray_east
    longitude = degrees(atan(ecef_y / ecef_x)) + col("sub_lon")
    return (
        points.withColumn("_east", tan(col("x") / SATELLITE_HEIGHT))
        .withColumn(
            "_north",
            tan(col("y") / SATELLITE_HEIGHT) / cos(col("x") / SATELLITE_HEIGHT),
        )
        .withColumn(
            "_square",
            1 + ray_east * ray_east + ray_north * ray_north * _AXIS_RATIO_SQUARED,
        )
        .withColumn(
            "_depth",
            (_ORBIT_RADIUS - sqrt(when(discriminant >= 0, discriminant)))
            / quadratic_coeff,
        )
        .select(
            *points.columns,
            (longitude - 360 * rint(longitude / 360)).alias("longitude"),
            degrees(
                atan(
                    _AXIS_RATIO_SQUARED
                    * depth
                    * ray_north
                    / _fast_hypot(ecef_x, ecef_y)
                )
            ).alias("latitude"),
        )
    )


def with_geostationary_xy(points: DataFrame) -> DataFrame:
    """Project ``longitude``, ``latitude`` to geostationary ``x``, ``y``; null if not visible from ``sub_lon``."""
    latitude = radians("latitude")
    delta_lon = radians(col("longitude") - col("sub_lon"))
    ecef_x, ecef_y, ecef_z = _geodetic_to_ecef(
        latitude, delta_lon, (_EQUATOR_RADIUS, _POLE_RADIUS)
    )
    ecef_points = points.withColumns(
        {"_ahead": ecef_x, "_aside": ecef_y, "_up": ecef_z}
    )
    ecef_x = col("_ahead")
    ecef_y = col("_aside")
    ecef_z = col("_up")
    depth = when(ecef_x * _ORBIT_RADIUS >= _EQUATOR_RADIUS**2, _ORBIT_RADIUS - ecef_x)
    return ecef_points.select(
        *points.columns,
        (SATELLITE_HEIGHT * atan(ecef_y / depth)).alias("x"),
        (SATELLITE_HEIGHT * atan(ecef_z / _fast_hypot(ecef_y, depth))).alias("y"),
    )


def _geodetic_to_ecef(
    latitude: Column, longitude: Column, ellipsoid: tuple[float, float]
) -> tuple[Column, ...]:
    """Convert geodetic coordinates in radians to an Earth-centred, Earth-fixed (ECEF) position on the ellipsoid."""
    eccentricity_sq = _eccentricity_squared(ellipsoid)
    sin_lat = sin(latitude)
    normal_radius = ellipsoid[0] / sqrt(1 - eccentricity_sq * sin_lat * sin_lat)
    parallel_radius = normal_radius * cos(latitude)
    return (
        parallel_radius * cos(longitude),
        parallel_radius * sin(longitude),
        normal_radius * (1 - eccentricity_sq) * sin_lat,
    )


def with_national_grid(points: DataFrame) -> DataFrame:
    """Add British National Grid ``x_osgb`` and ``y_osgb`` from ``longitude`` and ``latitude``.

    The Helmert transformation is accurate to a few metres. The Krueger series stays accurate far from
    the central meridian, where much of an image lies.
    """
    x, y, z = col("_x"), col("_y"), col("_z")
    rx, ry, rz = (math.radians(arcseconds / 3600) for arcseconds in _HELMERT_ROTATION)
    wgs84_ecef = _geodetic_to_ecef(radians("latitude"), radians("longitude"), _WGS84)
    osgb36_ecef = (
        _HELMERT_TRANSLATION[0] + _HELMERT_SCALE * x - rz * y + ry * z,
        _HELMERT_TRANSLATION[1] + rz * x + _HELMERT_SCALE * y - rx * z,
        _HELMERT_TRANSLATION[2] - ry * x + rx * y + _HELMERT_SCALE * z,
    )

    eccentricity = math.sqrt(_eccentricity_squared(_AIRY))
    n = (_AIRY[0] - _AIRY[1]) / (_AIRY[0] + _AIRY[1])
    radius = _GRID_SCALE * _AIRY[0] / (1 + n) * (1 + n**2 / 4)
    series = {2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16, 4: 13 * n**2 / 48 - 3 * n**3 / 5}
    sin_lat0 = math.sin(math.radians(_ORIGIN_LATITUDE))
    xi0 = math.atan(
        math.sinh(
            math.atanh(sin_lat0) - eccentricity * math.atanh(eccentricity * sin_lat0)
        )
    )
    xi0 += sum(coeff * math.sin(order * xi0) for order, coeff in series.items())

    sin_lat, delta_lon, tan_conformal_lat, xi_prime, eta_prime = (
        col(name) for name in ("_sine", "_turn", "_slope", "_up", "_across")
    )
    eta = eta_prime + sum(
        coeff * cos(order * xi_prime) * sinh(order * eta_prime)
        for order, coeff in series.items()
    )
    xi = xi_prime + sum(
        coeff * sin(order * xi_prime) * cosh(order * eta_prime)
        for order, coeff in series.items()
    )
    return (
        points.withColumns(dict(zip(("_x", "_y", "_z"), wgs84_ecef)))
        .withColumns(dict(zip(("_x", "_y", "_z"), osgb36_ecef)))
        # Points lie only tens of metres off the Airy ellipsoid, so this ratio can replace the usual latitude iteration.
        .withColumn("_ratio", _fast_hypot(_fast_hypot(x, y) / _AIRY[0], z / _AIRY[1]))
        .withColumn(
            "_sine",
            z
            / _fast_hypot(z, _fast_hypot(x, y) * (1 - eccentricity**2 / col("_ratio"))),
        )
        .withColumn("_turn", atan2(y, x) - math.radians(_ORIGIN_LONGITUDE))
        .withColumn(
            "_slope",
            sinh(atanh(sin_lat) - eccentricity * atanh(eccentricity * sin_lat)),
        )
        .withColumn("_up", atan2(tan_conformal_lat, cos(delta_lon)))
        .withColumn(
            "_across",
            atanh(sin(delta_lon) / sqrt(1 + tan_conformal_lat * tan_conformal_lat)),
        )
        .select(
            *points.columns,
            (_ORIGIN_EASTING + radius * eta).cast("float").alias("x_osgb"),
            (_ORIGIN_NORTHING + radius * (xi - xi0)).cast("float").alias("y_osgb"),
        )
    )
