"""Spherical geometry expressions.

Spatial searches use Cartesian coordinates (``x``, ``y``, ``z`` in km), so the poles and the antimeridian need no
special handling. Chord length increases monotonically with great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def position() -> Column:
    """Build a ``(lat, lon, x, y, z)`` struct, normalized so that equivalent coordinates compare equal."""
    lat = F.col("latitude")
    lon = (
        F.when(F.abs(lat) == 90, 0)
        .when(F.col("longitude") == 180, -180)
        .otherwise(F.col("longitude"))
    )
    axis_distance_km = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return F.struct(
        lat.alias("lat"),
        lon.alias("lon"),
        (axis_distance_km * F.cos(F.radians(lon))).alias("x"),
        (axis_distance_km * F.sin(F.radians(lon))).alias("y"),
        (F.sin(F.radians(lat)) * EARTH_RADIUS_KM).alias("z"),
    )


def distance_km(a: Column, b: Column) -> Column:
    """Compute the haversine distance between two structs with ``lat`` and ``lon`` fields.

    Coordinates are subtracted as decimals before conversion to double, so symmetric points tie exactly.
    """
    lon_delta = F.abs(a.lon - b.lon)
    sin_half_dlat = F.sin(F.radians(F.abs(a.lat - b.lat)) / 2)
    sin_half_dlon = F.sin(F.radians(F.least(lon_delta, 360 - lon_delta)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat)) * sin_half_dlon**2
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def cube_id(x: Column, y: Column, z: Column, side_km: float) -> Column:
    """Return the non-negative ID of the 3D grid cell of size ``side_km`` containing a point on or near the globe."""
    index_offset = math.ceil(EARTH_RADIUS_KM / side_km) + 1
    x_index, y_index, z_index = (
        F.floor(axis / side_km) + index_offset for axis in (x, y, z)
    )
    return (x_index * (2 * index_offset) + y_index) * (2 * index_offset) + z_index


def patch_id(point: Column, radius_km: float) -> Column:
    """Return the ID of a point's patch: a grid cell whose points are all within ``radius_km`` of each other."""
    return cube_id(point.x, point.y, point.z, chord_km(radius_km) / math.sqrt(3))


def z_order(point: Column) -> Column:
    """Compute a Z-order (Morton) sort key that approximately preserves spatial locality.

    Parsing binary digits as base 4 inserts a zero between bits, so the coordinates can be interleaved by addition.
    """
    lat_bits, lon_bits = (
        F.conv(F.bin(((degrees + 180) * 1_000_000).cast("bigint")), 4, 10).cast(
            "bigint"
        )
        for degrees in (point.lat, point.lon)
    )
    return lat_bits * 2 + lon_bits
