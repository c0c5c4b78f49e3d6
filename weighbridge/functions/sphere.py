"""Spherical distance and spatial indexing helpers."""

from math import pi, sin

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0088
# Tolerance for unit-sphere distances: well above floating-point error, and about 6 micrometres on the ground.
EPSILON = 1e-12


def unit_vector(longitude: str, latitude: str) -> dict[str, Column]:
    """Convert a point to ``x``, ``y``, ``z`` on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    lon = radians(longitude)
    lat = radians(latitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * F.sin(lon), "z": F.sin(lat)}


def z_order(longitude: Column, latitude: Column) -> Column:
    """Compute a point's Z-order (Morton) code at about 30 cm resolution. Close codes usually mean nearby points."""

    def spread_bits(degrees: Column) -> Column:
        return conv(F.bin(floor((degrees + 180) / 360 * 2**27)), 4, 10).cast("bigint")

    return 2 * spread_bits(latitude) + spread_bits(longitude)


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Compute the haversine distance in kilometres between two points given in degrees."""
    lon_term = (
        cos(radians(lat_a))
        * cos(radians(lat_b))
        * F.pow(F.sin(radians(lon_b - lon_a) / 2), 2)
    )
    haversine = F.pow(F.sin(radians(lat_b - lat_a) / 2), 2) + lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * sin(min(distance_km / EARTH_RADIUS_KM, pi) / 2)


def bounding_box() -> list[Column]:
    """Return the bounding box aggregates, ``min_x`` to ``max_z``, over :func:`unit_vector` columns."""
    return [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in "xyz"
    ]


def vector_norm(component_sql: str) -> Column:
    """Compute the Euclidean norm from a per-component SQL template, where ``{axis}`` is replaced by x, y and z."""
    return sqrt(
        expr(" + ".join(f"pow({component_sql.format(axis=axis)}, 2)" for axis in "xyz"))
    )
