"""Reprojection between geographic coordinates and the state's projected CRS, UTM zone 12N, with no datum shift.

Implements the fourth-order Krueger series from Karney, "Transverse Mercator with an accuracy of a few
nanometers" (Journal of Geodesy 85, 2011). The forward and inverse projections are sequences of steps, each mapping one
coordinate pair to the next. A step references its input several times, so applying the steps one by one, instead of
nesting them, keeps the expression tree small and evaluates each term once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    atanh,
    coalesce,
    cos,
    cosh,
    degrees,
    lit,
    radians,
    sin,
    sinh,
    sqrt,
    transform,
    when,
)

from weighbridge.functions.geometry import GEOGRAPHIC_SRID, UTM_SRID, polygon, vertex

CoordinatePair = tuple[Column, Column]
ConversionStep = Callable[[Column, Column], CoordinatePair]

# GRS80 ellipsoid and UTM zone parameters.
SEMI_MAJOR_AXIS = 6_378_137.0
FLATTENING = 1 / 298.257222101
CENTRAL_MERIDIAN = -111.0
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000.0

_N = FLATTENING / (2 - FLATTENING)
ECCENTRICITY = (FLATTENING * (2 - FLATTENING)) ** 0.5
METRES_PER_RADIAN = (
    SCALE_FACTOR * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)


def _series_coefficients(*rows: Sequence[float]) -> tuple[float, ...]:
    return tuple(
        sum(coeff * _N**power for power, coeff in enumerate(row, 1)) for row in rows
    )


# One row per harmonic, holding the coefficients of n, n^2, n^3 and n^4.
SPHERE_TO_PLANE = _series_coefficients(
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
PLANE_TO_SPHERE = _series_coefficients(
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
CONFORMAL_TO_GEODETIC = _series_coefficients(
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


def _to_conformal(longitude: Column, latitude: Column) -> CoordinatePair:
    sine = sin(radians(latitude))
    return radians(longitude - CENTRAL_MERIDIAN), sinh(
        atanh(sine) - ECCENTRICITY * atanh(ECCENTRICITY * sine)
    )


def _to_transverse(offset: Column, tangent: Column) -> CoordinatePair:
    return atanh(sin(offset) / sqrt(1 + tangent * tangent)), atan2(tangent, cos(offset))


def _add_harmonics(
    eta: Column, xi: Column, coefficients: Sequence[float]
) -> CoordinatePair:
    terms = [
        (coeff, 2 * order * eta, 2 * order * xi)
        for order, coeff in enumerate(coefficients, 1)
    ]
    return (
        sum((coeff * cos(north) * sinh(east) for coeff, east, north in terms), eta),
        sum((coeff * sin(north) * cosh(east) for coeff, east, north in terms), xi),
    )


def _to_metres(eta: Column, xi: Column) -> CoordinatePair:
    east, north = _add_harmonics(eta, xi, SPHERE_TO_PLANE)
    return FALSE_EASTING + METRES_PER_RADIAN * east, METRES_PER_RADIAN * north


def _from_metres(easting: Column, northing: Column) -> CoordinatePair:
    return _add_harmonics(
        (easting - FALSE_EASTING) / METRES_PER_RADIAN,
        northing / METRES_PER_RADIAN,
        PLANE_TO_SPHERE,
    )


def _from_transverse(eta: Column, xi: Column) -> CoordinatePair:
    return atan2(sinh(eta), cos(xi)), asin(sin(xi) / cosh(eta))


def _to_geodetic(offset: Column, conformal: Column) -> CoordinatePair:
    terms = (
        coeff * sin(2 * order * conformal)
        for order, coeff in enumerate(CONFORMAL_TO_GEODETIC, 1)
    )
    return CENTRAL_MERIDIAN + degrees(offset), degrees(sum(terms, conformal))


_CONVERSIONS: dict[tuple[int, int], tuple[ConversionStep, ...]] = {
    (GEOGRAPHIC_SRID, GEOGRAPHIC_SRID): (),
    (GEOGRAPHIC_SRID, UTM_SRID): (_to_conformal, _to_transverse, _to_metres),
    (UTM_SRID, GEOGRAPHIC_SRID): (_from_metres, _from_transverse, _to_geodetic),
    (UTM_SRID, UTM_SRID): (),
}


def conversion_steps(source_srid: int, target_srid: int) -> tuple[ConversionStep, ...]:
    """Return the steps that convert coordinates from the source SRID to the target SRID."""
    if (source_srid, target_srid) not in _CONVERSIONS:
        raise ValueError(
            f"Cannot convert from srid {source_srid} to srid {target_srid}"
        )
    return _CONVERSIONS[source_srid, target_srid]


def is_in_zone(longitude: Column, latitude: Column) -> Column:
    """Check whether a point lies within UTM zone 12N."""
    return longitude.between(
        CENTRAL_MERIDIAN - 3, CENTRAL_MERIDIAN + 3
    ) & latitude.between(0, 84)


def _apply_to_rings(rings: Column, step: ConversionStep) -> Column:
    return transform(
        rings,
        lambda ring: transform(ring, lambda point: vertex(*step(point.x, point.y))),
    )


def reproject_polygon(geometry: Column, target_srid: int) -> Column:
    """Reproject a polygon, preserving ring and vertex order. Returns null if its source SRID is unsupported."""

    def reproject_from(source_srid: int) -> Column:
        rings = geometry.rings
        for step in conversion_steps(source_srid, target_srid):
            rings = _apply_to_rings(rings, step)
        return when(geometry.srid == source_srid, polygon(rings, lit(target_srid)))

    return coalesce(reproject_from(GEOGRAPHIC_SRID), reproject_from(UTM_SRID))
