"""Points and polygons as plain structs.

A point is ``struct<x, y, srid>``. A polygon is ``struct<rings: array<array<struct<x, y>>>, srid>``, whose rings end
where they start; outer rings run clockwise and holes counter-clockwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    forall,
    greatest,
    lit,
    struct,
    transform,
    try_element_at,
)

GEOGRAPHIC_SRID = 4326
UTM_SRID = 26912

# The map service only hosts tables with a geometry, so the dashboard's tables carry this one. It is no real place.
_PLACEHOLDER_XY = (12_495_000.0, 5_188_000.0)


def vertex(x: Column, y: Column) -> Column:
    """One point of a ring."""
    return struct(x.alias("x"), y.alias("y"))


def point(x: Column, y: Column, srid: int = GEOGRAPHIC_SRID) -> Column:
    """A point value. In degrees, x is the longitude."""
    return struct(x.alias("x"), y.alias("y"), lit(srid).alias("srid"))


def polygon(rings: Column, srid: Column) -> Column:
    """A polygon value."""
    return struct(rings.alias("rings"), srid.alias("srid"))


def placeholder_point() -> Column:
    """The geometry of rows that have no place. Its coordinates are not valid degrees; never reproject it."""
    return point(*map(lit, _PLACEHOLDER_XY))


def is_complete(corner: Column) -> Column:
    """Whether a vertex has both coordinates."""
    return corner.x.isNotNull() & corner.y.isNotNull()


def vertices(shape: Column) -> Column:
    """The points of all of a polygon's rings in one array, closing points included."""
    return flatten(array_compact(shape.rings))


def repair_ring(ring: Column) -> Column:
    """A ring without its incomplete points, closed even if one of its ends was among them."""
    complete = F.filter(ring, is_complete)
    return concat(complete, F.slice(complete, 1, 1))


def edges(ring: Column) -> Column:
    """Each pair of neighbouring points of a ring as ``struct<start, end>``."""
    count = greatest(array_size(ring) - 1, lit(0))
    return arrays_zip(
        F.slice(ring, 1, count).alias("start"), F.slice(ring, 2, count).alias("end")
    )


def is_well_formed(shape: Column) -> Column:
    """Whether a polygon has rings and each has four or more complete points and is closed."""

    def is_sound(ring: Column) -> Column:
        closed = try_element_at(ring, lit(1)) == try_element_at(ring, lit(-1))
        return (array_size(ring) >= 4) & forall(ring, is_complete) & closed

    return coalesce(
        (array_size(shape.rings) > 0) & forall(shape.rings, is_sound), lit(False)
    )


def planar_area(shape: Column) -> Column:
    """A well-formed polygon's area in its own units, by the trapezoid rule; holes count negatively."""
    outline = flatten(transform(shape.rings, edges))
    return (
        aggregate(
            outline,
            lit(0.0),
            lambda area, e: area + (e.end.x - e.start.x) * (e.end.y + e.start.y),
        )
        / 2
    )
