"""Point-in-polygon county lookups and reprojection of point and polygon DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

from weighbridge.functions import geometry
from weighbridge.functions.geometry import GEOGRAPHIC_SRID, UTM_SRID
from weighbridge.functions.numbers import decimal_number
from weighbridge.functions.projection import (
    conversion_steps,
    is_in_zone,
    reproject_polygon,
)
from weighbridge.functions.text import title_case
from weighbridge.operators.registry import SITE_KEY
from weighbridge.operators.skew import broadcast_if_small, lookup


class CountyIndex:
    """Spatial index of county boundaries for bulk point-in-polygon lookups. Edges are straight lines in degrees.

    Uses ray casting: a point is inside a county if an eastward ray crosses an odd number of the county's edges and
    the point lies on none of them. This handles holes, enclaves and multipart counties. Only edges at the point's
    latitude matter, so edges are bucketed into latitude bands of the mean edge height. Each point joins to a single
    band and is tested against only a few edges, regardless of how detailed the boundaries are.
    """

    def __init__(self, boundaries: DataFrame):
        edges = _northward_edges(_in_degrees(boundaries))
        edge_count, mean_height = edges.agg(
            count("*"), avg(col("y2") - col("y1"))
        ).first()
        self._band_height = mean_height or 1.0
        banded = edges.withColumn(
            "_band", explode(sequence(self._band(col("y1")), self._band(col("y2"))))
        )
        county_bands = (
            banded.repartition("_band")
            .groupBy("_band", "objectid", "name")
            .agg(
                F.min(least("x1", "x2")).alias("west"),
                F.max(greatest("x1", "x2")).alias("east"),
                collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
            )
        )
        bands = county_bands.groupBy("_band").agg(
            sort_array(
                collect_list(struct("objectid", "name", "west", "east", "edges"))
            ).alias("_counties")
        )
        # An edge of average height spans at most three bands.
        self._bands = broadcast_if_small(bands, 3 * edge_count)

    def locate(
        self,
        df: DataFrame,
        longitude: Column,
        latitude: Column,
        output_col: str = "county_name",
    ) -> DataFrame:
        """Add the name of the county containing each point, or null. Overlapping counties resolve to the lowest id."""
        points = df.withColumns(
            {"_x": longitude, "_y": latitude, "_band": self._band(latitude)}
        )
        matches = F.filter(
            "_counties", lambda county: _contains(county, col("_x"), col("_y"))
        )
        joined = lookup(points, self._bands, ["_band"]).withColumn(
            output_col, get(matches, 0)["name"]
        )
        return joined.drop("_x", "_y", "_band", "_counties")

    def assign(self, sites: DataFrame) -> DataFrame:
        """Add ``county_name`` to sites with a numeric ``longitude`` and ``latitude``."""
        return self.locate(sites, col("longitude"), col("latitude"))

    def _band(self, latitude: Column) -> Column:
        return floor(latitude / self._band_height)


def _in_degrees(boundaries: DataFrame) -> DataFrame:
    """Reproject UTM boundaries to degrees. Skipped if there are none, the usual case, to keep the query plan small."""
    shape = col("shape")
    is_utm = shape.srid == UTM_SRID
    if boundaries.filter(is_utm).isEmpty():
        return boundaries
    return boundaries.withColumn(
        "shape",
        when(is_utm, reproject_polygon(shape, GEOGRAPHIC_SRID)).otherwise(shape),
    )


def _northward_edges(boundaries: DataFrame) -> DataFrame:
    """Return all edges oriented south to north, so shared borders round identically and leave no gaps."""
    rings = boundaries.withColumn("name", title_case(col("name"))).withColumn(
        "ring", explode("shape.rings")
    )
    start, end = col("start"), col("end")
    south = when(start.y <= end.y, start).otherwise(end)
    north = when(start.y <= end.y, end).otherwise(start)
    edges = rings.select(
        "objectid", "name", inline(geometry.edges(geometry.repair_ring(col("ring"))))
    )
    return edges.select(
        "objectid",
        "name",
        south.x.alias("x1"),
        south.y.alias("y1"),
        north.x.alias("x2"),
        north.y.alias("y2"),
    ).filter("abs(x1) + abs(y1) + abs(x2) + abs(y2) < double('inf')")


def _contains(county: Column, x: Column, y: Column) -> Column:
    """Test whether a county contains a point, using its edges in one band. Returns null on the boundary."""

    def toggle_on_crossing(inside: Column, edge: Column) -> Column:
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        is_on_edge = (cross_product == 0) & x.between(
            least(edge.x1, edge.x2), greatest(edge.x1, edge.x2)
        )
        crosses = (y < edge.y2) & (cross_product > 0)
        return when(~y.between(edge.y1, edge.y2), inside).when(
            ~is_on_edge, inside != crosses
        )

    return x.between(county.west, county.east) & aggregate(
        county.edges, lit(False), toggle_on_crossing
    )


def coordinate_problems(sites: DataFrame, county_index: CountyIndex) -> DataFrame:
    """Return sites that match no county, with the reason and a correction for swapped coordinates or sign errors."""
    latitude, longitude = col("lat"), col("lon")
    points = sites.withColumns(
        {
            "lat": decimal_number(col("latitude")),
            "lon": decimal_number(col("longitude")),
        }
    )
    is_zero = (latitude == 0) | (longitude == 0)
    unmatched = county_index.locate(points, longitude, latitude).filter(
        col("county_name").isNull() | is_zero
    )
    unmatched = county_index.locate(unmatched, latitude, longitude, "if_swapped")
    unmatched = county_index.locate(unmatched, -longitude, latitude, "if_negated")
    is_blank = coalesce((trim("latitude") == "") | (trim("longitude") == ""), lit(True))
    problem = (
        when(is_blank, "missing")
        .when(latitude.isNull() | longitude.isNull(), "unreadable")
        .when(is_zero, "zero")
        .when(col("if_swapped").isNotNull(), "swapped")
        .when(col("if_negated").isNotNull(), "sign")
        .otherwise("outside")
    )

    def select_correction(if_swapped: Column, if_negated: Column) -> Column:
        return when(col("problem") == "swapped", if_swapped).when(
            col("problem") == "sign", if_negated
        )

    return unmatched.withColumn("problem", problem).select(
        *SITE_KEY,
        "id_",
        "problem",
        select_correction(longitude, latitude).alias("fixed_latitude"),
        select_correction(latitude, -longitude).alias("fixed_longitude"),
        select_correction(col("if_swapped"), col("if_negated")).alias("fixed_county"),
    )


def with_point(sites: DataFrame) -> DataFrame:
    """Add a ``shape`` column with each site's point geometry in degrees."""
    return sites.withColumn("shape", geometry.point(col("longitude"), col("latitude")))


def reproject_points(
    df: DataFrame, x_col: str, y_col: str, source_srid: int, target_srid: int
) -> DataFrame:
    """Reproject two coordinate columns, replacing their values. Raises ``ValueError`` for an unsupported SRID."""
    for step in conversion_steps(source_srid, target_srid):
        df = df.withColumns(dict(zip((x_col, y_col), step(col(x_col), col(y_col)))))
    return df


def with_grid_position(sites: DataFrame) -> DataFrame:
    """Add UTM ``easting``, ``northing`` and ``srid`` columns, which are null for sites outside the UTM zone."""
    in_zone = is_in_zone(col("longitude"), col("latitude"))
    initial_values = {
        "easting": col("longitude"),
        "northing": col("latitude"),
        "srid": lit(UTM_SRID),
    }
    unprojected = sites.withColumns(
        {name: when(in_zone, value) for name, value in initial_values.items()}
    )
    return reproject_points(
        unprojected, "easting", "northing", GEOGRAPHIC_SRID, UTM_SRID
    )


def project_to_both_crs(shapes: DataFrame) -> DataFrame:
    """Replace ``shape`` with ``in_degrees`` (geographic) and ``on_grid`` (UTM), dropping unsupported SRIDs."""
    shape = col("shape")
    by_crs = {
        "in_degrees": reproject_polygon(shape, GEOGRAPHIC_SRID),
        "on_grid": reproject_polygon(shape, UTM_SRID),
    }
    return (
        shapes.filter(shape.srid.isin(GEOGRAPHIC_SRID, UTM_SRID))
        .withColumns(by_crs)
        .drop("shape")
    )


def with_unsupported_srid(shapes: DataFrame) -> DataFrame:
    """Return the polygons that :func:`project_to_both_crs` drops for a missing or unsupported SRID."""
    is_supported = coalesce(
        col("shape.srid").isin(GEOGRAPHIC_SRID, UTM_SRID), lit(False)
    )
    return shapes.filter(col("shape").isNotNull() & ~is_supported)


def vertex_table(projected: DataFrame) -> DataFrame:
    """Explode :func:`project_to_both_crs` output to one row per complete vertex, numbering rings and points from 1."""
    keys = [
        column
        for column in projected.columns
        if column not in ("in_degrees", "on_grid")
    ]
    ring_pairs = arrays_zip(
        col("in_degrees.rings").alias("degrees"), col("on_grid.rings").alias("metres")
    )
    return (
        projected.select(*keys, posexplode(ring_pairs).alias("ring_no", "ring"))
        .select(
            *keys,
            "ring_no",
            posexplode(arrays_zip("ring.degrees", "ring.metres")).alias(
                "point_no", "point"
            ),
        )
        .filter(
            geometry.is_complete(col("point.degrees"))
            & geometry.is_complete(col("point.metres"))
        )
        .selectExpr(
            *keys,
            "ring_no + 1 AS ring_no",
            "point_no + 1 AS point_no",
            "point.degrees.x AS longitude",
            "point.degrees.y AS latitude",
            "point.metres.x AS easting",
            "point.metres.y AS northing",
        )
    )


def check_outlines(shapes: DataFrame) -> DataFrame:
    """Replace ``shape`` with its SRID, ring and vertex counts, a ``well_formed`` flag and, if well formed, its area."""
    shape = col("shape")
    checked = shapes.withColumns(
        {
            "srid": shape.srid,
            "ring_count": coalesce(array_size(shape.rings), lit(0)),
            "vertex_count": coalesce(array_size(geometry.vertices(shape)), lit(0)),
            "well_formed": geometry.is_well_formed(shape),
        }
    )
    return checked.withColumn(
        "area", when(col("well_formed"), geometry.planar_area(shape))
    ).drop("shape")


def with_extent(shapes: DataFrame) -> DataFrame:
    """Add the count and bounding box of complete vertices for each polygon in degrees, or nulls if it has none."""
    points = col("_points")
    extent = {
        "vertex_count": nullif(array_size(points), lit(0)),
        "min_lon": array_min(points.x),
        "min_lat": array_min(points.y),
        "max_lon": array_max(points.x),
        "max_lat": array_max(points.y),
    }
    complete_vertices = F.filter(geometry.vertices(col("shape")), geometry.is_complete)
    return (
        shapes.withColumn("_points", complete_vertices)
        .withColumns(extent)
        .drop("_points")
    )
