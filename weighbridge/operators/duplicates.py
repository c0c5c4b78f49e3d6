"""Duplicate detection for registry rows that describe the same physical site.

Sites are bucketed into grid cells small enough that any two sites in a cell are within the distance threshold. Sites
in a cell that share a phone number or name are linked without pairwise comparison, and two such cells need only one
edge, regardless of their size. A default location shared by thousands of a chain's branches therefore costs no more
than the same number of isolated sites.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    lit,
    sequence,
    shiftright,
    struct,
)

from weighbridge.functions.sphere import (
    EPSILON,
    bounding_box,
    chord_length,
    great_circle_km,
    vector_norm,
    unit_vector,
)
from weighbridge.functions.text import name_key, phone_key
from weighbridge.operators import graph
from weighbridge.operators.nearest import COORDINATE_COLUMNS, nearest
from weighbridge.operators.registry import SITE_KEY
from weighbridge.operators.skew import lookup
from weighbridge.sources.workspace import stage

# Neighbouring cells are found by joining on cubic blocks of 2^3 cells per side.
_BLOCK_BITS = 3
# A cell's diagonal equals the distance threshold, so an edge spans at most two cells along each axis.
_NEIGHBOUR_RADIUS = 2


def site_clusters(located_sites: DataFrame, within_km: float) -> DataFrame:
    """Cluster sites that are ``within_km`` of each other and share a phone number or name. Matches are transitive."""
    valid_sites = located_sites.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    match_keys = array(
        concat(lit("#"), phone_key(col("phone_no_"))), name_key(col("facility_name"))
    )
    sites = stage(
        valid_sites.select(
            struct(*SITE_KEY).alias("node"),
            *COORDINATE_COLUMNS,
            match_keys.alias("keys"),
        )
    )
    cell_size = (chord_length(within_km) - EPSILON) / 3**0.5
    cell = struct("key", *(floor(col(axis) / cell_size).alias(axis) for axis in "xyz"))
    keyed_sites = sites.withColumn("key", explode("keys")).filter(
        col("key").isNotNull()
    )
    members = keyed_sites.withColumns(unit_vector(*COORDINATE_COLUMNS)).withColumn(
        "cell", cell
    )
    edges = graph.star_edges(members, ["cell"]).unionByName(
        _links_between_cells(members, within_km)
    )
    return graph.connected_components(sites.select("node"), edges).selectExpr(
        "node.*",
        "first.sheet AS cluster_sheet",
        "first.sheet_row AS cluster_row",
        "size AS cluster_size",
    )


def _links_between_cells(members: DataFrame, within_km: float) -> DataFrame:
    """Return an edge for each pair of cells with sites in range. Comparing one site per cell is usually enough."""
    cell_pairs = stage(_neighbouring_cells(members, within_km))
    edges = cell_pairs.filter("is_linked").select("a", "b")
    unresolved = cell_pairs.filter("NOT is_linked")
    if unresolved.isEmpty():
        return edges
    points = members.select("cell", *COORDINATE_COLUMNS).distinct()
    queries = lookup(points, unresolved, ["cell"], "inner").select(
        col("other").alias("cell"), *COORDINATE_COLUMNS, "a", "b"
    )
    targets = lookup(
        points, unresolved.selectExpr("other AS cell"), ["cell"], "left_semi"
    ).withColumn("target", lit(0))
    queries, targets = stage(queries), stage(targets)
    in_range = queries.join(
        nearest(queries, targets, ["cell"], within_km),
        ["cell", *COORDINATE_COLUMNS],
        "left_semi",
    )
    return edges.unionByName(in_range.select("a", "b"))


def _neighbouring_cells(members: DataFrame, within_km: float) -> DataFrame:
    """Return pairs of cells with the same match key and bounding boxes in range. The grid bounds the join fan-out."""
    cells = members.groupBy("cell").agg(
        F.min(struct("node", *COORDINATE_COLUMNS)).alias("first"), *bounding_box()
    )

    def block_index(axis: str, offset: int = 0) -> Column:
        return shiftright(col("cell")[axis] + offset, _BLOCK_BITS)

    target_cells = probe_cells = cells.withColumn("key", col("cell.key"))
    for axis in "xyz":
        target_cells = target_cells.withColumn(f"block_{axis}", block_index(axis))
        nearby_blocks = sequence(
            block_index(axis, -_NEIGHBOUR_RADIUS), block_index(axis, _NEIGHBOUR_RADIUS)
        )
        probe_cells = probe_cells.withColumn(f"block_{axis}", explode(nearby_blocks))
    bbox_distance = vector_norm(
        "greatest(one.min_{axis} - two.max_{axis}, two.min_{axis} - one.max_{axis}, 0D)"
    )
    distance_km = great_circle_km(
        *(
            col(f"{side}.first.{axis}")
            for side in ("one", "two")
            for axis in COORDINATE_COLUMNS
        )
    )
    return (
        probe_cells.alias("one")
        .join(target_cells.alias("two"), ["key", "block_x", "block_y", "block_z"])
        .filter(
            (col("one.cell") < col("two.cell"))
            & (bbox_distance <= chord_length(within_km) + EPSILON)
        )
        .select(
            col("one.cell"),
            col("two.cell").alias("other"),
            col("one.first.node").alias("a"),
            col("two.first.node").alias("b"),
            (distance_km <= within_km).alias("is_linked"),
        )
    )
