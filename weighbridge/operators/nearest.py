"""Exact nearest-neighbour join on a sphere that needs neither a distance limit nor a cross join.

Targets are indexed along a Z-order curve and grouped into tree nodes of 16, 256, 4096 ... consecutive points, so each
node has a small bounding box. Each query point descends from the largest nodes with one join per level, pruning boxes
that are farther away than the nearest target seen so far. Nodes are split by count rather than area, so dense regions
cost no more than sparse ones, and a billion targets take eight joins.
"""

from collections.abc import Sequence
from math import ceil, inf

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    row_number,
    shiftright,
)

from weighbridge.functions.sphere import (
    EPSILON,
    bounding_box,
    chord_length,
    great_circle_km,
    vector_norm,
    unit_vector,
    z_order,
)
from weighbridge.operators.skew import broadcast_if_small, with_sequence_columns, lookup
from weighbridge.sources.workspace import stage

COORDINATE_COLUMNS = ("longitude", "latitude")

_BITS_PER_LEVEL = 4


def nearest(
    queries: DataFrame, targets: DataFrame, keys: Sequence[str], within_km: float = inf
) -> DataFrame:
    """Find the nearest ``target`` with matching keys, and its ``distance_km``, for each distinct query point.

    Both inputs must have ``keys``, ``longitude`` and ``latitude``. Ties go to the smallest ``target`` value.
    Query points with no target, or none within ``within_km``, are omitted.
    """
    leaves = stage(_index_along_curve(targets, keys))
    point_count, group_count, max_index = leaves.agg(
        count("*"), count_if(col("number") == 0), F.max("number")
    ).first()
    level_count = ceil((max_index or 1).bit_length() / _BITS_PER_LEVEL)
    query_window = Window.partitionBy(*COORDINATE_COLUMNS, *keys)

    def expand_nodes(frontier: DataFrame, children: DataFrame, level: int) -> DataFrame:
        max_children = (point_count >> (level * _BITS_PER_LEVEL)) + group_count
        children = children.withColumn("run", shiftright("child", _BITS_PER_LEVEL))
        return lookup(
            frontier,
            broadcast_if_small(children, max_children),
            [*keys, "run"],
            "inner",
        )

    initial_state = {
        **unit_vector(*COORDINATE_COLUMNS),
        "run": lit(0).cast("bigint"),
        "bound": lit(chord_length(within_km)),
    }
    frontier = (
        queries.select(*COORDINATE_COLUMNS, *keys).distinct().withColumns(initial_state)
    )
    for level in reversed(range(1, level_count)):
        frontier = _prune(
            expand_nodes(frontier, _compute_bounding_boxes(leaves, keys, level), level),
            query_window,
        ).select(*frontier.columns)

    points = leaves.selectExpr(
        *keys, "number AS child", "target", "longitude AS to_lon", "latitude AS to_lat"
    )
    return (
        expand_nodes(frontier, points, 0)
        .withColumn(
            "distance_km",
            great_circle_km(*map(col, [*COORDINATE_COLUMNS, "to_lon", "to_lat"])),
        )
        .filter(col("distance_km") <= within_km)
        .withColumn(
            "place", row_number().over(query_window.orderBy("distance_km", "target"))
        )
        .filter(col("place") == 1)
        .select(*keys, *COORDINATE_COLUMNS, "target", "distance_km")
    )


def _prune(boxes: DataFrame, query_window: WindowSpec) -> DataFrame:
    """Tighten each query point's ``bound`` to the distance to its nearest sample and drop the boxes beyond it."""
    box_distance = vector_norm("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)")
    upper_bound = least("bound", vector_norm("{axis} - sample_{axis}"))
    may_contain_nearest = col("gap") <= col("bound") + EPSILON
    return (
        boxes.withColumns(
            {"run": col("child"), "gap": box_distance, "bound": upper_bound}
        )
        .filter(may_contain_nearest)
        .withColumn("bound", F.min("bound").over(query_window))
        .filter(may_contain_nearest)
    )


def _index_along_curve(targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the smallest target per distinct point and add its zero-based Z-order index (``number``) in each group."""
    points = targets.groupBy(*COORDINATE_COLUMNS, *keys).agg(
        F.min("target").alias("target")
    )
    encoded_points = points.withColumn(
        "curve", z_order(col("longitude"), col("latitude"))
    )
    ordered = with_sequence_columns(
        encoded_points, keys, ["curve", *COORDINATE_COLUMNS]
    )
    return ordered.selectExpr(
        *keys, *COORDINATE_COLUMNS, "target", "position - 1 AS number"
    ).withColumns(unit_vector(*COORDINATE_COLUMNS))


def _compute_bounding_boxes(
    leaves: DataFrame, keys: Sequence[str], level: int
) -> DataFrame:
    """Compute the bounding box and a sample point for each node at the given level."""
    node_id = shiftright("number", level * _BITS_PER_LEVEL).alias("child")
    sample = (min_by(axis, "number").alias(f"sample_{axis}") for axis in "xyz")
    return leaves.groupBy(*keys, node_id).agg(*bounding_box(), *sample)
