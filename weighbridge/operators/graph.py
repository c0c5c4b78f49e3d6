"""Connected components of an undirected graph. Edges are pairs ``(a, b)`` of nodes of any sortable type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from weighbridge.operators.skew import (
    join_group_aggregates,
    salts_used,
    broadcast_or_salted_lookup,
    with_salt,
)
from weighbridge.sources.workspace import Counted, stage_with_count


def star_edges(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each ``node`` to the minimum node that shares its key, giving one edge per member instead of per pair."""
    return _filter_shared_keys(members, keys).selectExpr("node AS a", "first AS b")


def _filter_shared_keys(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the members whose key is not unique, adding the group's minimum node (``first``) and ``size``."""
    salted = with_salt(members, "node")
    groups = salted.groupBy(*keys).agg(
        F.min("node").alias("first"), count("*").alias("size"), salts_used()
    )
    return join_group_aggregates(salted, groups.filter(col("size") > 1), keys)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node (``first``) and the ``size`` of its connected component."""
    return nodes.join(non_singleton_components(edges), "node", "left").select(
        *nodes.columns,
        coalesce("first", "node").alias("first"),
        coalesce("size", lit(1)).alias("size")
    )


def non_singleton_components(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components`, excluding isolated nodes."""
    return _filter_shared_keys(label_components(edges).rows, ["leader"]).select(
        "node", "first", "size"
    )


def label_components(edges: DataFrame) -> Counted:
    """Assign each non-isolated ``node`` a ``leader`` label that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each pass merges every node into a nearby one with a small hash, until no edges remain. This shrinks a graph of any
    shape by a constant factor, so long chains take few passes and the total cost is a small multiple of the first pass.
    """
    remaining = stage_with_count(_deduplicate_edges(edges))
    contractions: list[Counted] = []
    while remaining.count:
        mapping = _contract_neighbours(remaining.rows, seed=len(contractions))
        contractions.append(mapping)
        remaining = stage_with_count(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining.rows, "a", mapping), "b", mapping
                )
            )
        )
    labels = (
        contractions.pop()
        if contractions
        else Counted(remaining.rows.toDF("node", "leader"), 0)
    )
    for mapping in reversed(contractions):
        labels = stage_with_count(_relabel_nodes(mapping.rows, "leader", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_neighbours(edges: DataFrame, seed: int) -> Counted:
    """Map each node to its parent (the neighbour with the lowest hash) or its grandparent, whichever hashes lower.

    A star graph contracts in a single pass.
    """

    def hash_node(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("draw"), col(column).alias("node")
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    parents = stage_with_count(
        adjacency.groupBy("node").agg(
            F.min(hash_node("neighbour"))["node"].alias("pick")
        )
    )
    grandparents = broadcast_or_salted_lookup(
        parents.rows, parents.renamed("pick", "onward"), ["pick"], by="node"
    )
    return stage_with_count(
        grandparents.select(
            "node",
            least(hash_node("pick"), hash_node("onward"))["node"].alias("leader"),
        )
    )


def _relabel_nodes(df: DataFrame, column: str, labels: Counted) -> DataFrame:
    """Replace the nodes in ``column`` of a two-column DataFrame with their labels. Unlabelled nodes are unchanged."""
    [other_column] = df.drop(column).columns
    joined = broadcast_or_salted_lookup(
        df, labels.renamed(column, "_leader"), [column], by=other_column
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
