"""Exact similarity join for names within an edit distance of two.

Each name is split into three segments. Two edits cannot affect all three, so matching names share a segment at about
the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments serve as blocking keys: names are compared
only within a block. Common segments, such as "recycling", produce oversized blocks, which are subdivided before
comparison by removing the shared segment. The remainders of two matching names are still at most two edits apart.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    levenshtein,
    lit,
    sequence,
    struct,
)

from weighbridge.functions.arrays import evaluate_once
from weighbridge.operators.skew import broadcast_if_small, lookup
from weighbridge.sources.workspace import stage, stage_with_count

MAX_EDITS = 2
MAX_BLOCK_SIZE = 128


def similar_names(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return distinct pairs of query ``name`` and candidate ``listed_name`` within two edits, with their ``distance``.

    Both inputs must have distinct values in the ``name`` column.
    """
    length = F.length("name")
    probes = _block_by_length(
        queries.select(
            "name",
            explode(sequence(length - MAX_EDITS, length + MAX_EDITS)).alias("size"),
        )
    )
    index_entries = _block_by_length(candidates.select("name", length.alias("size")))
    pair_dfs = []
    while True:
        probes = _block_by_thirds(probes, middle_shifts=(-1, 0, 1))
        index_entries = stage(_block_by_thirds(index_entries, middle_shifts=(0,)))
        oversized_blocks, oversized_count = stage_with_count(
            _find_oversized_blocks(index_entries)
        )
        oversized_blocks = broadcast_if_small(oversized_blocks, oversized_count)
        pair_dfs.append(
            _match_within_blocks(
                probes, index_entries.join(oversized_blocks, "block", "left_anti")
            )
        )
        if not oversized_count:
            break
        index_entries = index_entries.join(oversized_blocks, "block", "left_semi")
        probes = stage(probes.join(oversized_blocks, "block", "left_semi").distinct())
    distance = evaluate_once(levenshtein("name", "listed_name", MAX_EDITS))
    return (
        reduce(DataFrame.unionByName, pair_dfs)
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _match_within_blocks(probes: DataFrame, index_entries: DataFrame) -> DataFrame:
    """Match names within each block by comparing their remainders, which is cheaper than comparing full names.

    Spark's size estimate ignores that each query name explodes into many probes, so a join hint prevents a broadcast.
    """
    candidates = index_entries.selectExpr(
        "block", "name AS listed_name", "rest AS listed_rest"
    ).hint("shuffle_merge")
    pairs = lookup(probes, candidates, ["block"], "inner")
    return pairs.filter(levenshtein("rest", "listed_rest", MAX_EDITS) >= 0).select(
        "name", "listed_name"
    )


def _block_by_length(names: DataFrame) -> DataFrame:
    """Assign initial blocks by candidate name length (``size``), with the full name as the remainder."""
    return names.filter("size >= 0").selectExpr(
        "name", "name AS rest", "size", "bigint(size) AS block"
    )


def _block_by_thirds(names: DataFrame, middle_shifts: Sequence[int]) -> DataFrame:
    """Assign each name to a sub-block for each segment of its remainder.

    An unedited first or last segment stays anchored to its end of the string. If both are edited, the middle segment
    is unedited and has shifted by at most one position relative to either end.
    """
    size = col("size")
    first_cut = (size / 3).cast("int")
    second_cut = (2 * size / 3).cast("int")
    length_diff = F.length("rest") - size

    def build_segment(
        number: int, start: Column, width: Column, is_feasible: Column
    ) -> Column:
        struct_fields = {
            "third": lit(number),
            "start": start,
            "width": width,
            "is_possible": is_feasible,
        }
        return struct(*(value.alias(name) for name, value in struct_fields.items()))

    segments = array(
        build_segment(1, lit(0), first_cut, lit(True)),
        *(
            build_segment(
                2,
                first_cut + shift,
                second_cut - first_cut,
                F.abs(length_diff - shift) <= 1,
            )
            for shift in middle_shifts
        ),
        build_segment(3, second_cut + length_diff, size - second_cut, lit(True)),
    )
    return (
        names.select("*", inline(segments))
        .filter("is_possible AND start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "name",
            "concat(left(rest, start), substr(rest, start + width + 1)) AS rest",
            "size - width AS size",
            "xxhash64(block, third, substr(rest, start + 1, width)) AS block",
        )
    )


def _find_oversized_blocks(index_entries: DataFrame) -> DataFrame:
    """Return the blocks to subdivide. With fewer than three characters left, the alphabet already bounds block size."""
    block_sizes = index_entries.filter(col("size") > MAX_EDITS).groupBy("block").count()
    return block_sizes.filter(col("count") > MAX_BLOCK_SIZE).select("block")
