"""Exact similarity join of the shingle sets within a family of similar documents, for families of any size.

Each set is stored as its differences from a reference set: two sets differ exactly where their differences do. For a
Jaccard threshold of p%, they are linked if ``(100 - p) * (sum of sizes) >= (100 + p) * (symmetric difference size)``.

The reference is the family's consensus set, and a member's differences are of two kinds:

* *Rare* differences, which few members have, are only counted. Members that share one are compared directly, which
  generates a bounded number of pairs per shingle.
* *Common* differences are listed. All other links depend only on these lists and the rare counts. Most unsettled
  members have too many rare shingles for such a link, so pages from one template take linear time. The rest are
  compared in blocks of bounded size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from weighbridge.operators.skew import (
    join_group_aggregates,
    salted_lookup,
    salts_used,
    broadcast_or_salted_lookup,
    with_salt,
)
from weighbridge.sources.workspace import stage, stage_with_count

# A block has ``block_docs`` slots of this many shingles each. Every set takes at least a quarter of a slot.
_SHINGLES_PER_PLACE, _LEAST_PLACE = 256, 0.25
# A difference is rare if at most this many members have it. Both code paths are exact, so this affects only cost.
_RARE_UP_TO = 32


def required_block_count(shingle_count: Column, block_docs: int) -> Column:
    """Aggregate set sizes into the number of blocks needed to hold the sets. Null sizes are ignored."""
    block_fraction = least(
        greatest(shingle_count / _SHINGLES_PER_PLACE, lit(_LEAST_PLACE)) / block_docs,
        lit(0.5),
    )
    return ceil(F.sum(when(shingle_count.isNotNull(), block_fraction)))


def assign_block(id_column: str, block_count_column: str) -> Column:
    """Assign each row to a block by hashing its id modulo the block count."""
    return pmod(xxhash64(id_column), block_count_column)


def block_indices(block_count_column: str) -> Column:
    """Return an array of all block indices, from 0 to the block count minus one."""
    return sequence(lit(0), col(block_count_column) - 1)


def links_of_strays(
    block_results: DataFrame, min_percent: int, block_docs: int
) -> DataFrame:
    """Find cross-block links ``(a, b)`` between members, skipping pairs where both are ``settled`` with the pivot.

    ``block_results`` has each member's ``family``, id ``a``, label ``b``, ``size`` and ``differences`` from the pivot.
    """
    valid_members = block_results.filter("differences IS NOT NULL AND size > 0")
    families = valid_members.groupBy("family").agg(
        count("*").alias("family_size"), bool_and("settled").alias("is_done")
    )
    unsettled_families = stage_with_count(
        families.filter("NOT is_done").drop("is_done")
    )
    if not unsettled_families.count:
        return block_results.select("a", "b").limit(0)
    members = broadcast_or_salted_lookup(
        valid_members, unsettled_families, ["family"], "a", "inner"
    )
    member_diffs, rare_postings = _diff_against_consensus(
        stage(members.withColumn("member", monotonically_increasing_id()))
    )
    # ``room`` is a member's difference budget left after its rare shingles; ``load`` is the cost of its common ones.
    budget = f"{100 - min_percent} * size - {100 + min_percent} * rare"
    common_cost = f"{100 + min_percent}L * size(common)"
    member_diffs = member_diffs.withColumns(
        {"room": expr(budget), "load": expr(common_cost)}
    )
    common_links = _links_in_blocks(
        stage(hopeful_members(member_diffs)), min_percent, block_docs
    )
    return _links_by_rare_shingles(member_diffs, rare_postings, min_percent).union(
        common_links
    )


def _diff_against_consensus(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each member's ``rare`` count and ``common`` list, and each rare difference's posting list (``circle``).

    The consensus is the pivot with the majority differences applied. Differences that no unsettled member shares
    count as rare.
    """
    join_keys = ["shingle", "family"]
    is_majority = expr(f"owners > greatest({_RARE_UP_TO}, family_size / 2)")
    occurrences = with_salt(
        members.withColumn("shingle", explode("differences")), "member"
    )
    shingle_stats = stage(
        occurrences.groupBy(*join_keys, "family_size")
        .agg(
            count("*").alias("owners"),
            bool_and("settled").alias("are_settled"),
            salts_used(),
        )
        .filter(expr("owners > 1 AND NOT are_settled") | is_majority)
    )
    shared_shingles = stage(
        join_group_aggregates(
            occurrences.select(*join_keys, "member", "salt"),
            shingle_stats.select(*join_keys, "owners", "salts"),
            join_keys,
        )
    )
    is_rare = col("owners") <= _RARE_UP_TO
    rare_postings = (
        shared_shingles.filter(is_rare)
        .groupBy(*join_keys)
        .agg(sort_array(collect_list("member")).alias("circle"))
    )
    common_shingles = (
        shared_shingles.filter(~is_rare)
        .groupBy("member")
        .agg(collect_list("shingle").alias("listed"))
    )
    majority_shingles = (
        shingle_stats.filter(is_majority)
        .groupBy("family")
        .agg(collect_list("shingle").alias("majority"))
    )
    diff_counts = members.withColumn("differences", size("differences").cast("bigint"))
    member_diffs = (
        salted_lookup(diff_counts, majority_shingles, ["family"], "member")
        .join(common_shingles, "member", "left")
        .withColumns({name: coalesce(name, array()) for name in ("listed", "majority")})
        .selectExpr(
            *("family", "member", "b", "size", "settled"),
            "differences - size(listed) AS rare",
            "concat(array_except(listed, majority), array_except(majority, listed)) AS common",
        )
    )
    return stage(member_diffs), rare_postings


def _links_by_rare_shingles(
    members: DataFrame, rare_postings: DataFrame, min_percent: int
) -> DataFrame:
    """Find links between members that share rare shingles, pruning by counts before joining the ``common`` lists."""

    def select_prefixed(prefix: str, *columns: str) -> DataFrame:
        return members.selectExpr(
            f"member AS {prefix}",
            *(f"{column} AS {prefix}_{column}" for column in columns),
        )

    summary_columns = ("b", "settled", "room", "load")
    diff_cost = 100 + min_percent
    return (
        rare_postings.selectExpr("circle", "posexplode(circle) AS (at, x)")
        .selectExpr("x", "explode(slice(circle, 1, at)) AS y")
        .groupBy("x", "y")
        .count()
        .join(select_prefixed("x", *summary_columns), "x")
        .join(select_prefixed("y", *summary_columns), "y")
        .withColumn("room", expr(f"x_room + y_room + {2 * diff_cost} * count"))
        .filter(
            "x_b != y_b AND NOT (x_settled AND y_settled) AND room >= abs(x_load - y_load)"
        )
        .join(select_prefixed("y", "common"), "y")
        .join(select_prefixed("x", "common"), "x")
        .filter(
            f"room >= x_load + y_load - {2 * diff_cost}L * size(array_intersect(x_common, y_common))"
        )
        .selectExpr("x_b AS a", "y_b AS b")
    )


def hopeful_members(members: DataFrame) -> DataFrame:
    """Keep the members that could be linked without sharing a rare shingle. At least one side must be unsettled.

    A pair's combined budget (``room``) must cover the absolute difference of their costs (``load``).
    """
    signs = (-1, 0, 1)

    def aggregate_bounds(condition: str) -> Column:
        return array(
            *(
                expr(f"max(room + {sign} * load) FILTER (WHERE {condition})")
                for sign in signs
            )
        )

    family_bounds = stage_with_count(
        members.groupBy("family").agg(
            aggregate_bounds("true").alias("any"),
            aggregate_bounds("NOT settled").alias("stray"),
        )
    )
    predicates = (
        f"room - {sign} * load + IF(settled, stray, any)[{i}] >= 0"
        for i, sign in enumerate(signs)
    )
    return (
        broadcast_or_salted_lookup(members, family_bounds, ["family"], "member")
        .filter(" AND ".join(predicates))
        .select(*members.columns)
    )


def _links_in_blocks(
    members: DataFrame, min_percent: int, block_docs: int
) -> DataFrame:
    """Hash-partition unsettled members into their own blocks, and compare each with every block in its family."""
    is_settled = col("settled")
    common_count = size("common")
    num_unsettled_blocks = col("stray_blocks")
    block_counts = stage_with_count(
        members.groupBy("family")
        .agg(
            required_block_count(when(~is_settled, common_count), block_docs).alias(
                "stray_blocks"
            ),
            zeroifnull(
                required_block_count(when(is_settled, common_count), block_docs)
            ).alias("settled_blocks"),
        )
        .filter(num_unsettled_blocks > 0)
    )
    block_id = when(
        is_settled, num_unsettled_blocks + assign_block("member", "settled_blocks")
    ).otherwise(assign_block("member", "stray_blocks"))
    block_pairs = (
        broadcast_or_salted_lookup(members, block_counts, ["family"], "member", "inner")
        .withColumns(
            {
                "own": block_id,
                "partners": when(is_settled, num_unsettled_blocks).otherwise(
                    num_unsettled_blocks + col("settled_blocks")
                ),
            }
        )
        .withColumn("partner", explode(block_indices("partners")))
        .withColumns(
            {"low": least("own", "partner"), "high": greatest("own", "partner")}
        )
        .select("family", "low", "high", "own", "b", "size", "common", "rare")
    )

    def link_block_pair(pair: pa.Table) -> pa.Table:
        labels, block_ids, sizes, common, rare = (
            pair[name].to_numpy() for name in ("b", "own", "size", "common", "rare")
        )
        member_sets = MemberSets(labels, sizes, common, min_percent, rare)
        member_sets.link(
            *(
                np.flatnonzero(block_ids == pair[side][0].as_py())
                for side in ("low", "high")
            )
        )
        return pa.table({"a": labels, "b": member_sets.labels}).filter(
            labels != member_sets.labels
        )

    return block_pairs.groupBy("family", "low", "high").applyInArrow(
        link_block_pair, "a bigint, b bigint"
    )


class MemberSets:
    """One task's sets, each stored as its size and its differences from a shared reference. Linked sets share a label.

    ``unlisted_counts`` gives each set's number of additional differences, which are assumed to be unique to that set.
    """

    def __init__(
        self,
        labels: np.ndarray,
        sizes: np.ndarray,
        differences: Sequence[np.ndarray],
        min_percent: int,
        unlisted_counts: np.ndarray | int = 0,
    ):
        self.labels, self.sizes = labels.copy(), sizes
        self._differences = differences
        self._min_percent = min_percent
        self._counts = np.array([len(diff) for diff in differences])
        self._distances = self._counts + unlisted_counts

    def link(self, probes: Sequence[int], candidates: np.ndarray) -> None:
        """Merge each probe row's label with the labels of the candidate rows that meet the Jaccard threshold."""
        for probe, shared_counts in zip(probes, self._shared(probes, candidates)):
            symmetric_diff = (
                self._distances[probe] + self._distances[candidates] - 2 * shared_counts
            )
            intersection = (
                self.sizes[probe] + self.sizes[candidates] - symmetric_diff
            ) // 2
            is_linked = (intersection > 0) & (
                100 * intersection
                >= self._min_percent * (intersection + symmetric_diff)
            )
            linked_labels = np.append(
                self.labels[candidates[is_linked]], self.labels[probe]
            )
            if linked_labels.min() < linked_labels.max():
                self.labels[np.isin(self.labels, linked_labels)] = linked_labels.min()

    def _shared(
        self, probes: Sequence[int], candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each probe, yield the number of differences it shares with each candidate, using an inverted index."""
        values = np.concatenate([self._differences[row] for row in candidates])
        order = np.argsort(values)
        values, candidate_indices = (
            values[order],
            np.repeat(np.arange(len(candidates)), self._counts[candidates])[order],
        )
        for probe in probes:
            starts, ends = (
                values.searchsorted(self._differences[probe], side)
                for side in ("left", "right")
            )
            postings = np.repeat(
                ends - np.cumsum(ends - starts), ends - starts
            ) + np.arange((ends - starts).sum())
            yield np.bincount(candidate_indices[postings], minlength=len(candidates))
