"""Exact deduplication with two-pass Bloom filtering, using only DataFrame functions.

1. Each text's digest sets four bits in one block of a distributed Bloom filter. The bits that were set more than once
   form a second, much smaller filter of the digests that may be duplicated.
2. The second filter is broadcast. Rows that miss it are unique and pass straight through. Only the remaining rows are
   shuffled and grouped by their full digest.

A false positive costs one shuffled row and never changes the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    sha2,
    struct,
    unhex,
)

from weighbridge.functions.arrays import evaluate_once
from weighbridge.llm.columns import ascii_lower, text_or_empty
from weighbridge.operators.skew import (
    first_per_group,
    join_group_aggregates,
    salts_used,
    with_salt,
)
from weighbridge.sources.workspace import Counted, stage_with_count

# At this size the false positive rate is about 2% when 40 million texts are duplicated.
MAX_FILTER_BYTES = 64 << 20
# A block has four 16-bit lanes, and a digest sets one bit in each.
_LANE_OFFSETS = (0, 16, 32, 48)
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, {lane} + (shiftright(hash(digest), {lane // 4}) & 15))"
    for lane in _LANE_OFFSETS
)
# The first filter can be sized generously, because only non-empty blocks are materialized.
_BLOCKS_PER_ROW = 4
_BLOCKS_PER_PAGE = 16


def exact_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Full texts are compared after ASCII lowercasing, with null treated as empty. The highest id in a group is kept.
    A null id sorts lowest, so it is kept only if the group has no other ids. Duplicate rows all count towards the
    size, and are all ``kept`` if they have the kept id. Other columns are ignored. Empty input gives an empty result.
    """
    digests = stage_with_count(
        docs.select("doc_id", text_digest("text").alias("digest"))
    )
    unique_rows, candidates = RepeatFilter.build(digests, max_filter_bytes).split(
        digests.rows
    )
    salted = with_salt(candidates, "doc_id")
    groups = salted.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("size"), salts_used()
    )
    singletons = unique_rows.withColumns(
        {"keep_id": col("doc_id"), "size": lit(1).cast("bigint")}
    )
    return singletons.unionByName(
        join_group_aggregates(salted, groups, ["digest"])
    ).selectExpr(
        "doc_id",
        "keep_id",
        "size AS group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep exactly one unchanged row from each of the :func:`exact_duplicate_groups`. Unique texts are never shuffled.

    If several rows share the highest id, the one whose string representation sorts first is kept.
    """
    rows = docs.select(
        struct("*").alias("row"), evaluate_once(text_digest("text")).alias("digest")
    )
    unique_rows, candidates = RepeatFilter.build(
        stage_with_count(rows.select("digest")), max_filter_bytes
    ).split(rows)
    deduplicated = first_per_group(
        candidates, ["digest"], [desc("row.doc_id"), col("row").cast("string")]
    )
    return unique_rows.union(deduplicated).select("row.*")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest used to compare texts."""
    return unhex(sha2(ascii_lower(text_or_empty(text)), 256))


@dataclass(frozen=True)
class RepeatFilter:
    """A Bloom filter of duplicated digests. ``blocks`` is its block count, and ``pages`` holds its non-empty pages."""

    pages: DataFrame
    blocks: int

    @classmethod
    def build(
        cls, digests: Counted, max_bytes: int = MAX_FILTER_BYTES
    ) -> "RepeatFilter":
        """Build the filter (first pass). With map-side aggregation, a hot key shuffles only one block per task.

        Blocks with collisions are ORed together to fit within ``max_bytes``, which introduces no false negatives.
        """
        num_initial_blocks = _power_of_two_above(digests.count * _BLOCKS_PER_ROW)
        collisions = stage_with_count(
            _find_collision_bits(digests.rows, num_initial_blocks)
        )
        num_blocks = min(
            num_initial_blocks,
            _power_of_two_above(collisions.count),
            _power_of_two_above(max_bytes // 16),
        )
        folded = collisions.rows.withColumn("block", col("block") % num_blocks)
        slots = (
            f"bit_or(IF(block % {_BLOCKS_PER_PAGE} = {slot}, again, 0))"
            for slot in range(_BLOCKS_PER_PAGE)
        )
        page = expr(f"block div {_BLOCKS_PER_PAGE} AS _page")
        return cls(
            folded.groupBy(page).agg(expr(f"array({', '.join(slots)}) AS _blocks")),
            num_blocks,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``digest`` into definitely unique and possibly duplicated (second pass), without a shuffle."""
        block_index = _block_index_sql(self.blocks)
        all_bits_set = (
            f"({_BLOOM_MASK_SQL}) & ~_blocks[{block_index} % {_BLOCKS_PER_PAGE}] = 0"
        )
        might_contain = expr(
            f"_page = {block_index} div {_BLOCKS_PER_PAGE} AND {all_bits_set}"
        )
        pages = broadcast(self.pages)
        return df.join(pages, might_contain, "left_anti"), df.join(
            pages, might_contain, "left_semi"
        )


def _block_index_sql(num_blocks: int) -> str:
    return f"pmod(xxhash64(digest), {num_blocks}L)"


def _power_of_two_above(number: int) -> int:
    return 1 << number.bit_length()


def _find_collision_bits(digests: DataFrame, num_blocks: int) -> DataFrame:
    """Return each ``block`` that may hold a duplicate digest, with the bits possibly set more than once (``again``).

    Such a block has fewer set bits than rows in every lane. A set bit with even parity was set at least twice. If
    those bits do not account for all rows, some bit was set three or more times, and all set bits are candidates.
    """
    block_stats = (
        digests.selectExpr(
            f"{_block_index_sql(num_blocks)} AS block", f"{_BLOOM_MASK_SQL} AS mask"
        )
        .groupBy("block")
        .agg(
            bit_or("mask").alias("seen"),
            bit_xor("mask").alias("odd"),
            count("*").alias("rows"),
        )
    )
    is_accounted_for = (
        f"bit_count(odd) + 2 * bit_count(seen & ~odd) = {len(_LANE_OFFSETS)} * rows"
    )
    candidate_blocks = block_stats.filter(
        " AND ".join(
            f"bit_count(shiftright(seen, {lane}) & 65535) < rows"
            for lane in _LANE_OFFSETS
        )
    )
    return candidate_blocks.selectExpr(
        "block", f"IF({is_accounted_for}, seen & ~odd, seen) AS again"
    )
