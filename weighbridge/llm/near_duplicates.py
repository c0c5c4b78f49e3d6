"""Group near-duplicate documents into connected components by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated before any shuffle.
2. An LSH forest clusters the remaining documents into families of candidate matches.
3. Edges are verified on the full shingle sets within each family. Only texts that belong to a family are shuffled.

Each set is first compared with its family's most representative member, the pivot, in blocks of bounded size.
Members connected to the pivot need no further search, so a group of close duplicates takes linear time. Only the
unmatched members are looked up against the rest of the family, by :mod:`weighbridge.llm.families`, without missing any
edge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, length, struct, when

from weighbridge.llm import lsh_forest
from weighbridge.llm.families import (
    MemberSets,
    block_indices,
    required_block_count,
    assign_block,
    links_of_strays,
)
from weighbridge.llm.lsh_forest import shingle_set
from weighbridge.llm.words import non_whitespace_alphabet
from weighbridge.operators import graph
from weighbridge.operators.skew import (
    broadcast_if_small,
    first_per_group,
    broadcast_or_salted_lookup,
)
from weighbridge.sources.workspace import stage, stage_with_count


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_docs: int = 768,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Full texts are ASCII-lowercased and split on ASCII whitespace. Two documents are linked if the Jaccard similarity
    of their shingle sets is at least ``min_percent``; the forest is tuned for 80 or more. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words match nothing. Rows that share an
    id are treated as one document with the edges of all its texts. Rows with a null id have no component and are
    kept. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent above 0 and at most 100"
        )
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    signatures = stage(
        texts.select(
            "id", lsh_forest.signature("text", shingle_words).alias("it")
        ).select("id", "it.*")
    )
    distinct_signatures = stage(
        signatures.filter("id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "n_shingles", "keys", "sketch")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    duplicate_digests = stage_with_count(
        distinct_signatures.filter("copies > 1").selectExpr("digest", "id AS b")
    )
    exact_edges = broadcast_or_salted_lookup(
        signatures.selectExpr("id AS a", "digest"),
        duplicate_digests,
        ["digest"],
        "a",
        "inner",
    ).select("a", "b")

    blocks = _assign_blocks(
        texts,
        distinct_signatures,
        lsh_forest.find_candidate_edges(distinct_signatures, min_percent / 100),
        block_docs,
    )
    block_edges = stage(_links_within_blocks(blocks, shingle_words, min_percent))
    verified_edges = block_edges.select("a", "b").union(
        links_of_strays(block_edges, min_percent, block_docs)
    )
    components = stage_with_count(
        graph.non_singleton_components(exact_edges.union(verified_edges)).selectExpr(
            "node AS id", "first"
        )
    )
    return signatures.join(broadcast_if_small(*components), "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(first, id) AS component_id",
        "coalesce(first = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, unchanged.

    Rows that share an id are deduplicated by keeping the longest text. Ties are broken by text and then by the whole
    row cast to a string, both ascending.
    """
    groups = near_duplicate_groups(docs, shingle_words, min_percent).filter(
        "doc_id IS NOT NULL"
    )
    ids_to_dedupe = stage_with_count(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(ids.select("doc_id"), ids_to_dedupe.count)
        return docs.join(lookup, docs["doc_id"] == lookup["doc_id"], how)

    unique_docs = filter_docs_by_id(ids_to_dedupe.rows, "left_anti")
    duplicate_ids = ids_to_dedupe.rows.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = filter_docs_by_id(duplicate_ids, "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    order_by = [length("row.text").desc(), "row.text", col("row").cast("string")]
    longest_per_id = first_per_group(duplicate_rows, ["doc_id"], order_by)
    return unique_docs.union(longest_per_id.select("row.*"))


def _assign_blocks(
    texts: DataFrame, signatures: DataFrame, candidate_edges: DataFrame, block_docs: int
) -> DataFrame:
    """Assign each candidate text a ``family`` and a ``block``, which is null if the family fits in a single block.

    The pivot is replicated to every block of its family.
    """
    members, member_count = stage_with_count(
        graph.label_components(candidate_edges)
        .rows.toDF("id", "family")
        .join(
            candidate_edges.groupBy(col("a").alias("id")).agg(
                F.sum("prefix").alias("typical")
            ),
            "id",
        )
        .join(
            signatures.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles")), "id"
        )
    )
    large_families = stage_with_count(
        members.groupBy("family")
        .agg(
            required_block_count(col("n_shingles"), block_docs).alias("blocks"),
            F.max(struct("typical", "id"))["id"].alias("pivot"),
        )
        .filter("blocks > 1")
    )
    member_lookup = broadcast_if_small(
        broadcast_or_salted_lookup(members, large_families, ["family"], "id"),
        member_count,
    )
    block_ids = when(col("id") == col("pivot"), block_indices("blocks")).otherwise(
        array(assign_block("id", "blocks"))
    )
    return (
        texts.filter("text IS NOT NULL")
        .join(member_lookup, "id")
        .distinct()
        .withColumn("block", explode(block_ids))
    )


def _links_within_blocks(
    blocks: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Link each id ``a`` to the minimum id ``b`` of its connected component within the block.

    In multi-block families, each set's symmetric difference from the pivot is also emitted once, as ``differences``.
    """
    alphabet = non_whitespace_alphabet()

    def verify_block(block: pa.Table) -> pa.Table:
        texts = (utf8.as_py().decode(errors="replace") for utf8 in block["text"])
        shingle_sets = [shingle_set(text, shingle_words, alphabet) for text in texts]
        ids = block["id"].to_numpy()
        pivot_scores = block["typical"].to_numpy()
        block_id = block["block"][0].as_py()
        pivot = max(
            range(len(ids)),
            key=lambda row: (pivot_scores[row], ids[row], shingle_sets[row].tobytes()),
        )
        differences = [
            np.setxor1d(shingles, shingle_sets[pivot], assume_unique=True)
            for shingles in shingle_sets
        ]
        members = MemberSets(
            ids,
            np.array([len(shingles) for shingles in shingle_sets]),
            differences,
            min_percent,
        )
        all_indices = np.arange(len(ids))
        members.link([pivot], all_indices)
        members.link(
            np.flatnonzero(members.labels != members.labels[pivot]), all_indices
        )
        emit_mask = (block_id is not None) & ((ids != ids[pivot]) | (block_id == 0))
        output_diffs = [
            diff.view(np.int64) if emit else None
            for diff, emit in zip(differences, emit_mask)
        ]
        return pa.table(
            {
                "family": block["family"],
                "a": ids,
                "b": members.labels,
                "size": members.sizes,
                "settled": members.labels == members.labels[pivot],
                "differences": pa.array(output_diffs, pa.list_(pa.int64())),
            }
        )

    schema = "family bigint, a bigint, b bigint, size bigint, settled boolean, differences array<bigint>"
    projected = blocks.select(
        "family", "block", "id", "typical", col("text").cast("binary")
    )
    return projected.groupBy("family", "block").applyInArrow(verify_block, schema)
