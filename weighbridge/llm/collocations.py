"""Collocation mining: find frequent phrases whose parts rarely occur apart, excluding fragments of longer phrases."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, sort_array, struct

from weighbridge.llm.phrases import SHARD_BYTES, frequent_phrases
from weighbridge.operators.skew import salted_lookup, top_per_group, with_salt
from weighbridge.sources.workspace import stage, stage_with_count

# Maximum score, reached when a phrase's parts only ever occur together.
FULL_SCORE = 1_000_000
# Fan-in: the approximate number of partial top-k lists that each task merges.
_LISTS_PER_TASK = 32


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    fragment_percent: int = 80,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language, ranked by ``score``, then ``count``, then UTF-8 byte order.

    See :func:`frequent_phrases` for counting rules and edge cases. Each two-way split of a phrase gives the counts
    ``first_count`` and ``rest_count``, and a Dice coefficient in millionths, rounded down. The phrase's score is the
    minimum over its splits, with ties going to the earliest split. A phrase is dropped as a fragment if a longer
    frequent phrase accounts for at least ``fragment_percent`` percent of its count.

    The result also includes ``lang``, its total word count ``lang_words``, the 1-based ``rank``, and the ``left`` and
    ``right`` extensions: the ``count`` and added ``word`` of the most common frequent phrase with one more word on that
    side, if any.
    """
    counts = stage(frequent_phrases(docs, max_words, min_count, shard_bytes))
    # Checking one-word extensions is enough: a longer phrase is never more frequent than the extension it contains.
    extension_count = "CAST(greatest(left.count, right.count, 0) AS DECIMAL(20))"
    candidates = stage_with_count(
        _with_extensions(counts).filter(
            f"100 * {extension_count} < {fragment_percent} * CAST(count AS DECIMAL(20))"
        )
    )
    top_phrases = _top_k_per_language(
        _score_phrases(candidates.rows, counts), candidates.count, top
    )
    metric_cols = (
        "count",
        "cut.first_count",
        "cut.rest_count",
        "lang_words",
        "cut.score",
    )
    return top_phrases.selectExpr(
        "lang", "place AS rank", "phrase", *metric_cols, "left", "right"
    )


def _with_extensions(counts: DataFrame) -> DataFrame:
    """Return the multi-word phrases, each with its most frequent left and right one-word extension."""

    def get_extensions(side: str, direction: int) -> DataFrame:
        return counts.filter("n_words > 2").selectExpr(
            "lang",
            f"substring_index(phrase, ' ', {-direction} * (n_words - 1)) AS phrase",
            f"struct(count, substring_index(phrase, ' ', {direction}) AS word) AS {side}",
        )

    phrases = counts.filter("n_words > 1")
    for side, direction in (("left", 1), ("right", -1)):
        phrases = phrases.unionByName(
            get_extensions(side, direction), allowMissingColumns=True
        )
    agg_exprs = (
        F.max(name).alias(name) for name in ("count", "n_words", "left", "right")
    )
    return phrases.groupBy("phrase", "lang").agg(*agg_exprs)


def _score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each phrase's lowest-scoring split as ``cut``. The lookup join is salted because common words cause skew."""
    prefixes = (
        "transform(sequence(0, n_words - 1), k -> substring_index(phrase, ' ', k))"
    )
    suffixes = "transform(sequence(1, n_words - 1), k -> substring_index(phrase, ' ', k - n_words))"
    parts = phrases.selectExpr(
        "*", f"posexplode(concat({prefixes}, {suffixes})) AS (at, part)"
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "count AS part_count")
    with_part_counts = (
        salted_lookup(parts, part_counts, ["part", "lang"], "phrase", "inner")
        .groupBy(*phrases.columns)
        .agg(
            sort_array(collect_list(struct("at", "part_count")))["part_count"].alias(
                "parts"
            )
        )
    )
    first_count = "parts[k]"
    rest_count = "parts[n_words - 1 + k]"
    score = f"CAST(count AS DECIMAL(20)) * {2 * FULL_SCORE} div (CAST({first_count} AS DECIMAL(20)) + {rest_count})"
    split = f"named_struct('score', {score}, 'after', k, 'first_count', {first_count}, 'rest_count', {rest_count})"
    min_split = f"array_min(transform(sequence(1, n_words - 1), k -> {split}))"
    return with_part_counts.selectExpr(
        "* EXCEPT (parts)", "parts[0] AS lang_words", f"{min_split} AS cut"
    )


def _top_k_per_language(scored: DataFrame, max_rows: int, top: int) -> DataFrame:
    """Select the top k per language in salted rounds. For k this large, Spark would sort each language in one task."""
    order_by: list[Column | str] = [desc("cut.score"), desc("count"), "phrase"]
    while (num_buckets := ceil(max_rows / (_LISTS_PER_TASK * max(top, 1)))) > 1:
        scored = top_per_group(
            with_salt(scored, "phrase", num_buckets), ["lang", "salt"], order_by, top
        )
        max_rows = num_buckets * top
    return top_per_group(scored, ["lang"], order_by, top)
