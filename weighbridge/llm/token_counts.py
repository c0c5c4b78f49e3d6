"""Exact token statistics for a corpus, derived from a histogram of document lengths in tokens.

The corpus is tokenized once, and each task shuffles one row per distinct length. A corpus of T tokens has fewer than
sqrt(2T) + 1 distinct lengths, so the histogram is small enough to store and query repeatedly.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, when

from weighbridge.llm.bpe import ByteBpe
from weighbridge.llm.ordering import running_totals
from weighbridge.sources.workspace import stage


def length_histogram(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Count the documents (``n_docs``) of each tokenized length (``n_tokens``).

    Only ``text`` is read. Every row is counted, including duplicates. Null and empty texts have length 0, and long
    texts are not truncated. Empty input yields an empty histogram.
    """
    return (
        docs.select(tokenizer.count("text").alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )


def suffix_sums(histogram_df: DataFrame) -> DataFrame:
    """Compute suffix sums over a histogram, or a union of histograms, returning one row per length.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of this length or longer. ``truncated_tokens`` is the
    token count after truncating every document to this length. ``total_docs`` and ``total_tokens`` are corpus totals.
    """
    merged_df = stage(
        histogram_df.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    )
    measures = {"docs": col("n_docs"), "tokens": col("n_docs") * col("n_tokens")}
    return running_totals(merged_df, [desc("n_tokens")], measures).selectExpr(
        "n_tokens",
        "n_docs",
        "docs_before + n_docs AS docs_at_least",
        "tokens_before + n_docs * n_tokens AS tokens_at_least",
        "tokens_total - tokens_before + docs_before * n_tokens AS truncated_tokens",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def length_quantiles(
    suffix_sums_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` at which the cumulative fraction of documents reaches each ``probability``.

    ``suffix_sums_df`` is the output of :func:`suffix_sums`. An empty corpus yields no rows.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Probabilities must lie between 0 and 1")
    probability_array = lit(
        [Decimal(str(probability)) for probability in probabilities]
    ).cast("array<decimal(13, 12)>")
    return (
        suffix_sums_df.withColumn("share", explode(probability_array))
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(col("share").cast("double").alias("probability"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(
    suffix_sums_df: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Count truncated documents (``docs_cut``), ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    ``suffix_sums_df`` is the output of :func:`suffix_sums`. The limits need not match a length in the histogram. An
    empty corpus yields no rows.
    """
    exceeds_limit = col("n_tokens") > col("context_limit")
    return (
        suffix_sums_df.withColumn(
            "context_limit", explode(lit(list(context_limits)).cast("array<bigint>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0)).alias(
                "docs_cut"
            ),
            F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0)).alias(
                "their_tokens"
            ),
        )
        .withColumn("tokens_lost", expr("their_tokens - docs_cut * context_limit"))
        .selectExpr(
            "context_limit",
            "docs_cut",
            "total_tokens - tokens_lost AS tokens_kept",
            "tokens_lost",
        )
    )
