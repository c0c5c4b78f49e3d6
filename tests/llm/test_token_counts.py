from collections import Counter

import pytest

from tests.llm.corpus import documents, collect_sorted_tuples, with_conflicting_columns
from weighbridge.llm import jobs, token_counts
from weighbridge.llm.bpe import ByteBpe
from weighbridge.llm.tables import read_table

BYTE_LEVEL_TOKENIZER = ByteBpe({bytes([byte]): byte for byte in range(256)})


@pytest.fixture(scope="module")
def sums(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "abc"),
        (3, "abc"),
        (None, "é!"),
        *((n, "x" * 10) for n in range(4, 8)),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (8, "ab " * 100_000)]))
    return token_counts.suffix_sums(
        token_counts.length_histogram(docs, BYTE_LEVEL_TOKENIZER)
    )


def test_suffix_sums_count_null_duplicate_and_long_rows(sums):
    assert collect_sorted_tuples(sums) == [
        (0, 2, 10, 300_049, 0, 10, 300_049),
        (3, 3, 8, 300_049, 24, 10, 300_049),
        (10, 4, 5, 300_040, 59, 10, 300_049),
        (300_000, 1, 1, 300_000, 300_049, 10, 300_049),
    ]


def test_quantiles_are_exact_at_bucket_boundaries(sums):
    quantiles = token_counts.length_quantiles(sums, [0, 0.2, 0.21, 0.5, 0.9, 0.91, 1])
    assert [length for _, length in collect_sorted_tuples(quantiles)] == [
        0,
        0,
        3,
        3,
        10,
        300_000,
        300_000,
    ]


def test_truncated_totals_support_limits_absent_from_histogram(sums):
    assert collect_sorted_tuples(
        token_counts.truncated_totals(sums, [0, 4, 10, 10**6])
    ) == [
        (0, 8, 0, 300_049),
        (4, 5, 29, 300_020),
        (10, 1, 59, 299_990),
        (10**6, 0, 300_049, 0),
    ]


def test_histograms_can_be_merged(sums):
    merged = token_counts.suffix_sums(sums.union(sums))
    assert collect_sorted_tuples(merged, "n_tokens", "n_docs", "truncated_tokens")[
        :2
    ] == [(0, 4, 0), (3, 6, 48)]


def test_empty_corpus_returns_no_rows(spark):
    empty = token_counts.suffix_sums(
        token_counts.length_histogram(documents(spark, []), BYTE_LEVEL_TOKENIZER)
    )
    assert empty.isEmpty()
    assert (
        token_counts.length_quantiles(empty, [0.5]).isEmpty()
        and token_counts.truncated_totals(empty, [8]).isEmpty()
    )


def test_histogram_matches_naive_counts_on_sample_corpus(spark, sample, expected_ids):
    lengths = [
        len(expected_ids(text))
        for (text,) in collect_sorted_tuples(
            read_table(spark, sample, "documents"), "text"
        )
    ]
    actual = collect_sorted_tuples(
        jobs.token_length_histogram(spark, sample),
        "n_tokens",
        "n_docs",
        "truncated_tokens",
        "quantile",
    )
    assert actual == [
        (
            limit,
            count,
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
        )
        for limit, count in sorted(Counter(lengths).items())
    ]
