from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import create_map, expr, lit

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    plan,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import jobs, jobs_sql
from weighbridge.llm.exact_duplicates import (
    RepeatFilter,
    drop_exact_duplicates,
    exact_duplicate_groups,
    text_digest,
)
from weighbridge.sources.workspace import stage_with_count


def naive_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    result = []
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        result += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text).hexdigest())
            for doc_id in ids
        ]
    return sorted(result, key=lambda row: [(value is not None, value) for value in row])


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    long_text = prose(1, 200_000)
    rows = [(None, "no id"), (None, "Word"), (-5, "wORD"), (1, None), (2, ""), (3, " ")]
    rows += [(4, "ÉA"), (5, "éA"), (6, "Éa")]
    return [
        *rows,
        (7, long_text),
        (8, f"{long_text}."),
        (9, long_text.replace("k", "K")),
        *[(10, "twice")] * 2,
        (10, "TWICE"),
    ]


def test_groups_edge_case_rows_without_python_udfs(spark, odd_rows):
    groups = exact_duplicate_groups(
        with_conflicting_columns(documents(spark, odd_rows))
    )
    assert collect_sorted_tuples(groups) == naive_duplicate_groups(odd_rows)
    assert collect_sorted_tuples(
        groups.filter("doc_id BETWEEN 1 AND 6"), "keep_id"
    ) == [(2,), (2,), (3,), (5,), (6,), (6,)]
    assert "Python" not in plan(groups) and "Arrow" not in plan(groups)


def test_keeps_one_row_per_text_and_preserves_columns(spark, odd_rows):
    docs = with_conflicting_columns(documents(spark, odd_rows)).withColumn(
        "tags", create_map(lit("a"), "doc_id")
    )
    deduplicated_df = drop_exact_duplicates(docs)
    actual = collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.columns == docs.columns and actual[-1] == (10, "TWICE")
    assert [doc_id for doc_id, _ in actual] == [None, -5, 2, 3, 5, 6, 8, 9, 10]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        exact_duplicate_groups(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 256, 1 << 20])
def test_duplicate_groups_are_complete_for_any_filter_size(spark, max_filter_bytes):
    texts = [f"text {i}" for i in range(600) for _ in range(1 + i % 9 * (i < 200))]
    rows = list(enumerate([*texts, *["hot"] * 701]))
    assert collect_sorted_tuples(
        exact_duplicate_groups(documents(spark, rows), max_filter_bytes)
    ) == naive_duplicate_groups(rows)


def test_nearly_all_unique_rows_bypass_shuffle(spark):
    text = expr(
        "string(CASE WHEN id < 1000 THEN id div 2 WHEN id < 1600 THEN id - id % 3 ELSE id END)"
    )
    digests = stage_with_count(
        spark.range(50_000).select("id", text_digest(text).alias("digest"))
    )
    unique_df, candidates_df = RepeatFilter.build(digests).split(digests.rows)
    assert unique_df.count() + candidates_df.count() == 50_000
    assert (
        candidates_df.filter("id < 1599").count() == 1599
        and candidates_df.count() < 1599 + 200
    )
    assert "Exchange" not in plan(unique_df).partition("BroadcastExchange")[0]


def test_sample_corpus_matches_sql_reference(spark, sample):
    assert_same_rows(
        jobs.exact_duplicates(spark, sample).toArrow(),
        run_sql(jobs_sql.EXACT_DUPLICATES, sample),
    )
