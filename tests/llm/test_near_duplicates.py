from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import families, jobs, lsh_forest
from weighbridge.llm.families import MemberSets, hopeful_members
from weighbridge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from weighbridge.llm.tables import read_table
from weighbridge.operators import graph
from weighbridge.session import with_defaults


def naive_near_duplicate_groups(
    rows: list[tuple[int, str | None]], n: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if (
            5 * min(len(shingles_a), len(shingles_b))
            >= 4 * max(len(shingles_a), len(shingles_b))
            > 0
        ):
            if 9 * len(shingles_a & shingles_b) >= 4 * (
                len(shingles_a) + len(shingles_b)
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_splitting_large_cluster_into_blocks_preserves_groups(spark, either_join):
    base = prose(1, 150)
    cluster = [apply_random_edits(base, seed % 13, seed) for seed in range(150)]
    variants = [
        apply_random_edits(text, 7, 1000 + seed)
        for seed, text in enumerate(cluster[:60])
    ]
    boilerplate = [f"{base} {prose(seed, 70)}" for seed in range(200, 240)]
    rows = list(
        enumerate(
            Random(0).sample(
                [
                    *cluster,
                    *variants,
                    *boilerplate,
                    apply_random_edits(boilerplate[0], 9, 7),
                ],
                251,
            )
        )
    )
    expected = naive_near_duplicate_groups(rows, 2)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(documents(spark, rows), shingle_words=2, block_docs=4)
        )
        == expected
    )


def test_templated_pages_are_pruned_before_pairwise_comparison(spark, monkeypatch):
    def record_counts(members):
        counts.append(
            (members.count(), (candidates := hopeful_members(members)).count())
        )
        return candidates

    # The pages are about 73% similar. Only the last few, which extend earlier pages, are near-duplicates.
    template, counts = prose(1, 150), []
    pages = [f"{template} {prose(seed, 28)}" for seed in range(2, 602)]
    rows = list(
        enumerate(
            [
                *pages,
                *(f"{page} {prose(-n, 20)}" for n, page in enumerate(pages[::50], 700)),
            ]
        )
    )
    monkeypatch.setattr(families, "hopeful_members", record_counts)
    expected = naive_near_duplicate_groups(rows, 2)
    assert sum(is_canonical for *_, is_canonical in expected) == 600
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(
                documents(spark, rows), shingle_words=2, block_docs=16
            )
        )
        == expected
    )
    [(member_count, candidate_count)] = counts
    assert member_count > 550 and candidate_count < 10


@pytest.mark.parametrize("rare_up_to", [2, 12])
def test_unmatched_member_groups_are_independent_of_rare_shingle_threshold(
    spark, monkeypatch, rare_up_to
):
    rng = Random(rare_up_to)
    pivot = frozenset(range(3, 43))
    sets = [
        frozenset(range(40)) ^ {int(rng.paretovariate(0.3)) for _ in range(8)}
        for _ in range(150)
    ]
    rows = [
        (0, n, n, len(shingles), False, sorted(shingles ^ pivot))
        for n, shingles in enumerate(sets)
    ]
    schema = "family bigint, a bigint, b bigint, size bigint, settled boolean, differences array<bigint>"
    monkeypatch.setattr(families, "_RARE_UP_TO", rare_up_to)
    labels = list(range(150))
    for a, b in families.links_of_strays(
        spark.createDataFrame(rows, schema), 80, 8
    ).collect():
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    expected = naive_near_duplicate_groups(
        [(n, " ".join(map(str, shingles))) for n, shingles in enumerate(sets)], 1
    )
    assert (
        labels == [label for _, _, label, _ in expected] and 10 < len(set(labels)) < 140
    )


def test_two_revisions_are_grouped_regardless_of_copy_count(spark):
    rows, expected = [], []
    for seed in range(6):
        # The pages and their stamp suffixes are synthetic. The two revisions are about 82% similar.
        page = prose(seed, 4000)
        copies = [
            f"{revision} stamp{i}"
            for revision in (page, apply_random_edits(page, 82, seed))
            for i in range(40)
        ]
        rows += enumerate(copies, len(rows))
        expected += naive_near_duplicate_groups(rows[-80:], 5)
    assert sum(is_canonical for *_, is_canonical in expected) == 6
    assert (
        collect_sorted_tuples(near_duplicate_groups(documents(spark, rows))) == expected
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start: int, stop: int) -> str:
        return " ".join(f"w{n}" for n in range(start, stop))

    texts = [
        make_text(0, 100),
        make_text(0, 80),
        make_text(200, 300),
        make_text(200, 279),
        *(make_text(n, n + 100) for n in range(600, 400, -10)),
    ]
    groups = near_duplicate_groups(documents(spark, texts), shingle_words=1)
    assert [
        group for _, group in collect_sorted_tuples(groups, "doc_id", "component_id")
    ] == [0, 0, 2, 3] + [4] * 20


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = prose(1, 150_000)
    rows = [
        (None, "one"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "One"),
        (5, "One"),
        (6, " oNE\x0b"),
    ]
    rows += [
        (7, "É b"),
        (8, "é b"),
        (9, "é\xa0b"),
        (10, long_text),
        (11, long_text + " more"),
        (12, "x y z"),
        (13, "x y z"),
    ]
    return with_conflicting_columns(
        documents(
            spark, [*rows, (13, "p q"), (14, "p q"), (20, "short"), (20, "the longer")]
        )
    )


def test_grouping_handles_edge_case_rows(odd_docs):
    actual = collect_sorted_tuples(near_duplicate_groups(odd_docs))
    assert [row for row in actual if row[0] not in (10, 11)] == [
        (None, 1, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
        *(
            (doc_id, 1, group, doc_id == group)
            for doc_id, group in [(5, 5), (5, 5), (6, 5), (7, 7), (8, 8), (9, 9)]
        ),
        *((doc_id, 1, 12, doc_id == 12) for doc_id in (12, 13, 13, 14)),
        *[(20, 1, 20, True)] * 2,
    ]
    assert [row[2:] for row in actual if row[1] > 100_000] == [(10, True), (10, False)]


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduped = drop_near_duplicates(
        odd_docs.union(odd_docs.filter("doc_id = 5").withColumn("label", lit("a tie")))
    )
    actual = collect_sorted_tuples(deduped, "doc_id", "text")
    assert deduped.columns == odd_docs.columns and actual[-1] == (20, "the longer")
    assert [doc_id for doc_id, _ in actual] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        12,
        20,
    ]
    assert deduped.filter("doc_id = 5").first().label == "a tie"


def test_deduplication_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_dense_regions_use_greater_search_depth():
    depths = lsh_forest.region_depths(
        np.array([0] * 50 + [9] * 32 + [5] * 10 + [0] * 5 + [16] * 3)
    )
    assert depths.tolist() == [3] * 50 + [9] * 33 + [5] * 10 + [3] * 8


def test_finds_candidate_edges_across_partitions(spark):
    keys = [bytes([0] * 16 + [last_byte]) for last_byte in range(3)]
    rows = [(i, [key], bytes(48)) for i, key in enumerate(keys)]
    signatures = spark.createDataFrame(
        rows, "id bigint, keys array<binary>, sketch binary"
    )
    assert set(
        collect_sorted_tuples(
            lsh_forest.find_candidate_edges(signatures, 0.8), "a", "b"
        )
    ) == {(0, 0), (1, 0), (2, 0)}


@pytest.mark.parametrize("batch_rows, distinct_keys", [(10_000, 1), (50, 200)])
def test_links_similar_clusters_separated_by_dissimilar_cluster(
    spark, batch_rows, distinct_keys
):
    rows = [
        (
            200 * cluster + i,
            [bytes([0] * 4 + [cluster] * 12 + [i % distinct_keys])],
            bytes([255 * (cluster == 1)] * 48),
        )
        for cluster in range(3)
        for i in range(200)
    ]
    signatures = spark.createDataFrame(
        rows, "id bigint, keys array<binary>, sketch binary"
    )
    with with_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        components = collect_sorted_tuples(
            graph.non_singleton_components(
                lsh_forest.find_candidate_edges(signatures, 0.8)
            ),
            "node",
            "first",
        )
    assert [component_id for _, component_id in components] == [0] * 200 + [
        200
    ] * 200 + [0] * 200


@pytest.mark.parametrize("pivot", [(0, 0), (0, 9000), (5000, 20_000)])
def test_member_labels_are_independent_of_pivot(pivot):
    sets = [
        np.arange(*bounds)
        for bounds in [(0, 9000), (1000, 10_000), (2001, 11_001), (0, 0), (0, 0)]
    ]
    differences = [np.setxor1d(shingles, np.arange(*pivot)) for shingles in sets]
    members = MemberSets(
        np.arange(5), np.array([len(shingles) for shingles in sets]), differences, 80
    )
    members.link(range(5), np.arange(5))
    assert members.labels.tolist() == [0, 0, 2, 3, 4]


def test_groups_match_brute_force_on_sample_corpus(spark, sample):
    rows = collect_sorted_tuples(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        jobs.near_duplicate_components(spark, sample)
    ) == naive_near_duplicate_groups(rows, 2)
