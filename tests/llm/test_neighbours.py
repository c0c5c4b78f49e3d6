from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_tuples, with_conflicting_columns
from weighbridge.llm import jobs, neighbours
from weighbridge.llm.neighbours import (
    Search,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from weighbridge.llm.tables import read_table


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).repartition(3)


def exact_neighbour_pairs(
    matrix: np.ndarray, stride: int, k: int
) -> set[tuple[int, int]]:
    scores = matrix @ matrix.T - np.diag(np.full(len(matrix), inf))
    return {
        (query, vec_id)
        for query in range(0, len(matrix), stride)
        for vec_id in np.argsort(-scores[query])[:k]
    }


def test_handles_invalid_vectors_duplicate_ids_and_ties(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.5]),
        (4, [7.0, 7.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors = with_conflicting_columns(
        table(spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)])
    )
    assert collect_sorted_tuples(
        nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (3, 5)"))
    ) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
        (4, 1, 0, -1.0),
        (4, 2, 5, -1.5),
        (4, 3, 3, -2.5),
    ]


def test_empty_tables_and_single_vector_have_no_neighbours(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0])])
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(vectors, queries).isEmpty()


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    matrix = np.random.default_rng(1).normal(size=(900, 8))
    matrix[::3] = matrix[0]
    vectors = table(
        spark,
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()),
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id IN (3, 600)"), k=3)
    assert collect_sorted_tuples(result, "query_id", "vec_id") == [
        (3, 0),
        (3, 6),
        (3, 9),
        (600, 0),
        (600, 3),
        (600, 6),
    ]


@pytest.mark.parametrize("window", [None, 1, 7, 150])
@pytest.mark.parametrize("k", [1, 5, 700])
def test_windowed_top_k_handles_ties_and_duplicates(k, window):
    matrix = np.random.default_rng(k).integers(-3, 4, size=(600, 3)).astype(float)
    matrix[200:400] = 3
    vectors = pa.table(
        {"id": np.arange(600), "position": np.arange(600), "embedding": list(matrix)}
    )
    expected = []
    for query in range(0, 600, 7):
        candidates = [
            vec_id
            for vec_id in range(600)
            if 0 < abs(vec_id - query) <= (window or inf)
        ]
        scores = matrix @ matrix[query]
        expected += [
            (query, vec_id, scores[vec_id])
            for vec_id in sorted(candidates, key=lambda i: -scores[i])[:k]
        ]
    result = neighbours._search_top_k(
        vectors.take(np.arange(0, 600, 7)), vectors, k, window
    )
    assert [tuple(row.values()) for row in result.to_pylist()] == expected


def test_unnormalized_clusters_have_high_recall_regardless_of_block_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(50, 32))[rng.integers(50, size=3000)] + 0.1 * rng.normal(
        size=(3000, 32)
    )
    vectors = table(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 5 = 0")
    approx = nearest_neighbours(vectors, queries, k=10, sample_size=150)
    exact = exact_neighbours(vectors, queries, 10)
    assert set(
        collect_sorted_tuples(exact, "query_id", "vec_id")
    ) == exact_neighbour_pairs(matrix, 5, 10)
    assert recall(approx, exact) >= 0.9
    monkeypatch.setattr(neighbours, "_MIN_BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbours, "_BATCH_QUERIES", 30)
    assert collect_sorted_tuples(
        nearest_neighbours(vectors, queries, k=10, sample_size=150)
    ) == collect_sorted_tuples(approx)


def test_search_scores_small_fraction_of_pairs_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(200, 32))[
        rng.integers(200, size=8000)
    ] + 0.1 * rng.normal(size=(8000, 32))
    vectors = table(
        spark,
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()),
    )
    queries = vectors.filter("vec_id % 20 = 0")
    search = Search.plan(vectors, queries, sample_size=200)
    pairs, fraction, copies = search.cost()
    assert recall(search.neighbours(), exact_neighbours(vectors, queries)) >= 0.9
    assert (
        fraction < 0.2
        and copies <= search.curves
        and pairs <= 1.1 * 400 * search.curves * (2 * search.window + 1)
    )


def test_recall_and_scores_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    matrix = np.array(
        [
            vector
            for _, vector in collect_sorted_tuples(
                read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    actual = collect_sorted_tuples(jobs.embedding_neighbours(spark, data_dir))
    expected = exact_neighbour_pairs(matrix, 20, 20)
    assert len(actual) == len(expected)
    assert len(
        expected & {(query, vec_id) for query, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], abs=1e-14
    )
