from math import floor, inf, nan

import numpy as np
import pytest

from tests.llm.corpus import (
    write_corpus_tables,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import jobs
from weighbridge.llm.tables import read_table
from weighbridge.llm.whitening import whiten


def table(spark, rows, element_type="double"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def naive_whitening(
    train: np.ndarray, vectors: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened coordinates and explained variance ratios using SVD, without forming a covariance matrix."""
    mean = train.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(train - mean, full_matrices=False)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    coordinates = (
        (vectors - mean)
        @ axes[:components].T
        / singular_values[:components]
        * len(train) ** 0.5
    )
    return coordinates, (singular_values**2 / (singular_values**2).sum())[:components]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_duplicate_vectors_are_counted_once_or_weighted_by_frequency(
    spark, weigh_copies
):
    matrix = np.random.default_rng(1).normal(size=(600, 6)) * np.arange(1, 7) + 1e6
    matrix[::3] = matrix[0]
    result, model, error = whiten(
        with_conflicting_columns(table(spark, enumerate(matrix.tolist()))),
        4,
        weigh_copies,
    )
    expected, variance_ratios = naive_whitening(
        matrix if weigh_copies else np.unique(matrix, axis=0), matrix, 4
    )
    _, copies, actual = zip(
        *collect_sorted_tuples(result, "vec_id", "copies", "whitened")
    )
    assert (
        model.mean.weight == (600 if weigh_copies else 401)
        and copies == (200, 1, 1) * 200
    )
    assert np.array(actual) == pytest.approx(
        expected, abs=1e-7
    ) and model.explained == pytest.approx(variance_ratios)
    assert error < 1e-12


def test_edge_case_rows_match_hand_computed_values(spark):
    valid = [
        (None, [2.0, 0.0]),
        (1, [-2.0, 0.0]),
        (1, [-2.0, -0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
    ]
    invalid = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1e200, 1.0],
        [9.0, 9.0, 9.0],
    ]
    result, model, _ = whiten(table(spark, [*valid, *enumerate(invalid, 10)]))
    sqrt2 = 2**0.5
    assert model.explained == pytest.approx([0.8, 0.2])
    assert collect_sorted_tuples(result) == [
        (None, 1, pytest.approx([sqrt2, 0]), 64),
        *[(1, 2, pytest.approx([-sqrt2, 0]), 64)] * 2,
        (2, 1, pytest.approx([0, sqrt2]), 16),
        (3, 1, pytest.approx([0, -sqrt2]), 16),
    ]


def test_integers_beyond_double_precision_stay_exact(spark):
    offset = 2**61
    vectors = [[offset + 1, -offset], [offset - 1, -offset], [offset, 10**12 - offset]]
    result, model, error = whiten(
        table(spark, enumerate(vectors), "bigint"), components=1
    )
    assert model.mean.sums == [3 * offset, 10**12 - 3 * offset] and error < 1e-12
    assert [
        deviation
        for _, deviation in collect_sorted_tuples(result, "vec_id", "deviation")
    ] == [9 + 10**24] * 2 + [4 * 10**24]


def test_weighted_sums_beyond_64_bits_stay_exact(spark):
    offset = 2**61
    vectors = [[offset + 1, -offset]] * 40 + [[offset - 3, 7]] * 10
    _, model, error = whiten(
        table(spark, enumerate(vectors), "bigint"), weigh_copies=True
    )
    assert model.mean == (50, [50 * offset + 10, 70 - 40 * offset]) and error < 1e-12


def test_fitted_model_whitens_unseen_data(spark):
    train, held_out = np.random.default_rng(2).normal(size=(2, 60, 3)) * [1, 2, 3] + 5
    held_out[::2] = held_out[0]
    model = whiten(table(spark, enumerate(train.tolist())), components=2).model
    invalid = [None, [], [1.0, None, 1.0], [nan, 1.0, 1.0], *[[9.0, 9.0]] * 100]
    result = model.transform(
        with_conflicting_columns(
            table(spark, enumerate([*held_out.tolist(), *invalid]))
        )
    )
    ids, copies, actual = zip(*collect_sorted_tuples(result))
    assert ids == tuple(range(60)) and copies == (30, 1) * 30
    assert np.array(actual) == pytest.approx(naive_whitening(train, held_out, 2)[0])
    assert model.transform(table(spark, [])).isEmpty()


def test_handles_tied_variances_and_zero_variance_dimensions(spark):
    square = [[1, 1, 5], [1, -1, 5], [-1, 1, 5], [-1, -1, 5]]
    result, model, error = whiten(table(spark, enumerate(square), "int"))
    assert model.explained == pytest.approx([0.5, 0.5]) and error < 1e-12
    assert [
        np.hypot(*vec) for (vec,) in collect_sorted_tuples(result, "whitened")
    ] == pytest.approx([2**0.5] * 4)


@pytest.mark.parametrize(
    "vectors", [[], [None], [[1.0, 2.0]] * 3, [[1.0, 2.0], [1.001, 2.001], [1e30, 0.0]]]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    data_dir = write_corpus_tables(
        tmp_path, embeddings=table(spark, enumerate(vectors), "float")
    )
    assert jobs.whitened_embeddings(spark, data_dir).isEmpty()


def test_whitening_matches_svd_reference_on_sample_embeddings(spark, sample, tmp_path):
    source = read_table(spark, sample, "embeddings")
    embeddings = source.union(
        source.filter("vec_id % 7 = 0").withColumn("vec_id", -1 - source["vec_id"])
    )
    quantized = np.array(
        [
            [floor(64 * x) + 10**6 for x in row[1]]
            for row in collect_sorted_tuples(embeddings, "vec_id", "embedding")
        ]
    )
    distinct = np.unique(quantized, axis=0)
    expected, variance_ratios = naive_whitening(distinct, quantized, 16)
    actual = collect_sorted_tuples(
        jobs.whitened_embeddings(
            spark, write_corpus_tables(tmp_path, embeddings=embeddings)
        )
    )
    _, component, n, deviation, whitened, explained, error = (
        np.reshape(column, (-1, 16)) for column in zip(*actual)
    )
    assert (
        (component == np.arange(1, 17)).all()
        and (n == len(distinct)).all()
        and len(n) == len(quantized) > len(distinct)
    )
    assert (
        deviation.T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert whitened == pytest.approx(expected, abs=1e-8) and explained[
        0
    ] == pytest.approx(variance_ratios)
    assert len(np.unique(error)) == 1 and error[0, 0] < 1e-12
