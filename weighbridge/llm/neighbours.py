"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Each curve sorts the vectors and queries together by the Hilbert key of its own random projection and shift
(Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves", 2001). A query's
candidates are the vectors in a window around its position on each curve; they are merged and ranked by exact score.

The window is calibrated on a sample of the queries: it is the smallest that contains ``target_recall`` of their true
neighbours. It is narrow for clustered vectors and spans much of the table for unstructured ones. Each extra curve
allows a narrower window but shuffles every vector again, so the same sample determines the number of curves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    percentile,
    size,
    zeroifnull,
)

from weighbridge.llm.hilbert import hilbert_index
from weighbridge.llm.ordering import bounded_sample, running_totals
from weighbridge.operators.skew import (
    broadcast_if_small,
    first_per_group,
    lookup,
    top_per_group,
)
from weighbridge.sources.workspace import stage, stage_with_count

_CURVE_DIMENSIONS, _CURVE_BITS = 7, 9
# The grid spans +/- 8 standard deviations, and each curve shifts it by up to half a standard deviation.
_GRID_DEVIATIONS, _MAX_SHIFT = 8, 0.5
# A task scores one batch of queries against one block of vectors of at most 32 MB.
_BATCH_QUERIES = 2048
_MIN_BLOCK_ROWS = 1024
_MAX_BLOCK_NUMBERS = 1 << 22
_SCORES_AT_ONCE = 1 << 20
# Queries within this fraction of a window of each other are scored together.
_RUN_SPAN = 1 / 8
# Shuffling one vector takes about as long as scoring this many pairs.
_PAIRS_PER_MOVE = 300
# Enough score groups per neighbour that two of a query's top scores rarely share a group.
_GROUPS_PER_NEIGHBOUR = 16
_MIN_CURVES = 2
_CELL = ("curve", "block", "batch")
_FOUND = "query_id bigint, vec_id bigint, score double"
_FOUND_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Curves:
    """Maps vectors to Hilbert keys.

    An extra coordinate lifts the vectors onto a sphere, where the nearest neighbour has the largest inner product.
    """

    longest: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, num_curves: int) -> "Curves":
        """Generate random projections, scaled so that the sample has unit variance along each."""
        rng = np.random.default_rng(0)
        lifted = _lift_to_unit_sphere(sample / max_norm)
        projections = rng.normal(size=(num_curves, lifted.shape[1], _CURVE_DIMENSIONS))
        projections /= (lifted @ projections).std(axis=1, keepdims=True) + 1e-12
        shifts = rng.uniform(
            -_MAX_SHIFT, _MAX_SHIFT, (num_curves, 1, _CURVE_DIMENSIONS)
        )
        return cls(max_norm, lifted.mean(axis=0), projections, shifts)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return one row of Hilbert keys per curve. Queries are normalised because only their direction matters."""
        norms = np.where(is_query, np.linalg.norm(vectors, axis=1), self.longest)
        projected = (
            _lift_to_unit_sphere(vectors / norms[:, None]) - self.centre
        ) @ self.projections + self.shifts
        grid_coords = (
            (projected / _GRID_DEVIATIONS + 1) * 2 ** (_CURVE_BITS - 1)
        ).clip(0, 2**_CURVE_BITS - 1)
        return np.stack([hilbert_index(coords, _CURVE_BITS) for coords in grid_coords])


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    points = np.nan_to_num(points).clip(-1, 1)
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


class SearchCost(NamedTuple):
    """The number of ``pairs`` scored, their ``share`` of all possible pairs, and the ``copies`` shuffled per vector."""

    pairs: int
    share: float
    copies: float


@dataclass(frozen=True)
class Search:
    """A planned search for ``k`` neighbours within +/- ``window`` positions on each of ``curves`` curves.

    ``cells`` assigns the ``rows`` to tasks. ``vectors`` and ``queries`` are the row counts of each kind.
    """

    rows: DataFrame
    cells: DataFrame
    vectors: int
    queries: int
    k: int
    curves: int
    window: int

    @classmethod
    def plan(
        cls,
        vectors: DataFrame,
        queries: DataFrame,
        k: int = 20,
        max_curves: int = 8,
        target_recall: float = 0.97,
        sample_size: int = 512,
    ) -> "Search | None":
        """Index all vectors for :func:`nearest_neighbours`. Return ``None`` if either input has no valid rows."""
        rows = stage(
            _prepare_vectors(vectors, is_query=False).unionByName(
                _prepare_vectors(queries, is_query=True)
            )
        )
        max_sq_norm = expr(
            "max(aggregate(embedding, 0D, (s, x) -> s + pow(x, 2))) FILTER (WHERE NOT is_query) AS square"
        )
        stats = (
            rows.groupBy(size("embedding").alias("dimensions"))
            .agg(
                expr("count_if(NOT is_query) AS vectors"),
                expr("count_if(is_query) AS queries"),
                max_sq_norm,
            )
            .orderBy(desc("vectors"), "dimensions")
            .first()
        )
        if not (stats and stats.vectors and stats.queries):
            return None
        rows = rows.filter(size("embedding") == stats.dimensions)
        vector_sample, query_sample = (
            bounded_sample(
                rows.filter(col("is_query") == is_query), "id", sample_size
            ).toArrow()
            for is_query in (False, True)
        )
        positions = stage(
            _compute_curve_positions(
                rows,
                Curves.fit(
                    _embedding_matrix(vector_sample), stats.square**0.5, max_curves
                ),
                stats.vectors,
            )
        )
        min_windows = _calibrate_windows(
            _brute_force_search(rows.filter("NOT is_query"), query_sample, k),
            positions,
            max_curves,
            target_recall,
        )
        windows = {
            num_curves: max(k + 1, window)
            for num_curves, window in enumerate(min_windows, 1)
        }

        def estimate_cost(num_curves: int) -> float:
            coverage = 1 - max(1 - windows[num_curves] / stats.vectors, 0) ** 2
            return num_curves * (stats.queries * coverage + _PAIRS_PER_MOVE)

        num_curves = min(
            range(min(_MIN_CURVES, max_curves), max_curves + 1), key=estimate_cost
        )
        block_rows = max(
            _MIN_BLOCK_ROWS,
            min(windows[num_curves], _MAX_BLOCK_NUMBERS // stats.dimensions),
        )
        cells = _build_search_cells(
            positions.filter(col("curve") < num_curves),
            windows[num_curves],
            block_rows,
            stats.vectors,
        )
        return cls(
            rows,
            cells,
            stats.vectors,
            stats.queries,
            k,
            num_curves,
            windows[num_curves],
        )

    def neighbours(self) -> DataFrame:
        """Score the candidates in each query's windows, deduplicate across curves and return the top ``k``."""
        k, window = self.k, self.window

        def search_cell(cell: pa.Table) -> pa.Table:
            return _search_top_k(*_split_queries_and_vectors(cell), k, window)

        candidates = (
            self.cells.join(self.rows, ["is_query", "id"])
            .groupBy(*_CELL)
            .applyInArrow(search_cell, _FOUND)
        )
        return _rank_top_k(candidates.repartition("query_id").distinct(), k)

    def cost(self) -> SearchCost:
        """Compute the exact cost of :meth:`neighbours` from the curve positions alone."""
        window = self.window

        def compute_cell_cost(cell: pa.Table) -> pa.Table:
            queries, vectors = _split_queries_and_vectors(cell)
            num_pairs = sum(
                (query_slice.stop - query_slice.start)
                * (vector_slice.stop - vector_slice.start)
                for query_slice, vector_slice in _iter_query_batches(
                    queries, vectors, window
                )
            )
            return pa.table({"pairs": [num_pairs], "moved": [len(vectors)]})

        cell_costs = self.cells.groupBy(*_CELL).applyInArrow(
            compute_cell_cost, "pairs bigint, moved bigint"
        )
        num_pairs, num_shuffled = cell_costs.agg(F.sum("pairs"), F.sum("moved")).first()
        return SearchCost(
            num_pairs,
            num_pairs / (self.vectors * self.queries),
            num_shuffled / self.vectors,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    max_curves: int = 8,
    target_recall: float = 0.97,
    sample_size: int = 512,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the inner product ``score``. Both inputs need
    ``vec_id`` and ``embedding``; other columns are ignored. All vectors are indexed, and searched on two to
    ``max_curves`` curves. Curve fitting and window calibration each use at most ``sample_size`` rows.

    A query never matches its own id, and ties go to the smaller id. Rows are dropped if their id is null, or if their
    vector is null, zero, not of the most common dimension, or has a null or non-finite component. Rows are deduplicated
    by id, keeping the vector that sorts first. If either input is empty, so is the result.
    """
    if search := Search.plan(
        vectors, queries, k, max_curves, target_recall, sample_size
    ):
        return search.neighbours()
    return _rank_top_k(
        vectors.sparkSession.range(0).selectExpr(
            "id AS query_id", "id AS vec_id", "0D AS score"
        ),
        k,
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, max_queries: int = 1024
) -> DataFrame:
    """Return the exact neighbours of at most ``max_queries`` sampled queries, as ground truth for :func:`recall`.

    All vectors must have the same dimension.
    """
    # Sample independently of the queries used to calibrate the window.
    keyed_queries = _prepare_vectors(queries, is_query=True).withColumn(
        "draw", bitwise_not("id")
    )
    query_sample = bounded_sample(keyed_queries, "draw", max_queries).toArrow()
    return _brute_force_search(
        _prepare_vectors(vectors, is_query=False), query_sample, k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or ``None`` if ``exact`` is empty."""
    hits = exact.join(
        approximate.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(avg(zeroifnull("hit"))).first()[0]


def _prepare_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    valid_rows = df.selectExpr("bigint(vec_id) AS id", "embedding").filter(
        """id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    return first_per_group(valid_rows, ["id"], ["embedding"]).withColumn(
        "is_query", lit(is_query)
    )


def _compute_curve_positions(
    rows: DataFrame, curves: Curves, num_vectors: int
) -> DataFrame:
    """Compute each row's ``position`` (the number of preceding vectors) and query ordinal ``turn`` per ``curve``."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(
                _embedding_matrix(pa.table(batch)),
                batch["is_query"].to_numpy(zero_copy_only=False),
            )
            for curve, curve_keys in enumerate(keys):
                columns = {
                    "curve": np.full(len(curve_keys), curve),
                    "key": curve_keys,
                    "is_query": batch["is_query"],
                }
                yield pa.record_batch({**columns, "id": batch["id"]})

    keyed_rows = stage(
        rows.mapInArrow(
            compute_keys, "curve bigint, key bigint, is_query boolean, id bigint"
        )
    )
    indicators = {
        "queries": col("is_query").cast("int"),
        "vectors": (~col("is_query")).cast("int"),
    }
    return running_totals(
        keyed_rows, ["curve", "key", desc("is_query"), "id"], indicators
    ).selectExpr(
        "curve",
        "is_query",
        "id",
        f"vectors_before - curve * {num_vectors} AS position",
        "queries_before AS turn",
    )


def _calibrate_windows(
    exact: DataFrame, positions: DataFrame, num_curves: int, target_recall: float
) -> list[int]:
    """Return the window radius needed to reach ``target_recall`` of ``exact`` using the first 1, 2, ... curves."""
    pairs = broadcast_if_small(*stage_with_count(exact.select("query_id", "vec_id")))
    query_positions = (
        positions.filter("is_query")
        .selectExpr("id AS query_id", "curve", "position AS start")
        .join(pairs, "query_id")
    )
    vector_positions = (
        positions.filter("NOT is_query")
        .selectExpr("id AS vec_id", "curve", "position")
        .join(pairs, "vec_id")
    )
    grouped_pairs = query_positions.join(
        vector_positions, ["query_id", "vec_id", "curve"]
    ).groupBy("query_id", "vec_id")
    radius_exprs = (
        expr(f"min(abs(position - start) + 1) FILTER (WHERE curve <= {last_curve})")
        for last_curve in range(num_curves)
    )
    min_radii = grouped_pairs.agg(array(*radius_exprs).alias("reach"))
    windows = min_radii.agg(
        *(
            ceil(percentile(col("reach")[last_curve], target_recall))
            for last_curve in range(num_curves)
        )
    )
    return [window or 0 for window in windows.first()]


def _build_search_cells(
    positions: DataFrame, window: int, block_rows: int, num_vectors: int
) -> DataFrame:
    """Assign each query to the blocks its window overlaps, and replicate each block for every batch that queries it."""
    first = f"greatest(position - {window}, 0)"
    last = f"least(position + {window}, {num_vectors - 1})"
    overlapping_blocks = expr(
        f"sequence({first} div {block_rows}, {last} div {block_rows})"
    )
    batch = expr(f"turn div {max(_BATCH_QUERIES, block_rows // 4)}")
    query_cells = (
        positions.filter("is_query")
        .withColumn("block", explode(overlapping_blocks))
        .withColumn("batch", batch)
    )
    vector_blocks = positions.filter("NOT is_query").withColumn(
        "block", expr(f"position div {block_rows}")
    )
    cell_keys = query_cells.select("curve", "block", "batch").distinct()
    return query_cells.unionByName(
        lookup(vector_blocks, cell_keys, ["curve", "block"], "inner")
    )


def _brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_top_k(
                queries, pa.table(batch).sort_by("id"), k
            ).to_batches()

    return _rank_top_k(vectors.mapInArrow(search_partition, _FOUND), k)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _split_queries_and_vectors(cell: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a cell into queries and vectors, each sorted by curve position."""
    sorted_cell = cell.sort_by([("is_query", "descending"), ("position", "ascending")])
    num_queries = np.count_nonzero(cell["is_query"])
    return sorted_cell[:num_queries], sorted_cell[num_queries:]


def _window_bounds(
    queries: pa.Table, vectors: pa.Table, window: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end index in ``vectors`` of each query's window, or the full range without a window."""
    if not window:
        return np.zeros(len(queries), int), np.full(len(queries), len(vectors))
    query_positions = queries["position"].to_numpy()
    vector_positions = vectors["position"].to_numpy()
    return vector_positions.searchsorted(
        query_positions - window
    ), vector_positions.searchsorted(query_positions + window, "right")


def _iter_query_batches(
    queries: pa.Table, vectors: pa.Table, window: int | None
) -> Iterator[tuple[slice, slice]]:
    """Yield slices of adjacent queries, each with the slice of vectors that their windows cover."""
    (starts, ends), batch_start = _window_bounds(queries, vectors, window), 0
    positions = queries["position"].to_numpy() if window else starts
    max_batch_ends = positions.searchsorted(
        positions + (window or 0) * _RUN_SPAN, "right"
    )
    while batch_start < len(positions):
        max_batch_size = _SCORES_AT_ONCE // max(
            ends[max_batch_ends[batch_start] - 1] - starts[batch_start], 1
        )
        batch_end = min(
            max_batch_ends[batch_start], batch_start + max(max_batch_size, 1)
        )
        if starts[batch_start] < ends[batch_end - 1]:
            yield slice(batch_start, batch_end), slice(
                starts[batch_start], ends[batch_end - 1]
            )
        batch_start = batch_end


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's ``k``-th highest score, sorting only the maxima of groups of scores."""
    num_groups = min(_GROUPS_PER_NEIGHBOUR * k, scores.shape[1])
    maxima = (
        scores[:, scores.shape[1] % num_groups :]
        .reshape(len(scores), -1, num_groups)
        .max(axis=1)
    )
    return np.sort(maxima, axis=1)[:, -min(k, num_groups)]


def _earlier_duplicate_indices(vectors: np.ndarray, lag: int) -> np.ndarray:
    """Return the row index of each vector's ``lag``-th previous duplicate, or -1 if there is none."""
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    duplicate_idx = np.full(len(vectors), -1)
    order = np.argsort(row_bytes, kind="stable")
    sorted_rows = row_bytes[order]
    duplicate_idx[order[lag:]] = np.where(
        sorted_rows[lag:] == sorted_rows[:-lag], order[:-lag], -1
    )
    return duplicate_idx


def _search_top_k(
    queries: pa.Table, vectors: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return each query's top ``k`` vectors, optionally within a window. Duplicate vectors must be ordered by id.

    A matrix product shortlists the candidates, with one extra in case a query matches itself. A vector is skipped if
    ``k + 1`` of its duplicates precede it in the window. Scores are then recomputed pair by pair, so that a pair's
    score is bit-identical in every task and duplicate vectors tie.
    """
    if not len(queries):
        return _FOUND_SCHEMA.empty_table()
    query_matrix = _embedding_matrix(queries)
    vector_matrix = _embedding_matrix(vectors)
    query_ids = np.array(queries["id"])
    vector_ids = np.array(vectors["id"])
    tolerance = (
        4
        * vector_matrix.shape[1]
        * np.finfo(float).eps
        * np.abs(query_matrix)
        @ np.abs(vector_matrix).max(axis=0)
    )
    result_batches = []
    (starts, ends), duplicate_idx = _window_bounds(
        queries, vectors, window
    ), _earlier_duplicate_indices(vector_matrix, k + 1)
    for query_slice, vector_slice in _iter_query_batches(queries, vectors, window):
        approx_scores = query_matrix[query_slice] @ vector_matrix[vector_slice].T
        for row_scores, start, end in zip(
            approx_scores,
            starts[query_slice] - vector_slice.start,
            ends[query_slice] - vector_slice.start,
        ):
            row_scores[:start] = row_scores[end:] = -np.inf
        thresholds = np.fmax(
            _top_k_lower_bound(approx_scores, k + 1) - tolerance[query_slice],
            np.finfo(float).min,
        )
        is_candidate = approx_scores >= thresholds[:, None]
        if duplicate_idx[vector_slice].max() >= vector_slice.start:
            is_candidate &= duplicate_idx[vector_slice] < starts[query_slice, None]
        pairs = np.divmod(
            np.flatnonzero(is_candidate), approx_scores.shape[1]
        ) + np.array([[query_slice.start], [vector_slice.start]])
        query_idx, vector_idx = pairs = pairs[
            :, query_ids[pairs[0]] != vector_ids[pairs[1]]
        ]
        chunks = np.array_split(
            pairs,
            len(query_idx) * vector_matrix.shape[1] // _SCORES_AT_ONCE + 1,
            axis=1,
        )
        scores = np.concatenate(
            [
                (query_matrix[query_chunk] * vector_matrix[vector_chunk]).sum(axis=1)
                for query_chunk, vector_chunk in chunks
            ]
        )
        order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        result_batches.append(
            pa.record_batch(
                [
                    query_ids[query_idx[top_k]],
                    vector_ids[vector_idx[top_k]],
                    scores[top_k],
                ],
                _FOUND_SCHEMA,
            )
        )
    return pa.Table.from_batches(result_batches, _FOUND_SCHEMA).combine_chunks()
