"""PCA whitening of embeddings: project onto the principal components and scale to unit variance.

Vectors are deduplicated, and each distinct vector is weighted by its row count or by one in the fit. Tasks compute
partial scatter matrices from their centred, weighted batches, and Spark aggregates them into the covariance matrix,
whose size depends only on the dimension. Each distinct vector is then whitened once and joined back to its rows, so
heavily duplicated vectors do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    sha2,
    size,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType

from weighbridge.functions.arrays import evaluate_once
from weighbridge.operators.skew import join_group_aggregates, salts_used, with_salt
from weighbridge.sources.workspace import stage

# Exclusive bound on the magnitude of integer elements, so that their differences cannot overflow.
_INTEGER_LIMIT = 2**62
# Exclusive bound on the magnitude of floating-point elements, so that their sums of squares cannot overflow.
_FLOAT_LIMIT = 1e120


class WeightedMean(NamedTuple):
    """A mean vector stored as a total ``weight`` and weighted ``sums``, which are exact for integer vectors."""

    weight: int
    sums: list[int] | list[float]

    @property
    def is_exact(self) -> bool:
        """Whether the sums are exact integers."""
        return all(isinstance(total, int) for total in self.sums)

    def centre(self, vectors: pa.Array) -> np.ndarray:
        """Subtract the mean from each vector and return the result as a matrix."""
        shifted, remainder = self._less_whole_part(vectors)
        return shifted - remainder / self.weight

    def deviations(self, vectors: pa.Array) -> pa.Array:
        """Sum ``(weight * element - sum) ** 2`` for each vector, using Python integers if int64 could overflow."""
        shifted, remainder = self._less_whole_part(vectors)
        if (
            self.is_exact
            and (self.weight * (int(np.abs(shifted).max()) + 1)) ** 2 * len(self.sums)
            >= 2**63
        ):
            shifted = shifted.astype(object)
        squared_norms = ((shifted * self.weight - remainder) ** 2).sum(axis=1)
        if self.is_exact:
            return pa.array(
                [value if value < 10**38 else None for value in squared_norms.tolist()],
                pa.decimal128(38),
            )
        return pa.array(squared_norms)

    def _less_whole_part(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors minus the integer part of the mean, and the remainders of the sums.

        This preserves precision for integer vectors with a large offset. Floating-point vectors are not shifted.
        """
        quotient, remainder = zip(
            *(
                divmod(total, self.weight) if self.is_exact else (0, total)
                for total in self.sums
            )
        )
        return _to_matrix(vectors) - np.array(quotient), np.array(remainder)


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the mean, ``components`` as unit columns, their ``variances``, and the covariance ``trace``."""

    mean: WeightedMean
    components: np.ndarray
    variances: np.ndarray
    trace: float

    @classmethod
    def fit(cls, weighted_df: DataFrame, components: int) -> "Whitening":
        """Fit on the ``vector`` and ``weight`` columns of all rows, normalising the covariance by the total weight.

        Components are sorted by descending variance and signed so that their largest-magnitude element is positive.
        Zero-variance directions cannot be scaled and are dropped, so there may be fewer components than requested.
        """
        mean, covariance = _compute_moments(weighted_df)
        variances, eigenvectors = (
            values[..., ::-1] for values in np.linalg.eigh(covariance)
        )
        tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
        n_components = min(components, int((variances > 4 * tolerance).sum()))
        signs = [
            np.sign(eigenvector[np.abs(eigenvector).argmax()])
            for eigenvector in eigenvectors.T[:n_components]
        ]
        return cls(
            mean,
            eigenvectors[:, :n_components] * signs,
            variances[:n_components],
            float(np.trace(covariance)),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.trace for variance in self.variances.tolist()]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted whitening to another DataFrame, such as queries or a later batch.

        Returns ``vec_id``, the vector's row count in ``df`` as ``copies``, and its ``whitened`` coordinates. Invalid
        rows are handled as in :func:`whiten`, except that vectors must match the fitted dimension.
        """
        keyed_df, distinct_df = _group_duplicate_vectors(df)
        valid_df = distinct_df.filter(col("length") == len(self.mean.sums))
        whitened_df = valid_df.select(
            "key", "salts", "copies", self.apply("vector").alias("whitened")
        )
        return join_group_aggregates(keyed_df, whitened_df, ["key"]).select(
            "vec_id", "copies", "whitened"
        )

    def apply(self, vector: Column | str) -> Column:
        """Return the whitened coordinates. Vectors must match the fitted dimension and contain no nulls."""
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            offsets = np.arange(len(vectors) + 1) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, (mean.centre(vectors) @ projection).ravel()
            )

        return project(vector)

    def deviation(self, vector: Column | str) -> Column:
        """Return a division-free outlier score: the squared distance from the mean times the squared total weight.

        For integer vectors the result is an exact ``decimal(38)``, or null on overflow.
        """
        mean = self.mean

        @arrow_udf("decimal(38)" if mean.is_exact else "double")
        def deviations(vectors: pa.Array) -> pa.Array:
            return mean.deviations(vectors)

        return deviations(vector)


class WhiteningResult(NamedTuple):
    """Whitened ``rows``, the fitted ``model``, and the maximum absolute error of their covariance from the identity."""

    rows: DataFrame
    model: Whitening
    identity_error: float


def whiten(
    df: DataFrame, components: int = 16, weigh_copies: bool = False
) -> WhiteningResult:
    """Fit a whitening model on the integer or floating-point ``embedding`` column and apply it to the same DataFrame.

    Output rows have ``vec_id``, the vector's row count as ``copies``, its ``whitened`` coordinates and its
    :meth:`~Whitening.deviation`. Each distinct vector has weight one in the fit, or its row count if ``weigh_copies``.

    Rows are dropped if their vector is null or empty, differs from the most common length (the shorter on a tie), or
    has an element that is null, non-finite, at least 1e120 in magnitude, or an integer wider than 62 bits. Null ids and
    duplicate rows are preserved, and other columns are ignored. Empty input returns no rows, and a single distinct
    vector yields no components.
    """
    keyed_df, distinct_df = _group_duplicate_vectors(df)
    mode_row = (
        distinct_df.groupBy("length")
        .agg(F.sum("copies").alias("rows"))
        .orderBy(desc("rows"), "length")
        .first()
    )
    valid_df = distinct_df.filter(col("length") == (mode_row.length if mode_row else 0))
    valid_df = valid_df.withColumn("weight", col("copies") if weigh_copies else lit(1))

    model = Whitening.fit(valid_df, components)
    output_columns = {
        "whitened": model.apply("vector"),
        "deviation": model.deviation("vector"),
    }
    whitened_df = stage(valid_df.withColumns(output_columns).drop("vector"))
    _, covariance = _compute_moments(
        whitened_df.withColumnRenamed("whitened", "vector")
    )
    identity_error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
    joined_df = join_group_aggregates(keyed_df, whitened_df, ["key"])
    return WhiteningResult(
        joined_df.select("vec_id", "copies", "whitened", "deviation"),
        model,
        float(identity_error),
    )


def on_grid(embedding: Column | str, scale: int, offset: int = 0) -> Column:
    """Quantise each element to the integer ``floor(scale * element) + offset``, making near-duplicates identical.

    Elements that are null or non-finite, or whose quantised value would exceed 62 bits, become null.
    """

    def quantise(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(
            F.abs(scaled) + abs(offset) < _INTEGER_LIMIT, floor(scaled) + offset
        )

    return F.transform(embedding, quantise)


def _is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return valid rows with a 64-bit ``vector`` and its hash as ``key``. Adding zero normalises -0.0 to 0."""
    cast_expr = "transform(embedding, x -> x + 0D)"
    limit = _FLOAT_LIMIT
    if _is_integer(df, "embedding"):
        cast_expr = "CAST(embedding AS ARRAY<BIGINT>)"
        limit = _INTEGER_LIMIT
    return (
        df.select("vec_id", evaluate_once(expr(cast_expr)).alias("vector"))
        .filter(
            f"array_min(vector) > -{limit} AND array_max(vector) < {limit} AND NOT exists(vector, x -> x IS NULL)"
        )
        .withColumn("key", unhex(sha2(col("vector").cast("string"), 256)))
    )


def _group_duplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with ``key`` and salt, and each distinct ``vector`` with its ``length`` and ``copies``."""
    keyed_df = stage(with_salt(_select_valid_vectors(df), "vec_id"))
    distinct_df = keyed_df.groupBy("key", "vector").agg(
        count("*").alias("copies"), salts_used()
    )
    return keyed_df.drop("vector"), stage(
        distinct_df.withColumn("length", size("vector"))
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_weighted_mean(weighted_df: DataFrame) -> WeightedMean:
    """Compute the weighted mean from per-batch sums of each dimension, using Python integers to avoid overflow."""
    is_exact = _is_integer(weighted_df, "vector")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            weights = batch["weight"].to_numpy().astype(np.int64)
            if is_exact and int(np.abs(matrix).max()) * int(weights.sum()) >= 2**63:
                matrix = matrix.astype(object)
            sums = pa.array(
                (weights @ matrix).tolist(),
                pa.decimal128(38) if is_exact else pa.float64(),
            )
            batch_weight = np.full(len(sums), weights.sum())
            yield pa.record_batch(
                {"axis": np.arange(len(sums)), "weight": batch_weight, "sum": sums}
            )

    schema = (
        f"axis bigint, weight bigint, sum {'decimal(38)' if is_exact else 'double'}"
    )
    partial_sums_df = weighted_df.select("vector", "weight").mapInArrow(
        compute_partial_sums, schema
    )
    axis_totals = sorted(partial_sums_df.groupBy("axis").sum("weight", "sum").collect())
    sums = [
        int(total) if isinstance(total, Decimal) else total for *_, total in axis_totals
    ]
    return WeightedMean(axis_totals[0][1] if axis_totals else 0, sums)


def _compute_moments(weighted_df: DataFrame) -> tuple[WeightedMean, np.ndarray]:
    """Compute the weighted mean and covariance. Each partition emits one upper triangle, regardless of row count."""
    mean = _compute_weighted_mean(weighted_df)
    dim = len(mean.sums)

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            centred = mean.centre(batch["vector"])
            scatter += (centred.T * batch["weight"].to_numpy()) @ centred
        upper_triangle = scatter[np.triu_indices(dim)]
        yield pa.record_batch(
            {"cell": np.arange(len(upper_triangle)), "product": upper_triangle}
        )

    covariance = np.zeros((dim, dim))
    if dim:
        scatter_df = weighted_df.select("vector", "weight").mapInArrow(
            compute_scatter, "cell bigint, product double"
        )
        totals = scatter_df.groupBy("cell").sum("product").toArrow().sort_by("cell")
        covariance[np.triu_indices(dim)] = covariance.T[np.triu_indices(dim)] = (
            totals[1].to_numpy() / mean.weight
        )
    return mean, covariance
