"""Equal-sized shards clustered on several metadata columns, so that filters can skip most files.

Each column is split into quantile buckets, rows are sorted along a Hilbert curve over the resulting grid, and the sort
order is split into contiguous ranges. Skew is harmless: a source with a third of the rows fills a third of the shards.
"""

from collections.abc import Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from weighbridge.llm.hilbert import INDEX_BITS, hilbert_index
from weighbridge.llm.ordering import running_totals
from weighbridge.operators.skew import broadcast_if_small
from weighbridge.session import run_concurrently
from weighbridge.sources.workspace import stage

_BITS_PER_DIMENSION = 6


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    tie_break: str = "doc_id",
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (its position within the shard).

    Shards and slots are numbered consecutively from 0, given enough rows. Without a ``weight``, shard row counts differ
    by at most one. With a weight, such as the size in bytes, each shard's total differs from the mean by at most the
    largest row weight; null and negative weights count as 0.

    Nulls sort first in each dimension. Rows with the same curve index are ordered by ``tie_break``, nulls first, and
    duplicate rows each get their own slot. Input columns are preserved unless they share a name with one of the three
    new columns. Empty input yields no rows.
    """
    if num_shards < 1 or not 0 < len(dimensions) <= INDEX_BITS:
        raise ValueError(
            f"Sharding needs at least one shard, and between 1 and {INDEX_BITS} dimensions"
        )
    indexed_df = rows.select(
        struct("*").alias("row"),
        curve_index(rows, dimensions).alias("index"),
        (lit(1) if weight is None else greatest(weight.cast("bigint"), lit(0))).alias(
            "weight"
        ),
    )
    measures = {"rows": lit(1), "weight": col("weight")}
    cumulative_df = running_totals(
        indexed_df, ["index", col("row")[tie_break]], measures
    )
    midpoint_shard_sql = f"CAST(2 * weight_before + weight AS DECIMAL(20)) * {num_shards} div greatest(2 * weight_total, 1)"
    sharded_df = cumulative_df.withColumn(
        "shard", least(expr(midpoint_shard_sql), lit(num_shards - 1)).cast("int")
    )
    shard_offsets_df = broadcast_if_small(
        stage(sharded_df.groupBy("shard").agg(F.min("rows_before").alias("first"))),
        num_shards,
    )
    output_row = (
        col("row")
        .withField("curve_index", col("index"))
        .withField("shard", col("shard"))
        .withField("slot", col("rows_before") - col("first"))
    )
    return (
        sharded_df.join(shard_offsets_df, "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path, without another shuffle. Each file is sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and the per-dimension min/max values that readers use for pruning."""
    bounds = (
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def curve_index(rows: DataFrame, dimensions: Sequence[str]) -> Column:
    """Compute each row's Hilbert index over the quantile buckets of ``dimensions``, which can be any sortable type."""
    bits = min(_BITS_PER_DIMENSION, INDEX_BITS // len(dimensions))
    bucket_bounds = run_concurrently(
        rows.sparkSession,
        *(partial(_cell_limits, rows, name, 1 << bits) for name in dimensions),
    )

    @arrow_udf("bigint")
    def hilbert_index_udf(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(-1, len(dimensions)), bits)
        )

    return hilbert_index_udf(
        array(
            *(
                _find_bucket(col(name), bounds)
                for name, bounds in zip(dimensions, bucket_bounds)
            )
        )
    )


def _cell_limits(rows: DataFrame, dimension: str, cells: int) -> list[tuple[int, Any]]:
    """Return ``(bucket, upper bound)`` for each non-empty bucket, computed from exact counts.

    Each distinct value is assigned to the bucket that contains its middle row.
    """
    counts_df = stage(
        rows.select(col(dimension).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    cumulative_df = running_totals(counts_df, ["value"], {"rows": col("count")})
    bucket = expr(f"(2 * rows_before + count) * {cells} div (2 * rows_total)")
    return sorted(cumulative_df.groupBy(bucket).agg(F.max("value")).collect())


def _find_bucket(value: Column, bounds: Sequence[tuple[int, Any]]) -> Column:
    """Build a column expression that finds a value's bucket by binary search over the upper bounds."""
    if len(bounds) <= 1:
        return lit(bounds[0][0] if bounds else 0)
    mid = len(bounds) // 2
    return when(
        value > bounds[mid - 1][1], _find_bucket(value, bounds[mid:])
    ).otherwise(_find_bucket(value, bounds[:mid]))
