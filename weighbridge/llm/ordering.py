"""Global running totals and deterministic sampling, without moving the whole table into a single partition."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from weighbridge.sources.workspace import stage


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add ``<name>_before`` (sum over preceding rows) and ``<name>_total`` (grand total) for each named integer column.

    One shuffle range-partitions the table evenly, and the running sums within each partition are staged. Each sum is
    then offset by the totals of the preceding partitions, which are broadcast as one row per partition. Ties are
    ordered arbitrarily; end ``order_by`` with a tie-breaker column so that a hot key can be split across partitions.
    """
    local_sums = {
        f"{name}_before": _sum_before_in_partition(value_col)
        for name, value_col in value_cols.items()
    }
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(
        sorted_rows.withColumns(local_sums).withColumn("_slice", spark_partition_id())
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        staged.groupBy("_slice")
        .agg(*(F.sum(value_col).alias(name) for name, value_col in value_cols.items()))
        .select(
            "_slice",
            struct(
                *(
                    zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                    for name in value_cols
                )
            ).alias("_offsets"),
            *(
                F.sum(name).over(Window.partitionBy()).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    global_sums = {
        f"{name}_before": col(f"{name}_before") + col("_offsets")[name]
        for name in value_cols
    }
    return (
        staged.join(broadcast(offsets), "_slice")
        .withColumns(global_sums)
        .drop("_slice", "_offsets")
    )


def _sum_before_in_partition(value_col: Column) -> Column:
    """Return the exclusive prefix sum within each partition, avoiding the extra shuffle of a window function."""

    @arrow_udf("bigint")
    def compute_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            values = batch.fill_null(0).to_numpy()
            yield pa.array(running_total + values.cumsum() - values)
            running_total += values.sum()

    return compute_prefix_sums.asNondeterministic()(value_col.cast("bigint"))


def downsample(df: DataFrame, key_col: str, min_rows: int) -> DataFrame:
    """Sample about twice ``min_rows`` rows by the hash of ``key_col``. Small inputs are returned in full."""
    return df.filter(
        pmod(xxhash64(lit("thin"), key_col), lit(max(df.count(), 1)))
        < 2 * min_rows + 100
    )


def bounded_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows by the hash of ``key_col``, which must be unique.

    Downsampling first prevents every task from sending ``size`` rows to the final sort and limit.
    """
    return downsample(df, key_col, size).orderBy(xxhash64(key_col)).limit(size)
