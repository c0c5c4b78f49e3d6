"""Skew-resistant ranking, sorting and joins for data with hot keys.

Skew is normal in this dataset: faulty software resubmits the same report repeatedly, placeholder values replace
thousands of ids, and a single year or classification accounts for a large fraction of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from weighbridge.sources.workspace import Counted, checkpoint, stage_with_count

# Broadcast table rows are at most about 200 bytes, so this caps a broadcast at about 100 MB.
MAX_BROADCAST_ROWS = 500_000
SALTS = 4096


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash of the keys to make sorting cheaper without changing the grouping.

    Spark compares eight-byte prefixes first, and facility ids share a common prefix.
    """
    return [xxhash64(*keys), *keys]


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order)
    return rows.withColumn("place", row_number().over(window)).filter(
        col("place") <= limit
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row of each group. Unlike ``max_by`` over a struct, this allows column pruning."""
    return top_per_group(rows, keys, order, 1).drop("place")


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Hint a broadcast join if the known upper bound on the row count is small, and a sort-merge join otherwise."""
    return (
        broadcast(df)
        if max_row_count <= MAX_BROADCAST_ROWS
        else df.hint("shuffle_merge")
    )


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle. A
    table just aggregated by the join key does not, because Spark reuses its partitioning. Adding a hash of the keys to
    the join condition forces that shuffle. A lookup table that turns out to be small is still broadcast.
    """
    right = lookup_table.withColumnsRenamed({key: f"_their_{key}" for key in keys})
    right_keys = [f"_their_{key}" for key in keys]
    join_conditions = [
        col(key) == col(right_key) for key, right_key in zip(keys, right_keys)
    ]
    return rows.join(
        right, [xxhash64(*keys) == xxhash64(*right_keys), *join_conditions], how
    ).drop(*right_keys)


def with_salt(rows: DataFrame, by: str, num_salts: int = SALTS) -> DataFrame:
    """Add ``salt`` to split each group evenly into up to ``num_salts`` buckets. ``by`` must vary within a group."""
    return rows.withColumn("salt", pmod(xxhash64(by), lit(num_salts)))


def salts_used() -> Column:
    """Collect a group's distinct salts, which :func:`join_group_aggregates` needs alongside the other aggregates."""
    return collect_set("salt").alias("salts")


def join_group_aggregates(
    salted_rows: DataFrame,
    group_aggregates: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join group aggregates to rows from :func:`with_salt`. Unlike a window, this spreads each group across tasks.

    Each aggregate row is replicated only for the salts present in its group, so the many small groups add no overhead.
    """
    replicated_aggregates = group_aggregates.withColumn("salt", explode("salts")).drop(
        "salts"
    )
    return salted_rows.join(replicated_aggregates, [*keys, "salt"], how).drop("salt")


def salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "left",
) -> DataFrame:
    """Join like :func:`lookup`, with explicit salting for known hot keys. Scans the keys of ``rows`` twice."""
    salted_rows = with_salt(rows, by)
    lookup_with_salts = lookup_table.join(
        salted_rows.groupBy(*keys).agg(salts_used()), list(keys)
    )
    joined = join_group_aggregates(salted_rows, lookup_with_salts, keys, how)
    return joined.select(*rows.columns, *joined.drop(*rows.columns).columns)


def salted_many_to_many_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Perform a salted left join where a key may have many rows on both sides.

    AQE sizes partitions by join input, so it would put a key with small input but huge output in a single task.
    Setting an explicit partition count prevents it from coalescing the partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "salt"]
    salted_rows = with_salt(rows, by, min(4 * num_partitions, SALTS)).repartition(
        num_partitions, *salted_keys
    )
    replicated_right = right.join(
        salted_rows.select(*salted_keys).distinct(), list(keys)
    )
    return salted_rows.join(replicated_right, salted_keys, "left").select(
        *rows.columns, *right.drop(*keys).columns
    )


def broadcast_or_salted_lookup(
    rows: DataFrame,
    lookup_table: Counted,
    keys: Sequence[str],
    by: str,
    how: str = "left",
) -> DataFrame:
    """Join skewed rows to a narrow lookup table, broadcasting it if its row count is small and salting otherwise."""
    if lookup_table.count > MAX_BROADCAST_ROWS:
        return salted_lookup(rows, lookup_table.rows, keys, by, how)
    joined = rows.join(broadcast(lookup_table.rows), list(keys), how)
    return joined.select(*rows.columns, *joined.drop(*rows.columns).columns)


def with_sequence_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number each group's rows in ascending order without shuffling the whole group to a single task.

    Adds ``position`` (1-based), ``group_size``, and ``previous`` and ``next``: structs of the adjacent rows' ``order``
    columns, null at the group boundaries. Null keys form a regular group.

    Rows are evenly range-partitioned by ``keys`` and ``order``, and windows run within each partition. Only a
    partition's first and last groups can span partitions, so two summary rows per partition correct the boundaries.
    """
    partitioned_rows = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned_rows = partitioned_rows.withColumns(
        {"_group": struct(*keys), "_at": struct(*order)}
    )
    local_window = Window.partitionBy(*hash_prefixed_keys(keys), "_slice").orderBy(
        *order
    )
    local_sequences = partitioned_rows.withColumns(
        {
            "position": row_number().over(local_window),
            "group_size": count("*").over(
                local_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "previous": lag("_at").over(local_window),
            "next": lead("_at").over(local_window),
        }
    )
    return local_sequences.join(
        broadcast(_partition_boundaries(partitioned_rows)), ["_slice", "_group"], "left"
    ).select(
        *rows.columns,
        (col("position") + coalesce("_before", lit(0))).alias("position"),
        coalesce("_size", "group_size").alias("group_size"),
        coalesce("previous", "_previous").alias("previous"),
        coalesce("next", "_next").alias("next"),
    )


def _partition_boundaries(partitioned_rows: DataFrame) -> DataFrame:
    """Compute cross-partition offsets, sizes and adjacent values for each partition's first and last groups.

    Returns at most two rows per shuffle partition.
    """
    boundary_groups = partitioned_rows.groupBy("_slice").agg(
        F.min("_group").alias("_head"), F.max("_group").alias("_tail")
    )
    boundary_stats = (
        partitioned_rows.join(broadcast(boundary_groups), "_slice")
        .filter((col("_group") == col("_head")) | (col("_group") == col("_tail")))
        .groupBy("_slice", "_group")
        .agg(
            count("*").alias("rows"),
            F.min("_at").alias("first"),
            F.max("_at").alias("last"),
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return boundary_stats.select(
        "_slice",
        "_group",
        (F.sum("rows").over(group_window) - col("rows")).alias("_before"),
        F.sum("rows").over(Window.partitionBy("_group")).alias("_size"),
        lag("last").over(group_window).alias("_previous"),
        lead("first").over(group_window).alias("_next"),
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_column: str, by: str
) -> DataFrame:
    """Compute the exact ``median`` and count (``group_size``) of the non-null values in each group.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This uses a distributed sort
    instead, and locates the middle rows from the row counts per group and partition. Equal values are spread across
    partitions by hashing ``by``, which should vary among them.
    """
    non_null_values = rows.filter(col(value_column).isNotNull()).select(
        *keys, value_column, F.hash(by).alias("spread")
    )
    sorted_values = (
        non_null_values.repartitionByRange(*keys, value_column, "spread")
        .drop("spread")
        .sortWithinPartitions(*keys, value_column)
    )
    index_columns = {
        "slice": spark_partition_id(),
        "row": monotonically_increasing_id(),
    }
    indexed_values = checkpoint(sorted_values.withColumns(index_columns))
    group_size = col("group_size")
    preceding_count = col("before")
    middle_row_ids = (
        indexed_values.groupBy(*keys, "slice")
        .agg(count("*").alias("rows"), F.min("row").alias("first_row"))
        .withColumn(
            "before",
            F.sum("rows").over(Window.partitionBy(*keys).orderBy("slice"))
            - col("rows"),
        )
        .withColumn("group_size", F.sum("rows").over(Window.partitionBy(*keys)))
        .withColumn(
            "offset",
            explode(
                array(
                    shiftright(group_size - 1, 1) - preceding_count,
                    shiftright(group_size, 1) - preceding_count,
                )
            ),
        )
        .filter("offset >= 0 AND offset < rows")
        .selectExpr("first_row + offset AS row", "group_size")
    )
    middle_values = indexed_values.join(
        broadcast_if_small(*stage_with_count(middle_row_ids)), "row"
    )
    return middle_values.groupBy(*keys).agg(
        avg(value_column).alias("median"), F.max("group_size").alias("group_size")
    )
