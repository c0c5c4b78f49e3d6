"""Approximate aggregations that use fixed-size sketches to avoid the full shuffle an exact result would require."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from weighbridge import fields
from weighbridge.functions.arrays import name_at, packed
from weighbridge.operators.counties import origin_names
from weighbridge.operators.reports import dated

ALL_YEARS = "all"
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Limits the relative rank error of approximate quantiles to 1/1000.
_RANK_ACCURACY = 1000
# Number of intermediate tasks that merge the partial sketches before the final merge.
_MERGE_TASKS = 64


def origin_sketches(submitted: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per origin and year of the facilities that ever reported waste from that origin.

    Origins are unpivoted only after aggregation, which keeps the group count low enough for Spark to avoid a sort.
    """
    share_columns = fields.share_columns(submitted.columns)
    sketch_exprs = (
        expr(f"hll_sketch_agg(if(`{column}` > 0, facility, NULL), {_REGISTER_BITS})")
        for column in share_columns
    )
    return (
        dated(submitted)
        .withColumn("facility", xxhash64("facility_id"))
        .groupBy(col("year_text").alias("period"))
        .agg(array(*sketch_exprs).alias("sketches"))
        .select("period", posexplode("sketches").alias("pos", "sketch"))
        .filter(hll_sketch_estimate("sketch") > 0)
        .select(
            name_at(origin_names(submitted), col("pos")).alias("origin"),
            "period",
            "sketch",
        )
    )


def facility_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate each origin's distinct facility count from :func:`origin_sketches`, per year and across all years."""
    merged_sketches = sketches.groupBy("origin").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    period_sketches = sketches.unionByName(
        merged_sketches.withColumn("period", lit(ALL_YEARS))
    )
    return period_sketches.select(
        "origin", "period", hll_sketch_estimate("sketch").alias("facilities")
    )


def tonnage_quantiles(dated_reports: DataFrame) -> DataFrame:
    """Compute the count ``n`` and approximate :data:`QUANTILES` of positive values per year and tonnage column."""
    quantiles = percentile_approx("tons", list(QUANTILES.values()), _RANK_ACCURACY)
    return (
        dated_reports.select(
            "data_year", posexplode(packed(fields.TONNAGE_COLUMNS)).alias("pos", "tons")
        )
        .filter(col("tons") > 0)
        .groupBy("pos", "data_year")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            "data_year",
            name_at(fields.TONNAGE_COLUMNS, col("pos")).alias("column_name"),
            "n",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def frequent_facilities(records: DataFrame, min_fraction: float) -> DataFrame:
    """Find all facility ids with at least ``min_fraction`` of the records, and none with less than half of that.

    A frequent-items sketch with ``20 / min_fraction`` counters has an error below 20% of the threshold count, so a
    cutoff at 75% of the threshold satisfies both guarantees.
    """
    top_k = round(2 / min_fraction)
    max_items_tracked = round(20 / min_fraction)
    return (
        records.filter(col("facility_id").isNotNull())
        .withColumn("merge_task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            expr(
                f"approx_top_k_accumulate(facility_id, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant: without a grouping key, Spark fails to combine sketches on an empty partition.
        .groupBy(lit("all"))
        .agg(
            expr("approx_top_k_combine(sketch) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .toDF("facility_id", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= 0.75 * min_fraction * col("total_rows"))
    )
