"""Data quality checks for form rule violations and missing reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from weighbridge import fields
from weighbridge.functions.arrays import evaluate_once, name_at, packed
from weighbridge.functions.measures import MEASURES, msw_measures
from weighbridge.functions.numbers import non_null_count, row_total, total, zero_if_null
from weighbridge.functions.text import is_calendar_year, concat_flags
from weighbridge.operators.skew import hash_prefixed_keys

# Maximum allowed deviation of a report's total origin share from 100, in percentage points.
SHARE_TOLERANCE = 0.5


def _violation_conditions(columns: list[str]) -> dict[str, Column]:
    percentages = packed(fields.percent_columns(columns))
    share_total = row_total(fields.share_columns(columns))
    return {
        "no_facility": coalesce("facility_id", lit("")) == "",
        "bad_year": ~is_calendar_year(coalesce("year_text", lit(""))),
        "no_time": col("modified").isNull(),
        "percent_range": (array_min(percentages) < 0) | (array_max(percentages) > 100),
        "negative_tons": array_min(packed(fields.TONNAGE_COLUMNS)) < 0,
        "share_total": F.abs(share_total - 100) > SHARE_TOLERANCE,
    }


def with_violations(reports: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated rules, or null. A null numeric value is not a violation.

    Filters on the result must not be pushed down below the numeric cleaning step: Spark would infer a constraint for
    every subset of the dozens of columns that it reads.
    """
    return reports.withColumn(
        "reasons", evaluate_once(concat_flags(**_violation_conditions(reports.columns)))
    )


def fault_counts(validated_reports: DataFrame) -> DataFrame:
    """Count the reports that violate each rule."""
    violations = validated_reports.select(explode(split("reasons", ",")).alias("fault"))
    return violations.groupBy("fault").agg(count("*").alias("reports"))


def unreconciled_totals(current_reports: DataFrame) -> DataFrame:
    """Return one row per report and material family whose reported total differs from the sum of its materials."""
    family_totals = (
        struct(
            lit(family.name).alias("family"),
            zero_if_null(family.total_column).alias("stated_total"),
            row_total(family.material_columns).alias("material_sum"),
            non_null_count(family.material_columns).alias("materials_given"),
        )
        for family in fields.MATERIAL_FAMILIES
    )
    key_columns = ["report_id", "facility_id", "year_text"]
    return (
        current_reports.withColumnRenamed("id", "report_id")
        .select(*key_columns, inline(array(*family_totals)))
        .withColumn("gap", col("stated_total") - col("material_sum"))
        .select(
            *key_columns,
            "family",
            "stated_total",
            "material_sum",
            "gap",
            "materials_given"
        )
        .filter(F.abs("gap") > fields.TONS_TOLERANCE)
    )


def allocation_balance(dated: DataFrame) -> DataFrame:
    """Compute the tons under- or over-allocated to counties because shares do not sum to 100, by year and measure."""
    tons, share = col("tons"), col("share_total")
    return (
        dated.withColumns(
            {
                **msw_measures(),
                "share_total": row_total(fields.share_columns(dated.columns)),
            }
        )
        .unpivot(["data_year", "share_total"], list(MEASURES), "measure", "tons")
        .groupBy("data_year", "measure")
        .agg(
            total(tons).alias("reported_tons"),
            total(tons * share / 100).alias("allocated_tons"),
            total(when(share < 100, tons * (100 - share) / 100)).alias("lost_tons"),
            total(when(share > 100, tons * (share - 100) / 100)).alias("excess_tons"),
            count_if((tons != 0) & (F.abs(share - 100) > SHARE_TOLERANCE)).alias(
                "reports_off"
            ),
        )
    )


def column_profile(dated: DataFrame) -> DataFrame:
    """Profile each numeric column by year: null, zero and negative counts, range, mean and prior-year null rate."""
    columns = fields.number_columns(dated.columns)
    value = col("value")
    profile = (
        dated.select(
            "data_year", posexplode(packed(columns)).alias("column_name", "value")
        )
        .groupBy("data_year", "column_name")
        .agg(
            count("*").alias("reports"),
            count_if(value.isNull()).alias("nulls"),
            count_if(value == 0).alias("zeros"),
            count_if(value < 0).alias("negatives"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )
        .withColumns(
            {
                "column_name": name_at(columns, col("column_name")),
                "null_rate": expr("nulls / reports"),
            }
        )
    )
    previous_year_window = (
        Window.partitionBy("column_name").orderBy("data_year").rangeBetween(-1, -1)
    )
    return profile.withColumn(
        "previous_null_rate", F.max("null_rate").over(previous_year_window)
    )


def closed_facilities(current_reports: DataFrame, year: int) -> DataFrame:
    """Return the facilities that validation skips as closed (a report has no year), with their tons in ``year``."""
    is_closure_notice = col("year_text").isNull()
    return (
        current_reports.filter(col("facility_id").isNotNull())
        .withColumns(msw_measures())
        .groupBy("facility_id")
        .agg(
            bool_or(is_closure_notice).alias("is_closed"),
            F.max(when(is_closure_notice, col("modified"))).alias("closed_at"),
            count("year_text").alias("reports_left_out"),
            F.max("data_year").alias("last_year"),
            total(when(col("data_year") == year, row_total(MEASURES))).alias(
                "unchecked_tons"
            ),
        )
        .filter("is_closed")
        .drop("is_closed")
    )


def reporting_gaps(submitted: DataFrame, year: int) -> DataFrame:
    """Find ranges of consecutive years with no report, from each facility's first report through ``year``.

    Any version counts as a filing, so no deduplication is needed. Years have four digits, so each set is bounded.
    """
    report_year = when(
        is_calendar_year(col("year_text")) & (col("data_year") <= year),
        col("data_year"),
    )
    next_report_year = coalesce(get("years", col("pos") + 1), lit(year + 1))
    return (
        submitted.filter(col("facility_id").isNotNull())
        .groupBy(*hash_prefixed_keys(["facility_id"]))
        .agg(
            sort_array(collect_set(report_year)).alias("years"),
            bool_or(col("year_text").isNull()).alias("marked_closed"),
        )
        .select(
            "facility_id",
            "years",
            "marked_closed",
            posexplode("years").alias("pos", "filed"),
        )
        .select(
            "facility_id",
            (col("filed") + 1).alias("gap_start"),
            (next_report_year - 1).alias("gap_end"),
            (next_report_year - col("filed") - 1).alias("years_missing"),
            (next_report_year > year).alias("still_open"),
            "marked_closed",
        )
        .filter(col("years_missing") > 0)
    )
