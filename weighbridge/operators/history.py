"""Change history of reports and facilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    get,
    lag,
    max_by,
    percentile,
    posexplode,
    struct,
    when,
)

from weighbridge import fields
from weighbridge.functions.arrays import name_at, packed
from weighbridge.functions.measures import DIVERTED_MEASURES, recycling_rate_or_null
from weighbridge.functions.numbers import row_total, total
from weighbridge.functions.times import day_of_next_year, utc_date
from weighbridge.operators.counties import with_in_state_measures
from weighbridge.operators.reports import FACILITY_YEAR, REPORT_KEY, dated, version
from weighbridge.operators.skew import hash_prefixed_keys, with_sequence_columns
from weighbridge.season import GO_LIVE_MONTH_DAY, VALIDATION_CHECK_DATES


def _order_versions(submitted: DataFrame) -> DataFrame:
    versions = submitted.select("id", *REPORT_KEY, "modified").dropna().distinct()
    return with_sequence_columns(versions, REPORT_KEY, ["modified", "id"])


def version_history(submitted: DataFrame) -> DataFrame:
    """Return every report version with its version number and validity interval (SCD Type 2)."""
    return _order_versions(submitted).selectExpr(
        "id",
        *REPORT_KEY,
        "position AS version_no",
        "modified AS valid_from",
        "next.modified AS valid_to",
        "next IS NULL AS is_latest",
    )


def amendments(submitted: DataFrame) -> DataFrame:
    """Return one row per numeric value that changed between consecutive versions of a report.

    Versions are ordered using only their key columns. A single join on id then fetches the old and new values.
    """
    columns = fields.number_columns(submitted.columns)
    key_columns = ["id", "previous_id", *REPORT_KEY]
    version_values = submitted.select(
        col("id").alias("side"), packed(columns).alias("figures")
    )

    def get_values(id_column: str) -> Column:
        return first(
            when(col("side") == col(id_column), col("figures")), ignorenulls=True
        )

    version_pairs = (
        _order_versions(submitted)
        .filter("previous IS NOT NULL")
        .select("id", col("previous.id").alias("previous_id"), *REPORT_KEY)
        .withColumn("side", explode(array("id", "previous_id")))
        .join(version_values, "side")
        .groupBy(*key_columns)
        .agg(
            get_values("previous_id").alias("old_value"),
            get_values("id").alias("new_value"),
        )
    )
    return (
        version_pairs.select(
            *key_columns, posexplode(arrays_zip("old_value", "new_value"))
        )
        .filter("NOT col.old_value <=> col.new_value")
        .select(
            *key_columns, name_at(columns, col("pos")).alias("column_name"), "col.*"
        )
    )


def identity_periods(dated_reports: DataFrame) -> DataFrame:
    """Group a facility's consecutive reports with the same name and classification, ignoring gaps between years."""
    facility_window = Window.partitionBy("facility_id").orderBy("data_year")
    identity = struct("facility_name", "classification")
    return (
        dated_reports.withColumn(
            "is_new", ~identity.eqNullSafe(lag(identity).over(facility_window))
        )
        .withColumn("period_no", count_if("is_new").over(facility_window).cast("int"))
        .groupBy(
            "facility_id",
            "period_no",
            col("facility_name").alias("name"),
            "classification",
        )
        .agg(
            F.min("data_year").alias("first_year"),
            F.max("data_year").alias("last_year"),
            count("*").alias("reports"),
        )
    )


def statewide_as_of_checks(submitted: DataFrame) -> DataFrame:
    """Compute each year's in-state totals as of the start of each validation check date and the go-live date.

    A single aggregation selects a facility's latest version for every cutoff, to avoid duplicating reports per date.
    """
    cutoffs = [
        day_of_next_year(col("data_year"), day)
        for day in sorted([*VALIDATION_CHECK_DATES.values(), GO_LIVE_MONTH_DAY])
    ]
    reports = with_in_state_measures(
        dated(submitted).filter(col("modified").isNotNull())
    ).select(
        "facility_id",
        "data_year",
        utc_date(col("modified")).alias("filed_on"),
        struct(
            "modified",
            "id",
            row_total(DIVERTED_MEASURES).alias("diverted"),
            "msw_landfilled",
        ).alias("report"),
    )
    latest_per_cutoff = array(
        *(F.max(when(col("filed_on") < cutoff, col("report"))) for cutoff in cutoffs)
    )
    totals = (
        reports.groupBy(*hash_prefixed_keys(FACILITY_YEAR))
        .agg(latest_per_cutoff.alias("standing"))
        .select("data_year", posexplode("standing").alias("check", "report"))
        .groupBy("data_year", "check")
        .agg(
            count("report").alias("facilities"),
            total("report.diverted").alias("diverted_tons"),
            total("report.msw_landfilled").alias("landfilled_tons"),
        )
    )
    return totals.select(
        "data_year",
        get(array(*cutoffs), col("check")).alias("check_date"),
        "facilities",
        "diverted_tons",
        "landfilled_tons",
        recycling_rate_or_null(col("diverted_tons"), col("landfilled_tons")).alias(
            "recycling_rate"
        ),
    )


def filing_timeliness(submitted: DataFrame) -> DataFrame:
    """Summarize first filings before each validation check, refilings and median delay by year and classification.

    The median is computed from daily counts, so memory use is bounded by the number of days, not facilities.
    """
    year = col("data_year")
    filed_on = col("filed_on")
    facility_count = col("facilities")
    daily_counts = (
        dated(submitted)
        .groupBy(*hash_prefixed_keys(FACILITY_YEAR))
        .agg(
            max_by("classification", version()).alias("classification"),
            utc_date(F.min("modified")).alias("filed_on"),
            (F.min("id") != F.max("id")).alias("refiled"),
        )
        .groupBy("data_year", "classification", "filed_on")
        .agg(count("*").alias("facilities"), count_if("refiled").alias("refiled"))
    )
    on_time_counts = (
        F.sum(
            when(filed_on < day_of_next_year(year, day), facility_count).otherwise(0)
        ).alias(f"by_{month}")
        for month, day in VALIDATION_CHECK_DATES.items()
    )
    days_into_season = datediff(filed_on, day_of_next_year(year, (1, 1)))
    return daily_counts.groupBy("data_year", "classification").agg(
        F.sum(facility_count).alias("facilities"),
        *on_time_counts,
        F.sum("refiled").alias("refiled"),
        percentile(days_into_season, 0.5, facility_count).alias("median_days"),
    )
