"""Data quality checks that flag reports for manual review."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weighbridge.operators import anomalies, quality, reports
from weighbridge.plans.inputs import Inputs
from weighbridge.season import REPORTING_YEAR
from weighbridge.session import run_concurrently
from weighbridge.sources.store import Store

log = logging.getLogger(__name__)


def quarantine_bad_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split submitted reports into clean and quarantine tables, and return the quarantined reports with reasons."""
    export_df = Inputs(spark, data_dir).export
    store = Store(spark, output)
    checked_df = quality.with_violations(
        reports.submitted_reports(export_df, keep=reports.unused_columns(export_df))
    )
    is_clean = col("reasons").isNull()
    _, quarantined_df = run_concurrently(
        spark,
        lambda: store.save(
            "clean_reports",
            reports.deduplicate_by_id(checked_df.filter(is_clean).drop("reasons")),
        ),
        lambda: store.save(
            "quarantined_reports",
            reports.deduplicate_by_id(checked_df.filter(~is_clean)),
        ),
    )
    for violation, count in store.save(
        "fault_counts", quality.fault_counts(quarantined_df)
    ).collect():
        log.info("Quarantined %d reports for %s", count, violation)
    return quarantined_df.select("id", *reports.REPORT_KEY, "reasons")


def material_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported totals that differ from the sum of their materials, which distorts the published fractions."""
    return quality.unreconciled_totals(Inputs(spark, data_dir).current)


def allocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tonnage under- or over-allocated to counties because origin shares do not sum to 100."""
    return quality.allocation_balance(Inputs(spark, data_dir).dated)


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column by year to detect drops in completeness or shifts in value range."""
    return quality.column_profile(Inputs(spark, data_dir).dated)


def closed_facility_audit(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """List the facilities excluded from validation as closed, along with their unvalidated tonnage."""
    return quality.closed_facilities(Inputs(spark, data_dir).current, year)


def reporting_gaps(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """List the ranges of consecutive years for which a known facility filed no report."""
    return quality.reporting_gaps(Inputs(spark, data_dir).submitted, year)


def tonnage_jump_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: misplaced decimals, pounds entered as tons, and values dropped since last year."""
    return anomalies.tonnage_jumps(Inputs(spark, data_dir).dated)


def copied_forward_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that resubmit the previous year's tonnage, which passes validation because it shows no change."""
    return anomalies.copied_forward(Inputs(spark, data_dir).dated)


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag facilities whose tonnage is an outlier in their peer group. This also covers first-time filers."""
    return anomalies.peer_outliers(Inputs(spark, data_dir).dated)
