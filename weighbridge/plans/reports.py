"""Jobs that load the annual reports and deduplicate them to the latest version of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weighbridge import fields
from weighbridge.functions.numbers import non_null_count
from weighbridge.operators import facilities, reports
from weighbridge.plans.inputs import Inputs
from weighbridge.sources.store import Store


def scan_submitted_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the export's submitted annual reports, validated and typed, and return an overview of each."""
    stored_df = Store(spark, output).save(
        "submitted_reports", Inputs(spark, data_dir).submitted
    )
    return stored_df.select(
        "id",
        "facility_id",
        "year_text",
        "data_year",
        "modified",
        "classification",
        "facility_name",
        col(fields.PERCENT_MSW).alias("percent_msw"),
        non_null_count(fields.number_columns(stored_df.columns)).alias(
            "numbers_filled"
        ),
    )


def dedup_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each facility and year, with the row count before deduplication."""
    return reports.current_report_index(Inputs(spark, data_dir).submitted)


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facilities that filed more than once for a year, so that staff can clean up the source."""
    return reports.duplicated_years(Inputs(spark, data_dir).submitted)


def latest_facility_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest contact details and its short id, the join key to the registry."""
    return facilities.get_latest_contacts(Inputs(spark, data_dir).current)
