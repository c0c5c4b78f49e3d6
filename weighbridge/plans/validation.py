"""Year-over-year validation reports for staff to review before publication.

Every two-year comparison raises ``ValueError`` if either year has no reports.
"""

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from weighbridge.functions.measures import FACILITY_METRICS
from weighbridge.operators import changes, counties, facilities, reports
from weighbridge.plans.inputs import Inputs
from weighbridge.plans.publication import build_run_summary
from weighbridge.season import REPORTING_YEAR, RUN_DATE, get_validation_year
from weighbridge.sources import sheets
from weighbridge.sources.store import Store
from weighbridge.sources.workspace import checkpoint, stage


def _get_two_year_reports(inputs: Inputs, year: int) -> DataFrame:
    return reports.filter_by_years(inputs.current, year, year - 1)


def _get_validated_two_year_reports(inputs: Inputs, year: int) -> DataFrame:
    changes.require_years(
        reports.filter_by_years(inputs.submitted, year, year - 1), year
    )
    return _get_two_year_reports(inputs, year)


def facility_year_over_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare each active facility's tonnage, recycling rate and percentages with the previous year."""
    inputs = Inputs(spark, data_dir)
    active_df = reports.drop_closed_facilities(
        _get_validated_two_year_reports(inputs, year), inputs.submitted
    )
    return changes.facility_changes(active_df, year)


def county_year_over_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare each county's tonnage and recycling rate with the previous year."""
    summaries_df = checkpoint(
        counties.summaries(_get_two_year_reports(Inputs(spark, data_dir), year))
    )
    return changes.county_changes(changes.require_years(summaries_df, year), year)


def state_year_over_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare the in-state totals and the statewide recycling rate with the previous year."""
    totals_df = checkpoint(
        counties.statewide_totals(_get_two_year_reports(Inputs(spark, data_dir), year))
    )
    return changes.state_changes(changes.require_years(totals_df, year), year)


def year_over_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare metrics keyed on facility id only, so renamed, reclassified and closed facilities are also tracked."""
    dated_df = reports.dated(
        _get_validated_two_year_reports(Inputs(spark, data_dir), year)
    )
    return changes.compare_years(
        facilities.with_metrics(dated_df), ["facility_id"], FACILITY_METRICS, year
    )


def year_over_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's metrics for every pair of consecutive years, in long format."""
    inputs = Inputs(spark, data_dir)
    return changes.history(inputs.dated, reports.dated(inputs.submitted))


def union_change_levels(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Union the facility, county and state comparisons. County and state totals include closed facilities."""
    inputs = Inputs(spark, data_dir)
    df = stage(
        counties.allocation_inputs(
            _get_two_year_reports(inputs, year), "facility_name", "classification"
        )
    )
    summaries_df = changes.require_years(checkpoint(counties.summaries(df)), year)
    return changes.union_levels(
        changes.facility_changes(
            reports.drop_closed_facilities(df, inputs.submitted), year
        ),
        changes.county_changes(summaries_df, year),
        changes.state_changes(counties.statewide_metrics(summaries_df), year),
    )


def arrange_validation_columns(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the combined comparisons for ``year``, with the recycling rate ahead of the other metric columns."""
    return changes.reorder_columns(union_change_levels(spark, data_dir, year))


def validation_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the last full year before ``run_date`` with the previous year at facility, county and state level."""
    return arrange_validation_columns(spark, data_dir, get_validation_year(run_date))


def export_validation_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the validation report as CSV to ``validation_<date>/<run id>`` and read it back."""
    store = Store(spark, output)
    run_id = uuid.uuid4().hex
    started_at = datetime.now(UTC)
    report_df = validation_report(spark, data_dir, run_date)
    name = f"validation_{run_date.isoformat()}"
    path = f"{store.folder}/{name}/{run_id}"
    row_count = sheets.write_sheet(report_df, path)
    store.table("validation_summaries").append(
        build_run_summary(spark, run_id, started_at, {name: row_count})
    )
    return sheets.read_typed_sheet(spark, path, report_df.schema)
