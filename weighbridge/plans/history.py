"""Historical analysis of report versions, facility identities and filing seasons."""

import logging

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators import counties, history, seasons
from weighbridge.plans.inputs import Inputs
from weighbridge.season import REPORTING_YEAR
from weighbridge.sources.store import Store
from weighbridge.sources.workspace import stage

log = logging.getLogger(__name__)


def report_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each report with its validity interval (SCD Type 2)."""
    return Store(spark, output).save(
        "report_versions", history.version_history(Inputs(spark, data_dir).submitted)
    )


def report_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric fields that changed each time a facility resubmitted a report."""
    return history.amendments(Inputs(spark, data_dir).submitted)


def facility_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods during which each facility's name and classification were unchanged."""
    return history.identity_periods(Inputs(spark, data_dir).dated)


def statewide_as_of_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each year's statewide metrics as of the three validation checks and the go-live date."""
    return history.statewide_as_of_checks(Inputs(spark, data_dir).submitted)


def filing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year and classification, the facilities that had filed by each check and those that refiled."""
    return history.filing_timeliness(Inputs(spark, data_dir).submitted)


def audit_released_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Attribute county changes since each year's final check to late reports and corrections; store the audit log."""
    submitted = Inputs(spark, data_dir).submitted
    comparison = stage(seasons.compare_with_release(submitted, year))
    Store(spark, output).table("changes_since_release").replace(
        seasons.release_ledger(comparison)
    )
    return seasons.release_bridge(comparison, counties.origin_names(submitted))


def estimate_outstanding_tonnage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORTING_YEAR,
    years: int = 5,
) -> DataFrame:
    """Estimate each county's unreported tonnage at the first check of recent years, and store the estimation errors."""
    submitted = Inputs(spark, data_dir).submitted
    estimates = stage(
        seasons.outstanding_tonnage(
            submitted, year - years + 1, year, counties.origin_names(submitted)
        )
    )
    for row in (
        Store(spark, output)
        .save("outstanding_tonnage_errors", seasons.estimate_errors(estimates))
        .collect()
    ):
        log.info(
            "Error of the outstanding tons in %s: %s",
            row.data_year or "all years",
            row.error,
        )
    return estimates
