"""Analyze late-arriving reports: revisions to released years and tonnage outstanding after the filing deadlines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    median,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from weighbridge import fields
from weighbridge.functions.arrays import packed
from weighbridge.functions.measures import (
    DIVERTED_MEASURES,
    msw_measures,
    recycling_rate_or_null,
)
from weighbridge.functions.numbers import (
    clamp,
    finite_or_null,
    row_total,
    total,
    zero_if_null,
)
from weighbridge.functions.times import day_of_next_year, utc_midnight
from weighbridge.operators.reports import FACILITY_YEAR, dated, version
from weighbridge.operators.skew import hash_prefixed_keys
from weighbridge.season import VALIDATION_CHECK_DATES
from weighbridge.sources.workspace import stage

DISPOSITIONS = ("diverted", "landfilled")
# Lookback window in years. A facility's baseline tonnage is the median of its reports in this window.
HISTORY_YEARS = 3


def _dated_versions(submitted: DataFrame) -> DataFrame:
    """Pack each dated report version into a ``report`` struct, ordered so that the maximum is the current version."""
    report = struct(
        version().alias("version"),
        row_total(DIVERTED_MEASURES).alias("diverted"),
        zero_if_null("msw_landfilled").alias("landfilled"),
        packed(fields.share_columns(submitted.columns)).alias("shares"),
    )
    return (
        dated(submitted)
        .withColumns(msw_measures())
        .select(*FACILITY_YEAR, "modified", report.alias("report"))
    )


def _check_start_time(month: str, year_offset: int = 0) -> Column:
    """Return the start timestamp of the given month's validation check for ``data_year + year_offset``."""
    return utc_midnight(
        day_of_next_year(col("data_year") + year_offset, VALIDATION_CHECK_DATES[month])
    )


def _latest_before(cutoff: Column) -> Column:
    return F.max(when(col("modified") < cutoff, col("report")))


def _aggregate_by_origin(
    df: DataFrame,
    report_columns: Mapping[str, Column],
    years: DataFrame,
    origins: Sequence[str],
) -> DataFrame:
    """Sum each labeled report column's allocated tonnage as ``<disposition>_<label>`` for every year and origin."""
    labeled_reports = (
        struct(lit(label).alias("part"), report.alias("report"))
        for label, report in report_columns.items()
    )
    agg_exprs = {
        f"{disposition}_{label}": F.sum(
            when(
                col("part") == label, col("share") / 100 * col(f"report.{disposition}")
            )
        )
        for disposition in DISPOSITIONS
        for label in report_columns
    }
    origin_totals = (
        df.select("data_year", inline(array(*labeled_reports)))
        .selectExpr("*", "posexplode(report.shares) AS (pos, share)")
        .filter("share != 0")
        .groupBy("data_year", "pos")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    year_origin_grid = (
        years.select("data_year")
        .distinct()
        .select("*", posexplode(lit(list(origins))).alias("pos", "origin"))
    )
    zero_filled_columns = (zero_if_null(name).alias(name) for name in agg_exprs)
    return year_origin_grid.join(origin_totals, ["data_year", "pos"], "left").select(
        "data_year", "origin", *zero_filled_columns
    )


def compare_with_release(submitted: DataFrame, last_year: int) -> DataFrame:
    """Compare each facility-year's current report (``now``) with its version as of the June check (``released``).

    ``change`` is ``late``, ``correction``, or null if the report is unchanged.
    """
    change_type = when(isnull("released"), "late").when(
        F.expr("released.version.id != now.version.id"), "correction"
    )
    return (
        _dated_versions(submitted.filter(col("data_year") <= last_year))
        .groupBy(*hash_prefixed_keys(FACILITY_YEAR))
        .agg(
            F.max("report").alias("now"),
            _latest_before(_check_start_time("june")).alias("released"),
        )
        .select(*FACILITY_YEAR, "now", "released", change_type.alias("change"))
    )


def release_ledger(comparison: DataFrame) -> DataFrame:
    """List late reports and corrections from :func:`compare_with_release`, with tonnage deltas across all origins."""

    def sum_allocated_tons(report_column: str, disposition: str) -> Column:
        return zero_if_null(
            F.expr(
                f"aggregate({report_column}.shares, 0D, (sum, x) -> sum + nvl(x, 0)) / 100 * {report_column}.{disposition}"
            )
        )

    return comparison.filter("change IS NOT NULL").select(
        *FACILITY_YEAR,
        "change",
        col("released.version.id").alias("released_report_id"),
        col("now.version.id").alias("report_id"),
        *(
            (
                sum_allocated_tons("now", disposition)
                - sum_allocated_tons("released", disposition)
            ).alias(f"{disposition}_change")
            for disposition in DISPOSITIONS
        ),
    )


def release_bridge(comparison: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Break down the change from released to current tonnage into late reports and corrections, per year and origin."""
    change_type = col("change")
    current = col("now")
    released = col("released")
    report_columns = {
        "released": released,
        "late": when(change_type == "late", current),
        "correcting": when(change_type == "correction", current),
        "replaced": when(change_type == "correction", released),
        "now": current,
    }
    correction_deltas = {
        f"{disposition}_corrected": col(f"{disposition}_correcting")
        - col(f"{disposition}_replaced")
        for disposition in DISPOSITIONS
    }
    tonnage_columns = (
        f"{disposition}_{step}"
        for disposition in DISPOSITIONS
        for step in ("released", "late", "corrected", "now")
    )
    rate_columns = (
        recycling_rate_or_null(
            *(col(f"{disposition}_{snapshot}") for disposition in DISPOSITIONS)
        ).alias(f"rate_{snapshot}")
        for snapshot in ("released", "now")
    )
    origin_totals = _aggregate_by_origin(
        comparison, report_columns, comparison, origins
    ).withColumns(correction_deltas)
    return origin_totals.select("data_year", "origin", *tonnage_columns, *rate_columns)


def outstanding_tonnage(
    submitted: DataFrame, first_year: int, last_year: int, origins: Sequence[str]
) -> DataFrame:
    """Compute the tonnage first filed after the April check (``actual``) and its ``estimate``, per year and origin.

    Each pending facility contributes its baseline tonnage, weighted by the fraction of facilities with the same filing
    pattern that filed within a year in earlier seasons. Estimates use only records modified before the check.
    """
    # The report version as of the April check in each subsequent season.
    as_of_versions = array(
        *(
            _latest_before(_check_start_time("april", year_offset))
            for year_offset in range(1, HISTORY_YEARS + 1)
        )
    )
    filings = stage(
        _dated_versions(
            submitted.filter(col("data_year") <= last_year).filter(
                "modified IS NOT NULL"
            )
        )
        .groupBy(*hash_prefixed_keys(FACILITY_YEAR))
        .agg(
            F.min("modified").alias("filed"),
            F.max("report").alias("report"),
            as_of_versions.alias("known"),
        )
        .select(
            *FACILITY_YEAR,
            "filed",
            "report",
            "known",
            (col("filed") >= _check_start_time("april")).alias("is_late"),
        )
    )
    pending_filers = stage(_find_pending_filers(filings, submitted))
    prior_seasons_window = (
        Window.partitionBy("habit")
        .orderBy("data_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filed_count, pending_count = (
        zeroifnull(F.sum(column).over(prior_seasons_window))
        for column in ("came", "cases")
    )
    season_counts = pending_filers.groupBy("data_year", "habit").agg(
        count_if("came").alias("came"), count("*").alias("cases")
    )
    # Safe to broadcast: there are at most eight filing patterns per four-digit year.
    filing_probabilities = broadcast(
        season_counts.select(
            "data_year",
            "habit",
            ((filed_count + 1) / (pending_count + 2)).alias("chance"),
        )
    )
    estimate = struct(
        *(
            (col("chance") * col(disposition)).alias(disposition)
            for disposition in DISPOSITIONS
        ),
        "shares",
    )
    estimated_filings = pending_filers.join(
        filing_probabilities, ["data_year", "habit"]
    ).select("data_year", estimate.alias("estimate"))
    late_filings = filings.filter("is_late").select(
        "data_year", col("report").dropFields("version").alias("actual")
    )
    combined_filings = late_filings.unionByName(
        estimated_filings, allowMissingColumns=True
    )
    report_columns = {name: col(name) for name in ("actual", "estimate")}
    return _aggregate_by_origin(
        combined_filings,
        report_columns,
        filings.filter(col("data_year") >= first_year),
        origins,
    ).select(
        "data_year",
        "origin",
        *(f"{disposition}_actual" for disposition in DISPOSITIONS),
        *(
            zero_if_null(finite_or_null(col(f"{disposition}_estimate"))).alias(
                f"{disposition}_estimate"
            )
            for disposition in DISPOSITIONS
        ),
    )


def _find_pending_filers(filings: DataFrame, submitted: DataFrame) -> DataFrame:
    """Find recent filers that had not yet filed by each season's April check.

    Each row has the baseline tonnage, the filing pattern (``habit``), and whether a report arrived within a year
    (``came``).
    """
    recent_filers = (
        filings.selectExpr(
            "facility_id", "data_year", "is_late", "posexplode(known) AS (gap, report)"
        )
        .filter("report IS NOT NULL")
        .groupBy("facility_id", (col("data_year") + col("gap") + 1).alias("data_year"))
        .agg(
            *(
                greatest(median(f"report.{disposition}"), lit(0)).alias(disposition)
                for disposition in DISPOSITIONS
            ),
            F.min(struct("gap", "is_late", "report.shares")).alias("latest"),
        )
    )
    closures = (
        submitted.filter("year_text IS NULL")
        .groupBy("facility_id")
        .agg(F.min("modified").alias("closed"))
    )
    filing_pattern = struct(
        (col("latest.gap") > 0).alias("skipped_last_year"),
        col("latest.is_late").alias("was_late"),
        (col("closed") < _check_start_time("april"))
        .eqNullSafe(True)
        .alias("has_closed"),
    )
    return (
        recent_filers.join(
            filings.select(*FACILITY_YEAR, "filed", "is_late"),
            list(FACILITY_YEAR),
            "left",
        )
        .filter("is_late IS NOT FALSE")
        .join(closures, "facility_id", "left")
        .select(
            "data_year",
            *DISPOSITIONS,
            transform(
                "latest.shares", lambda share: clamp(zero_if_null(share), 0, 100)
            ).alias("shares"),
            filing_pattern.alias("habit"),
            (col("filed") < _check_start_time("april", 1)).alias("came"),
        )
    )


def estimate_errors(outstanding: DataFrame) -> DataFrame:
    """Compute the absolute ``error`` as a fraction of actual tonnage, per year and overall (null ``data_year``)."""
    absolute_error = sum(
        F.abs(col(f"{disposition}_estimate") - col(f"{disposition}_actual"))
        for disposition in DISPOSITIONS
    )
    actual_tons = sum(F.abs(f"{disposition}_actual") for disposition in DISPOSITIONS)
    return outstanding.rollup("data_year").agg(
        try_divide(total(absolute_error), total(actual_tons)).alias("error")
    )
