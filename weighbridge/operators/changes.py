"""Year-over-year comparisons for facilities, counties and the state. Large changes are usually data entry errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from weighbridge import fields
from weighbridge.functions.measures import FACILITY_METRICS, REGION_METRICS
from weighbridge.operators import counties, facilities
from weighbridge.operators.reports import version
from weighbridge.operators.skew import first_per_group

FACILITY_KEYS = ("id", "name", "classification")
ALL_ORIGINS_NAME = "Statewide including out-of-state materials"


def _filter_comparison_years(df: DataFrame, year: int) -> DataFrame:
    return df.filter(col("data_year").isin(year, year - 1))


def require_years(df: DataFrame, year: int) -> DataFrame:
    """Return ``df`` if it has ``year`` and the previous year, else raise ``ValueError`` for the latest missing one."""
    present = {
        row.data_year
        for row in _filter_comparison_years(df, year)
        .select("data_year")
        .distinct()
        .collect()
    }
    if missing := {year, year - 1} - present:
        raise ValueError(f"There are no reports for {max(missing)} to compare")
    return df


def _change(current: str, previous: str) -> tuple[str, str]:
    """Build SQL for percent change and difference. A percent change from zero is infinite; NaN becomes null."""
    diff = f"nanvl({current} - {previous}, NULL)"
    return (
        f"nanvl(if({previous} = 0, {diff} * double('inf'), {diff} / {previous}), NULL) * 100",
        diff,
    )


def compare_years(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], year: int
) -> DataFrame:
    """Pivot ``year`` and the previous year into columns. Expects at most one row per entity and ``data_year``.

    Each metric ``m`` becomes ``m_pct_change``, ``m_<year>``, ``m_<year - 1>`` and ``m_diff``. An entity present
    in only one of the years is kept, with nulls for the other.
    """
    aggregates = (
        expr(f"max(if(data_year = {y}, double(`{m}`), NULL)) AS `{m}_{y}`")
        for m in metrics
        for y in (year, year - 1)
    )
    columns = []
    for metric in metrics:
        current = f"`{metric}_{year}`"
        previous = f"`{metric}_{year - 1}`"
        pct_change, diff = _change(current, previous)
        columns += [
            f"{pct_change} AS `{metric}_pct_change`",
            current,
            previous,
            f"{diff} AS `{metric}_diff`",
        ]
    return (
        _filter_comparison_years(df, year)
        .groupBy(*keys)
        .agg(*aggregates)
        .selectExpr(*keys, *columns)
    )


def _comparison_input_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map the reported percentage columns that are compared alongside the metrics to their output names."""
    aliases = {
        column: fields.origin_name(column).replace(" ", "_")
        for column in fields.county_columns(columns)
    }
    return {fields.PERCENT_MSW: "percent_msw", **aliases}


def facility_figures(current_reports: DataFrame) -> DataFrame:
    """Return each report's metrics with its classification, municipal percentage and county shares."""
    aliases = _comparison_input_columns(current_reports.columns)
    return facilities.metrics(
        current_reports, ["classification", *aliases]
    ).withColumnsRenamed(aliases)


def facility_changes(current_reports: DataFrame, year: int) -> DataFrame:
    """Compare each facility year over year. A changed name or classification gets its own row, so it stands out.

    Reports with different spellings of the same year are deduplicated to the latest version. The deduplication
    and the comparison share one shuffle.
    """
    dedup_keys = ["facility_id", "facility_name", "classification", "data_year"]
    by_facility = _filter_comparison_years(current_reports, year).repartition(
        "facility_id"
    )
    reports = first_per_group(by_facility, dedup_keys, [version().desc()])
    metrics = [
        *FACILITY_METRICS,
        *_comparison_input_columns(current_reports.columns).values(),
    ]
    return compare_years(facility_figures(reports), FACILITY_KEYS, metrics, year)


def county_changes(county_summaries: DataFrame, year: int) -> DataFrame:
    """Compare each origin year over year, along with the subtotal that includes out-of-state material."""
    metrics = [counties.COUNTY_PREFIX + metric for metric in REGION_METRICS]
    return compare_years(
        counties.merge_year_variants(county_summaries), ["name"], metrics, year
    )


def state_changes(statewide_metrics: DataFrame, year: int) -> DataFrame:
    """Compare the in-state totals year over year, returning a single row."""
    state = statewide_metrics.withColumn("name", lit(fields.STATEWIDE_NAME))
    return compare_years(
        state,
        ["name"],
        [counties.STATE_PREFIX + metric for metric in REGION_METRICS],
        year,
    )


def union_levels(
    by_facility: DataFrame, by_county: DataFrame, by_state: DataFrame
) -> DataFrame:
    """Union the facility, county and state comparisons under common column names. Missing columns are null."""
    by_county = by_county.replace(fields.STATEWIDE_NAME, ALL_ORIGINS_NAME, "name")
    combined = by_facility
    for df, prefix in (
        (by_county, counties.COUNTY_PREFIX),
        (by_state, counties.STATE_PREFIX),
    ):
        unprefixed = df.toDF(*(column.removeprefix(prefix) for column in df.columns))
        combined = combined.unionByName(unprefixed, allowMissingColumns=True)
    return combined


def reorder_columns(changes: DataFrame) -> DataFrame:
    """Reorder the columns for readability: key columns, then the recycling rate, then the remaining metrics."""
    order = sorted(
        changes.columns,
        key=lambda c: (c not in FACILITY_KEYS, not c.startswith("msw_recycling_rate")),
    )
    return changes.selectExpr(*(f"`{column}`" for column in order))


def history(dated: DataFrame, years: DataFrame) -> DataFrame:
    """Compare every facility's metrics for all pairs of consecutive ``years``, one row per metric.

    ``years`` is any DataFrame with the ``data_year`` values of the dated reports, so at most 10,000 are distinct.
    """
    lags = explode(array(lit(0), lit(1))).alias("lag")
    year = (col("data_year") + col("lag")).alias("data_year")
    year_pairs = (
        years.select("data_year")
        .distinct()
        .select("data_year", lags)
        .groupBy(year)
        .count()
        .filter("count = 2")
    )

    def value_at_lag(lag: int, metric: str):
        return F.max(when(col("lag") == lag, col(metric)))

    aggregates = (
        struct(
            value_at_lag(0, metric).alias("current_value"),
            value_at_lag(1, metric).alias("previous_value"),
        ).alias(metric)
        for metric in FACILITY_METRICS
    )
    pct_change, diff = _change("value.current_value", "value.previous_value")
    return (
        facilities.with_metrics(dated)
        .select("facility_id", "data_year", *FACILITY_METRICS, lags)
        .withColumn("data_year", year)
        .join(broadcast(year_pairs), "data_year", "left_semi")
        .groupBy("facility_id", "data_year")
        .agg(*aggregates)
        .unpivot(
            ["facility_id", "data_year"], list(FACILITY_METRICS), "metric", "value"
        )
        .selectExpr(
            "facility_id",
            "data_year",
            "metric",
            "value.*",
            f"{diff} AS diff",
            f"{pct_change} AS pct_change",
        )
    )
