"""Tonnage aggregated by county of origin and statewide.

Each report gives the percentage of its material that came from each origin. Shares are not normalised, even if they
do not sum to 100. Rates are always computed from summed tons, never averaged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from weighbridge import fields
from weighbridge.functions.arrays import name_at, packed
from weighbridge.functions.measures import (
    DIVERTED_MEASURES,
    MEASURES,
    diverted_tons,
    msw_measures,
    recycling_rate,
)
from weighbridge.functions.numbers import row_total, total, zero_if_null
from weighbridge.operators import materials
from weighbridge.operators.reports import REPORT_KEY

COUNTY_PREFIX = "county_wide_"
STATE_PREFIX = "statewide_"


def origin_names(reports: DataFrame) -> list[str]:
    """Return the display name of every origin that has a share column in the reports' schema."""
    return [
        fields.origin_name(column) for column in fields.share_columns(reports.columns)
    ]


def _explode_by_origin(reports: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Explode each report that has a year into one row per origin, prorating each measure by the origin's share."""
    shares = posexplode(packed(fields.share_columns(reports.columns))).alias(
        "pos", "share"
    )
    with_measures = reports.filter(col("year_text").isNotNull()).withColumns(
        msw_measures()
    )
    return with_measures.select(*id_columns, *MEASURES, shares).select(
        *id_columns,
        name_at(origin_names(reports), col("pos")).alias("name"),
        "share",
        *((col("share") / 100 * col(measure)).alias(measure) for measure in MEASURES),
    )


def allocate(reports: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return ``id_columns``, ``name``, ``share``, the measures and ``msw_diverted`` per report and non-zero share."""
    return (
        _explode_by_origin(reports, id_columns)
        .filter(col("share") != 0)
        .withColumn("msw_diverted", row_total(DIVERTED_MEASURES))
    )


def allocation_inputs(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only the report's identifying columns, the columns needed for allocation, and ``extra_columns``."""
    input_columns = [
        fields.PERCENT_MSW,
        *fields.MEASURED_COLUMNS,
        *fields.share_columns(reports.columns),
    ]
    return reports.selectExpr(
        "id",
        *REPORT_KEY,
        "data_year",
        "modified",
        *extra_columns,
        *(f"`{name}`" for name in input_columns),
    )


def origin_tons(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the per-origin rows that county summaries aggregate, with their reports' ``extra_columns``.

    Most reports list few origins, so the others are filtered out before aggregation. The out-of-state row is always
    kept, so that a year still appears when none of its reports lists an origin.
    """
    by_origin = _explode_by_origin(reports, ["year_text", "data_year", *extra_columns])
    return by_origin.filter(
        (col("share") != 0) | (col("name") == fields.OUT_OF_STATE_NAME)
    )


def complete_summaries(totals: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Densify one row of totals per year text and origin into summaries with every origin and a statewide subtotal."""
    per_year = totals.groupBy("year_text", "data_year").agg(
        map_from_entries(collect_list(struct("name", struct(*MEASURES)))).alias(
            "origins"
        ),
        struct(*(F.sum(measure).alias(measure) for measure in MEASURES)).alias(
            "subtotal"
        ),
    )
    name = col("name")
    tons = when(name == fields.STATEWIDE_NAME, col("subtotal")).otherwise(
        col("origins")[name]
    )
    dense = per_year.withColumn(
        "name", explode(lit([*origins, fields.STATEWIDE_NAME]))
    ).select(
        "year_text",
        "data_year",
        "name",
        *(zero_if_null(tons[m]).alias(COUNTY_PREFIX + m) for m in MEASURES),
    )
    return _with_county_rate(dense)


def summaries(current_reports: DataFrame) -> DataFrame:
    """Compute tons and recycling rate per year text and origin. ``Statewide`` includes out-of-state material."""
    totals = (
        origin_tons(current_reports)
        .groupBy("year_text", "data_year", "name")
        .agg(*(total(m).alias(m) for m in MEASURES))
    )
    return complete_summaries(totals, origin_names(current_reports))


def merge_year_variants(county_summaries: DataFrame) -> DataFrame:
    """Aggregate to one summary per ``data_year`` and name, merging year spellings such as ``2024`` and ``2024 ``."""
    sums = (
        F.sum(COUNTY_PREFIX + measure).alias(COUNTY_PREFIX + measure)
        for measure in MEASURES
    )
    return _with_county_rate(county_summaries.groupBy("data_year", "name").agg(*sums))


def _is_county() -> Column:
    return ~col("name").isin(fields.OUT_OF_STATE_NAME, fields.STATEWIDE_NAME)


def in_state(county_summaries: DataFrame) -> DataFrame:
    """Keep only county rows, dropping the out-of-state and statewide summaries."""
    return county_summaries.filter(_is_county())


def statewide_metrics(county_summaries: DataFrame) -> DataFrame:
    """Compute the total tons and recycling rate of in-state counties per ``data_year``."""
    sums = (
        total(when(_is_county(), col(COUNTY_PREFIX + m))).alias(STATE_PREFIX + m)
        for m in MEASURES
    )
    return _with_rate(county_summaries.groupBy("data_year").agg(*sums), STATE_PREFIX)


def with_in_state_measures(reports: DataFrame) -> DataFrame:
    """Add each measure, prorated by the combined share of all in-state counties."""
    with_share = reports.withColumn(
        "in_state_share", row_total(fields.county_columns(reports.columns)) / 100
    )
    return with_share.withColumns(
        {name: col("in_state_share") * tons for name, tons in msw_measures().items()}
    )


def statewide_totals(current_reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :func:`statewide_metrics` and ``extra_aggs`` directly from the reports, without exploding by county."""
    reports = with_in_state_measures(
        current_reports.filter(col("year_text").isNotNull())
    )
    totals = reports.groupBy("data_year").agg(
        *(total(m).alias(STATE_PREFIX + m) for m in MEASURES), *extra_aggs
    )
    return _with_rate(totals, STATE_PREFIX)


def statewide_dashboard(current_reports: DataFrame) -> DataFrame:
    """Compute :func:`statewide_totals` and the uncontaminated share of recycling in a single aggregation."""
    totals = statewide_totals(
        materials.with_recovery_tons(current_reports), *materials.recovery_totals()
    )
    return materials.with_recovery_rate(totals).drop("tons_recycled", "tons_received")


def _with_rate(totals: DataFrame, prefix: str) -> DataFrame:
    diverted = diverted_tons(prefix)
    rate = recycling_rate(diverted, col(f"{prefix}msw_landfilled"))
    return totals.withColumns(
        {f"{prefix}msw_diverted_total": diverted, f"{prefix}msw_recycling_rate": rate}
    )


def _with_county_rate(totals: DataFrame) -> DataFrame:
    """Add the county recycling rate. With no tonnage it is zero for display, whereas the statewide rate is null."""
    rate_column = f"{COUNTY_PREFIX}msw_recycling_rate"
    return _with_rate(totals, COUNTY_PREFIX).withColumn(
        rate_column, zero_if_null(rate_column)
    )
