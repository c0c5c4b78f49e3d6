"""Rankings, trends and roll-ups of the allocated tonnage, for the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    rank,
    size,
    struct,
    try_divide,
    when,
)

from weighbridge.fields import UNKNOWN_COUNTY
from weighbridge.functions.measures import recycling_rate_or_null
from weighbridge.functions.numbers import total
from weighbridge.functions.text import is_calendar_year, short_id
from weighbridge.operators import counties
from weighbridge.operators.reports import filter_by_years
from weighbridge.operators.skew import (
    first_per_group,
    hash_prefixed_keys,
    lookup,
    top_per_group,
)

CUBE_DIMENSIONS = ("data_year", "classification", "origin")
# Round to this precision before ranking, so that floating-point summation order cannot break a tie.
_RANKED_DECIMALS = 6


def _allocate_to_origins(dated: DataFrame, *id_columns: str) -> DataFrame:
    return counties.allocate(dated, id_columns).withColumnRenamed("name", "origin")


def _tons() -> list[Column]:
    return [
        total("msw_diverted").alias("diverted_tons"),
        total("msw_landfilled").alias("landfilled_tons"),
    ]


def waste_flows(dated: DataFrame, sites_with_county: DataFrame) -> DataFrame:
    """Aggregate tons by year, origin and destination county.

    Sites are deduplicated to each facility's first row, so the join does not double-count tons.
    """
    sites = first_per_group(sites_with_county, ["id_"], ["sheet_row"]).select(
        "id_", "county_name"
    )
    enriched = lookup(
        dated.withColumn("id_", short_id(col("facility_id"))), sites, ["id_"]
    )
    enriched = enriched.withColumn(
        "destination", coalesce("county_name", lit(UNKNOWN_COUNTY))
    )
    flows = (
        _allocate_to_origins(enriched, "data_year", "destination")
        .groupBy("data_year", "origin", "destination")
        .agg(count("*").alias("facilities"), *_tons())
    )
    flow_tons = col("diverted_tons") + col("landfilled_tons")
    origin_total = F.sum(flow_tons).over(Window.partitionBy("data_year", "origin"))
    return flows.withColumn("share_of_origin", try_divide(flow_tons, origin_total))


def _rank_top_facilities(
    df: DataFrame, keys: Sequence[str], metric: Column, top_n: int
) -> DataFrame:
    """Return each group's top facilities by ``metric``, with rank (``place``) and ``share`` of the group total."""
    order = [F.round(metric, _RANKED_DECIMALS).desc(), "facility_id"]
    group_totals = df.groupBy(*keys).agg(F.sum(metric).alias("whole"))
    ranked = top_per_group(df, keys, order, top_n).join(group_totals, list(keys))
    return ranked.withColumn("share", try_divide(metric, col("whole")))


def top_facilities(dated: DataFrame, top_n: int) -> DataFrame:
    """Return the top facilities by diverted tons per year and origin, with their individual and cumulative shares."""
    keys = ["data_year", "origin"]
    diversions = _allocate_to_origins(dated, "data_year", "facility_id").filter(
        col("msw_diverted") > 0
    )
    return _rank_top_facilities(diversions, keys, col("msw_diverted"), top_n).select(
        *keys,
        "place",
        "facility_id",
        col("msw_diverted").alias("diverted_tons"),
        col("share").alias("share_of_origin"),
        F.sum("share")
        .over(Window.partitionBy(*keys).orderBy("place"))
        .alias("cumulative_share"),
    )


def change_drivers(dated: DataFrame, year: int, top_n: int) -> DataFrame:
    """Return each origin's top facilities by absolute year-over-year change, including those in only one year."""
    keys = ["origin", "measure"]
    measures = ["msw_diverted", "msw_landfilled"]
    years = [year, year - 1]
    yearly_totals = (
        struct(
            *(
                total(when(col("data_year") == y, col(m))).alias(f"tons_{y}")
                for y in years
            )
        ).alias(m)
        for m in measures
    )
    changes = (
        _allocate_to_origins(filter_by_years(dated, *years), "data_year", "facility_id")
        .groupBy("origin", "facility_id")
        .agg(*yearly_totals)
        .unpivot(["origin", "facility_id"], measures, "measure", "tons")
        .withColumn("change", col(f"tons.tons_{year}") - col(f"tons.tons_{year - 1}"))
        .filter(col("change") != 0)
    )
    return (
        _rank_top_facilities(changes, keys, F.abs("change"), top_n)
        .filter(F.round("change", _RANKED_DECIMALS) != 0)
        .select(
            *keys,
            "place",
            "facility_id",
            "tons.*",
            "change",
            col("share").alias("share_of_movement"),
        )
    )


def rate_trends(county_summaries: DataFrame, year: int) -> DataFrame:
    """Return each county's rate, rank, previous-year rank and rate over a rolling three years' tons, up to ``year``."""
    rates = (
        counties.in_state(county_summaries)
        .filter(is_calendar_year(col("year_text")) & (col("data_year") <= year))
        .withColumnRenamed("county_wide_msw_recycling_rate", "recycling_rate")
    )
    rank_window = Window.partitionBy("data_year").orderBy(
        F.round("recycling_rate", _RANKED_DECIMALS).desc()
    )
    county_window = Window.partitionBy("name").orderBy("data_year")
    diverted, landfilled = (
        F.sum(f"county_wide_msw_{measure}").over(county_window.rangeBetween(-2, 0))
        for measure in ("diverted_total", "landfilled")
    )
    return rates.withColumn("rate_rank", rank().over(rank_window)).select(
        "name",
        "data_year",
        "recycling_rate",
        "rate_rank",
        F.max("rate_rank")
        .over(county_window.rangeBetween(-1, -1))
        .alias("previous_rank"),
        recycling_rate_or_null(diverted, landfilled).alias("rate_3y"),
    )


def _with_previous_origins(allocated: DataFrame) -> DataFrame:
    """Add the sets of origins in a facility's preceding rows: overall, within the classification and within the year.

    A facility has one current report per year, so its years nest within its classifications. This lets the three
    windows share one sort, and each keeps only a set of origins as state.
    """
    order = [
        *hash_prefixed_keys(["facility_id"]),
        "classification",
        "data_year",
        "origin",
    ]
    previous_origins = {
        f"earlier_in_{scope}": collect_set("origin").over(
            Window.partitionBy(*order[:depth])
            .orderBy(*order[depth:])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for scope, depth in (
            ("facility_id", -3),
            ("classification", -2),
            ("data_year", -1),
        )
    }
    return allocated.repartition("facility_id").withColumns(previous_origins)


def _is_first_in_cell(dimensions: Sequence[str]) -> Column:
    """Flag each facility's first row per combination of ``dimensions``. Requires :func:`_with_previous_origins`."""
    scope = next(
        (name for name in ("data_year", "classification") if name in dimensions),
        "facility_id",
    )
    previous_origins = col(f"earlier_in_{scope}")
    return (
        ~array_contains(previous_origins, col("origin"))
        if "origin" in dimensions
        else size(previous_origins) == 0
    )


def diversion_cube(dated: DataFrame) -> DataFrame:
    """Compute tons, distinct facilities and the recycling rate for every grouping set of :data:`CUBE_DIMENSIONS`.

    ``rolled_up`` is a bitmask of the aggregated dimensions, like ``grouping_id``. A plain ``cube`` with a distinct
    count would expand each row eightfold and keep state per facility and cell. Counting only a facility's first row
    in each cell makes the count additive, so only the finest-grain aggregates need to be expanded.
    """
    bits = {
        name: 1 << position for position, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    masked_dims = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in bits.items()
    }
    grouping_ids = list(range(1 << len(bits)))
    grouping_sets = (
        [name for name, bit in bits.items() if not grouping_id & bit]
        for grouping_id in grouping_ids
    )
    counts = array(
        *(count_if(_is_first_in_cell(grouping_set)) for grouping_set in grouping_sets)
    )
    return (
        _with_previous_origins(
            _allocate_to_origins(dated, "facility_id", "data_year", "classification")
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            counts.alias("counts"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("msw_diverted", "msw_landfilled")
            ),
        )
        .withColumn("rolled_up", explode(lit(grouping_ids)))
        .withColumns(masked_dims)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(F.sum(get("counts", "rolled_up")).alias("facilities"), *_tons())
        .withColumn(
            "recycling_rate",
            recycling_rate_or_null(col("diverted_tons"), col("landfilled_tons")),
        )
    )
