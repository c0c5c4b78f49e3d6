"""Impute origin shares for reports that list no origin and are therefore excluded from county totals.

A facility's catchment area rarely changes, so its own reports from the nearest years are the best predictor.
Facilities without history fall back to the mean for facilities located in the same county, then to the statewide mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    mode,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from weighbridge import fields
from weighbridge.functions.arrays import evaluate_once, name_at, packed
from weighbridge.functions.measures import DIVERTED_MEASURES, msw_measures
from weighbridge.functions.numbers import decimal_number, row_total, total, zero_if_null
from weighbridge.functions.text import name_key, short_id
from weighbridge.models.common import TEST, TRAIN, split_by_id
from weighbridge.operators.reports import FACILITY_YEAR
from weighbridge.operators.skew import lookup, salted_lookup, broadcast_or_salted_lookup
from weighbridge.operators.spatial import CountyIndex
from weighbridge.sources.workspace import stage_with_count

MISSING = "missing"
# Maximum number of reports, nearest by year, used for a facility's median shares.
NEAREST_YEARS = 5
_ALL_COUNTIES = ""


def build_examples(dated: DataFrame) -> DataFrame:
    """Return reports whose ``shares`` are all zero (split ``missing``) or valid (split ``train`` or ``test``).

    Valid shares are non-negative and sum to between 99.5 and 100.5. Null shares count as zero. Municipal tonnage is
    included as ``diverted`` and ``landfilled``.
    """
    share_columns = fields.share_columns(dated.columns)
    shares = col("shares")
    is_valid = (array_min(shares) >= 0) & row_total(share_columns).between(99.5, 100.5)
    split = when(forall(shares, lambda share: share == 0), MISSING).when(
        is_valid, split_by_id()
    )
    tons = row_total(DIVERTED_MEASURES).alias("diverted"), zero_if_null(
        "msw_landfilled"
    ).alias("landfilled")
    return (
        dated.withColumns(msw_measures())
        .withColumn(
            "shares", evaluate_once(transform(packed(share_columns), zero_if_null))
        )
        .select("id", *FACILITY_YEAR, split.alias("split"), shares, *tons)
        .filter("split IS NOT NULL")
    )


def home_counties(facilities_df: DataFrame, county_index: CountyIndex) -> DataFrame:
    """Return the ``home`` county of each ``id_``, open or not. Unlocated sites use their town's most common county."""
    coordinates = (decimal_number(col(axis)) for axis in ("longitude", "latitude"))
    sites_df = county_index.locate(facilities_df, *coordinates).withColumn(
        "town", name_key(col("city"))
    )
    towns_df = sites_df.groupBy("town").agg(
        mode("county_name", deterministic=True).alias("town_county")
    )
    home_county = mode(coalesce("county_name", "town_county"), deterministic=True)
    return (
        lookup(sites_df, towns_df, ["town"])
        .filter("id_ != ''")
        .groupBy("id_")
        .agg(home_county.alias("home"))
    )


def estimate(df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Return the missing and test rows of :func:`build_examples` with an ``estimate`` summing to 100 and its ``basis``.

    The basis is ``facility``, ``county`` or ``state``. Estimates use only the training set's shares, and fall back to
    a uniform distribution over origins if the training set is empty.
    """
    train_df = df.filter(col("split") == TRAIN)
    # A facility has at most one dated report per year, so the collected lists stay small.
    history_df = train_df.groupBy("facility_id").agg(
        collect_list(struct("data_year", "shares")).alias("history")
    )
    mean_shares = stage_with_count(
        _mean_shares(_with_home_county(train_df, counties_df))
    )
    target_df = _with_home_county(df.filter(col("split") != TRAIN), counties_df).join(
        history_df, "facility_id", "left"
    )
    target_df = broadcast_or_salted_lookup(
        target_df, mean_shares.renamed("home", "county"), ["home"], "id"
    )
    state_row = mean_shares.rows.filter(col("home") == _ALL_COUNTIES).first()
    state_shares = (
        lit(state_row.shares) if state_row else array_repeat(lit(1.0), size("shares"))
    )

    by_distance = "transform(history, it -> struct(abs(it.data_year - data_year), it.data_year, it.shares AS shares))"
    nearest_shares = expr(
        f"slice(sort_array({by_distance}), 1, {NEAREST_YEARS}).shares"
    )
    raw_estimate = coalesce(_median_shares(col("nearest")), "county", state_shares)
    basis = (
        when(isnotnull("history"), "facility")
        .when(isnotnull("county"), "county")
        .otherwise("state")
    )
    return (
        target_df.withColumn("nearest", evaluate_once(nearest_shares))
        .withColumn("guess", evaluate_once(raw_estimate))
        .withColumn(
            "whole",
            evaluate_once(aggregate("guess", lit(0.0), lambda acc, share: acc + share)),
        )
        .select(
            *df.columns,
            expr("transform(guess, it -> it / whole * 100) AS estimate"),
            basis.alias("basis"),
        )
    )


def _with_home_county(df: DataFrame, counties_df: DataFrame) -> DataFrame:
    return salted_lookup(
        df.withColumn("id_", short_id(col("facility_id"))), counties_df, ["id_"], "id"
    )


def _mean_shares(train_df: DataFrame) -> DataFrame:
    """Compute mean shares per ``home`` county and statewide. Using the mean keeps county totals unbiased."""
    return (
        train_df.select(
            "shares",
            explode(array_compact(array("home", lit(_ALL_COUNTIES)))).alias("home"),
        )
        .select("home", posexplode("shares").alias("pos", "share"))
        .groupBy("home", "pos")
        .agg(avg("share").alias("share"))
        .groupBy("home")
        .agg(sort_array(collect_list(struct("pos", "share")))["share"].alias("shares"))
    )


def _median_shares(history: Column) -> Column:
    """Return per-origin median shares, which are robust to an outlier year. If all are zero, use the first report."""

    def median(values: Column) -> Column:
        return (
            values[shiftright(size(values) - 1, 1)]
            + values[shiftright(size(values), 1)]
        ) / 2

    by_origin = transform(
        history[0],
        lambda _, pos: sort_array(transform(history, lambda shares: shares[pos])),
    )
    candidates = F.filter(
        array(transform(by_origin, median), history[0]),
        lambda shares: array_max(shares) > 0,
    )
    return get(candidates, 0)


def unpivot_by_origin(estimates_df: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Unpivot to one row per report and ``origin``, with its ``reported_share`` and ``estimated_share``."""
    long_df = estimates_df.select(
        "*", posexplode("shares").alias("pos", "reported_share")
    )
    origin_columns = {
        "origin": name_at(origins, col("pos")),
        "estimated_share": col("estimate")[col("pos")],
    }
    return long_df.withColumns(origin_columns).drop("shares", "estimate", "pos")


def compute_imputed_tons(estimates_df: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Sum the imputed tonnage of reports with missing origins, by year and origin."""
    tons = (
        total(col("estimated_share") / 100 * col(name)).alias(name)
        for name in ("diverted", "landfilled")
    )
    return (
        unpivot_by_origin(estimates_df.filter(col("split") == MISSING), origins)
        .groupBy("data_year", "origin")
        .agg(*tons)
    )


def evaluate(estimates_df: DataFrame) -> DataFrame:
    """Compute the mean misallocated percentage on the test set, overall and for facilities with no training reports."""
    error = expr(
        "aggregate(zip_with(estimate, shares, (a, b) -> abs(a - b)), 0D, (so_far, gap) -> so_far + gap) / 2"
    )
    has_no_history = col("basis") != "facility"
    return estimates_df.filter(col("split") == TEST).agg(
        count("*").alias("reports"),
        avg(error).alias("mean_error"),
        count_if(has_no_history).alias("reports_without_history"),
        avg(when(has_no_history, error)).alias("mean_error_without_history"),
    )
