"""Predict the risk of a major data entry error, training on reports that facilities later corrected.

To avoid target leakage, features use only what is known at submission: the report's own values and the facility's
earlier years. The correction is used only for the label.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from weighbridge import fields
from weighbridge.functions.numbers import clamp, zero_if_null
from weighbridge.functions.typos import JUMP_FACTOR, fold_change
from weighbridge.models.common import SEED, TEST, TRAIN, positive_total
from weighbridge.operators import reports
from weighbridge.operators.reports import FACILITY_YEAR
from weighbridge.operators.skew import (
    hash_prefixed_keys,
    join_group_aggregates,
    salts_used,
    with_salt,
)

MODEL_TYPE = RandomForestRegressionModel

_LOOKBACK_REPORTS = 3
# Cap on the total training weight of a report's versions, in case faulty software resubmits it many times.
_USUAL_VERSIONS = 5
# Risk scores are rounded to this many decimals, which limits the ROC curve to 10,001 points.
_CURVE_DECIMALS = 4


def build_examples(submitted_df: DataFrame, first_test_year: int) -> DataFrame:
    """Return one row per version of a dated report, with its ``split``, ``corrected`` label and ``features``."""
    dated_df = with_salt(reports.dated(submitted_df), "id").withColumn(
        "figures", struct(*fields.HEADLINE_COLUMNS)
    )
    window = Window.partitionBy("facility_id").orderBy("data_year")
    lag_columns = {
        f"earlier_{lag}": F.lag("final", lag).over(window)
        for lag in range(1, _LOOKBACK_REPORTS + 1)
    }
    history_df = (
        dated_df.groupBy(*hash_prefixed_keys(FACILITY_YEAR))
        .agg(
            max_by("figures", reports.version()).alias("final"),
            count("*").alias("versions"),
            salts_used(),
        )
        .withColumns(lag_columns)
    )
    versions_df = dated_df.select(
        "id", *FACILITY_YEAR, "salt", "figures", _build_report_features().alias("own")
    )
    min_distance = array_min("distances")
    features = [
        *(col("own")[name] for name in ("size", "total_mismatch", "compost_yield")),
        *(get("distances", 0), min_distance, array_max("distances")),
        greatest(min_distance, "own.total_mismatch"),
    ]
    return (
        join_group_aggregates(
            reports.deduplicate_by_id(versions_df), history_df, FACILITY_YEAR
        )
        .withColumn("distances", array(*map(_max_fold_change, lag_columns)))
        .select(
            "id",
            *FACILITY_YEAR,
            when(col("data_year") < first_test_year, TRAIN)
            .otherwise(TEST)
            .alias("split"),
            (zero_if_null(_max_fold_change("final")) >= JUMP_FACTOR).alias("corrected"),
            least(_USUAL_VERSIONS / col("versions"), lit(1.0)).alias("weight"),
            array(*map(zero_if_null, features)).alias("features"),
        )
    )


def _max_fold_change(other: str) -> Column:
    """Return the largest fold change between the ``figures`` and ``other`` structs, over fields positive in both."""
    pairs = (
        (f"figures.{column}", f"{other}.{column}") for column in fields.HEADLINE_COLUMNS
    )
    return greatest(
        *(
            expr(f"if({a} > 0 AND {b} > 0, greatest({a} / {b}, {b} / {a}), NULL)")
            for a, b in pairs
        )
    )


def _build_report_features() -> Column:
    """Build a struct of a report's total tonnage and the fold changes between values that should be close."""
    ratios = (
        fold_change(col(f.total_column), positive_total(f.material_columns))
        for f in fields.MATERIAL_FAMILIES
    )
    return struct(
        positive_total(fields.HEADLINE_COLUMNS).alias("size"),
        greatest(*ratios).alias("total_mismatch"),
        fold_change(
            col(fields.TONS_COMPOSTED), col(fields.COMPOSTED.total_column)
        ).alias("compost_yield"),
    )


def fit(train_df: DataFrame) -> RandomForestRegressionModel:
    """Fit a small random forest. Typos spread features over many orders of magnitude, and trees are scale-invariant.

    Uses regression on 0/1 labels, because a classifier would merge leaves that predict no error and lose their ranking.
    """
    forest = RandomForestRegressor(
        weightCol="weight",
        numTrees=20,
        maxDepth=4,
        maxBins=128,
        minInstancesPerNode=10,
        seed=SEED,
    )
    training_columns = {
        "label": col("corrected").cast("double"),
        "features": array_to_vector("features"),
    }
    return forest.fit(train_df.withColumns(training_columns))


def score(model: RandomForestRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add a ``risk`` score from 0 to 1. Without a model, every report scores zero."""
    features_df = df.withColumn("features", array_to_vector("features"))
    scored_df = (
        model.transform(features_df) if model else df.withColumn("prediction", lit(0.0))
    )
    return scored_df.withColumn("risk", clamp(col("prediction"), 0, 1)).drop(
        "weight", "features", "prediction"
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test years: the probability that a corrected report ranks above an uncorrected one."""
    counts_df = (
        scored_df.filter(col("split") == TEST)
        .groupBy("split", F.round("risk", _CURVE_DECIMALS).alias("risk"))
        .agg(
            count_if("corrected").alias("wrong"),
            count_if(~col("corrected")).alias("sound"),
        )
    )
    negatives_below = (
        F.sum("sound").over(Window.partitionBy("split").orderBy("risk"))
        - col("sound") / 2
    )
    return counts_df.withColumn("sound_below", negatives_below).selectExpr(
        "sum(wrong + sound) AS test_rows",
        "sum(wrong) AS corrected_rows",
        "try_divide(sum(wrong * sound_below), double(sum(wrong)) * sum(sound)) AS area_under_curve",
    )
