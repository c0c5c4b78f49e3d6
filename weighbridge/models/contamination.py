"""Impute contamination rates for recyclers that did not report one.

A report without a rate counts as recycled but not as received, which inflates the published recovery rate. The rate
of a mixed stream is the weighted average of its materials' rates, so the model is linear in the material mix and can
be fitted in a single pass over the reports.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    log1p,
    when,
)

from weighbridge import fields
from weighbridge.functions.numbers import clamp, zero_if_null
from weighbridge.models.common import (
    TEST,
    TRAIN,
    fractions_of,
    positive_total,
    split_by_id,
)
from weighbridge.operators.materials import (
    recovery_totals,
    with_recovery_rate,
    with_recovery_tons,
)

MODEL_TYPE = LinearRegressionModel


def build_examples(dated: DataFrame) -> DataFrame:
    """Return the ``split``, ``reported_rate`` (null if invalid) and ``features`` of each report with recycled tons."""
    rate = col(fields.CONTAMINATION)
    material_columns = fields.RECYCLED.material_columns
    features = array(
        *fractions_of("material_sum", material_columns),
        *(
            col("drop_off").eqNullSafe(answer).cast("double")
            for answer in ("Yes", "No")
        ),
        col("classification").eqNullSafe(fields.RECYCLED.classification).cast("double"),
        clamp(zero_if_null(fields.PERCENT_MSW), 0, 100),
        log1p(fields.TONS_RECYCLED),
    )
    split = when(col("reported_rate").isNull(), "missing").otherwise(split_by_id())
    return (
        dated.filter(col(fields.TONS_RECYCLED) > 0)
        .withColumn("reported_rate", when((rate >= 0) & (rate < 100), rate))
        .withColumn("material_sum", positive_total(material_columns))
        .select(
            "id",
            "facility_id",
            "data_year",
            split.alias("split"),
            "reported_rate",
            features.alias("features"),
        )
    )


def fit(train_df: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression. Material fractions sum to one, so regularisation is needed for a unique solution."""
    regression = LinearRegression(
        labelCol="reported_rate", regParam=0.01, solver="normal"
    )
    return regression.fit(train_df.withColumn("features", array_to_vector("features")))


def score(model: LinearRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_rate`` and ``filled_rate``. Without a model, the predicted rate is zero."""
    features_df = df.withColumn("features", array_to_vector("features"))
    scored_df = (
        model.transform(features_df) if model else df.withColumn("prediction", lit(0.0))
    )
    predicted_rate = clamp(col("prediction"), 0, 100)
    rate_columns = {
        "predicted_rate": predicted_rate,
        "filled_rate": coalesce("reported_rate", predicted_rate),
    }
    return scored_df.withColumns(rate_columns).drop("features", "prediction")


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute error of the model and of a baseline that predicts the training mean."""
    train_mean = (
        scored_df.filter(col("split") == TRAIN).agg(avg("reported_rate")).scalar()
    )
    return (
        scored_df.filter(col("split") == TEST)
        .withColumn("train_mean", train_mean)
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(reported_rate - predicted_rate)) AS mean_error",
            "avg(abs(reported_rate - train_mean)) AS baseline_error",
        )
    )


def impute_recovery_rates(current_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute the yearly recovery rate (the uncontaminated share of recycling), as published and after imputation.

    Reported contamination rates are never replaced, even if invalid. Null rates without a prediction remain null.
    """
    reported = col(fields.CONTAMINATION)
    rates = create_map(
        lit("as_reported"),
        reported,
        lit("filled"),
        coalesce(reported, "predicted_rate"),
    )
    with_year_df = current_df.filter(col("year_text").isNotNull())
    rates_df = with_year_df.join(
        scored_df.select("id", "predicted_rate"), "id", "left"
    ).withColumn("rates", rates)
    long_df = rates_df.drop(fields.CONTAMINATION).select(
        "*", explode("rates").alias("basis", fields.CONTAMINATION)
    )
    return with_recovery_rate(
        with_recovery_tons(long_df)
        .groupBy("data_year", "basis")
        .agg(*recovery_totals())
    )
