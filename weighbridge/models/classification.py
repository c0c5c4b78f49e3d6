"""Predict classifications for reports that lack a valid one and are excluded from the published material tables.

The form sections that a facility completes indicate its type, so an interpretable decision tree is a good fit.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, avg, col, count, expr, log1p, when

from weighbridge import fields
from weighbridge.functions.arrays import name_at
from weighbridge.functions.numbers import zero_if_null
from weighbridge.models.common import (
    SEED,
    TEST,
    fractions_of,
    positive_total,
    split_by_id,
)
from weighbridge.operators.reports import FACILITY_YEAR

MODEL_TYPE = PipelineModel
# Less frequent values are treated as misspellings. This also caps the number of classes at 100.
MIN_CLASS_PERCENT = 1


def build_features(dated: DataFrame) -> DataFrame:
    """Return each report's classification, with ``features`` derived only from its numeric fields."""
    origin_count_expr = " + ".join(
        f"sign(greatest(`{share}`, 0D))"
        for share in fields.share_columns(dated.columns)
    )
    features = array(
        *fractions_of("handled", fields.TONNAGE_COLUMNS),
        *map(
            zero_if_null,
            [fields.PERCENT_MSW, fields.CONTAMINATION, fields.OUT_OF_STATE],
        ),
        expr(origin_count_expr),
        log1p("handled"),
    )
    with_total_df = dated.withColumn("handled", positive_total(fields.HEADLINE_COLUMNS))
    return with_total_df.select(
        "id", *FACILITY_YEAR, "classification", features.alias("features")
    )


def build_examples(features_df: DataFrame) -> DataFrame:
    """Assign each report a ``split``, and use its classification as ``label`` if it meets the frequency threshold."""
    counts_df = features_df.groupBy("classification").count().dropna()
    frequent_df = counts_df.filter(
        col("count") * 100 >= MIN_CLASS_PERCENT * features_df.count()
    )
    classes = [row.classification for row in frequent_df.collect()]
    label = when(col("classification").isin(classes), col("classification"))
    split = when(label.isNull(), "unlabelled").otherwise(split_by_id())
    return features_df.select(
        "id", *FACILITY_YEAR, split.alias("split"), label.alias("label"), "features"
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline of a label indexer and a decision tree."""
    indexer = StringIndexer(inputCol="label", outputCol="label_no")
    tree = DecisionTreeClassifier(
        labelCol="label_no",
        maxDepth=8,
        minInstancesPerNode=5,
        impurity="entropy",
        seed=SEED,
    )
    return Pipeline(stages=[indexer, tree]).fit(
        train_df.withColumn("features", array_to_vector("features"))
    )


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` class and its ``confidence``; both are null without a model."""
    passthrough_columns = df.drop("features").columns
    if model is None:
        return df.selectExpr(
            *passthrough_columns,
            "string(NULL) AS predicted",
            "double(NULL) AS confidence",
        )
    indexer, tree = model.stages
    return tree.transform(
        df.withColumn("features", array_to_vector("features"))
    ).select(
        *passthrough_columns,
        name_at(indexer.labels, col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute per-class accuracy on the test set."""
    is_correct = (col("predicted") == col("label")).cast("double")
    test_df = scored_df.filter(col("split") == TEST)
    return test_df.groupBy("label").agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
