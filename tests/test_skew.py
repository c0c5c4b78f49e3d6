from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, row_number, spark_partition_id

from tests.builders import make_dataframe, rows
from weighbridge.operators import skew


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys, each large enough to span several of the 11 shuffle partitions."""
    session, rng = spark.newSession(), Random(5)
    session.conf.set("spark.sql.shuffle.partitions", "11")
    keys = [
        rng.choice(["hot", "hot", None, f"cold {rng.randrange(150)}"])
        for _ in range(2000)
    ]
    records = [
        (key, n, rng.choice([None, 1.0, rng.random(), rng.random()]))
        for n, key in enumerate(keys)
    ]
    return make_dataframe(session, "key string, id int, value double", records)


def test_distributed_sequence_columns_match_window_functions(skewed):
    ordered_window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = skewed.select(
        "id",
        row_number().over(ordered_window),
        count("*").over(Window.partitionBy("key")),
        lag("id").over(ordered_window),
        lead("id").over(ordered_window),
    )
    actual_df = skew.with_sequence_columns(skewed, ["key"], ["value", "id"])
    assert rows(
        actual_df.selectExpr(
            "id", "position", "group_size", "previous.id AS a", "next.id AS b"
        )
    ) == rows(expected_df)


def test_hot_key_is_split_across_partitions(skewed):
    sequenced_df = skew.with_sequence_columns(skewed, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        len(
            {
                partition
                for key, _, partition in rows(sequenced_df, "key", "position", "task")
                if key == "hot"
            }
        )
        > 2
    )


def test_distributed_medians_are_exact(skewed):
    values_by_key = defaultdict(list)
    for key, value in rows(skewed.filter("value IS NOT NULL"), "key", "value"):
        values_by_key[key].append(value)
    actual = {
        key: (median_value, size)
        for key, median_value, size in rows(
            skew.exact_medians(skewed, ["key"], "value", "id")
        )
    }
    assert actual == {
        key: (median(values), len(values)) for key, values in values_by_key.items()
    }


def test_join_group_aggregates_matches_window_aggregate(skewed):
    salted_df = skew.with_salt(skewed.filter("key IS NOT NULL"), "id")
    aggregates_df = salted_df.groupBy("key").agg(
        F.max("id").alias("last"), skew.salts_used()
    )
    expected_df = salted_df.select("id", F.max("id").over(Window.partitionBy("key")))
    assert rows(
        skew.join_group_aggregates(salted_df, aggregates_df, ["key"]), "id", "last"
    ) == rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, how):
    lookup_df = make_dataframe(
        skewed.sparkSession,
        "key string, extra int",
        [("hot", 1), ("hot", 2), ("cold 3", 3), (None, 4)],
    )
    joined_df = skew.salted_lookup(skewed, lookup_df, ["key"], "id", how)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))


def test_lookup_on_unmaterialized_aggregate_allows_adaptive_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    joined_df = skew.lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
