from itertools import accumulate

from pyspark.sql.functions import col, desc, lit, when

from tests.llm.corpus import collect_sorted_tuples
from weighbridge.llm.ordering import bounded_sample, running_totals, downsample


def test_running_totals_span_batches_and_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(200).repartition(5)
    totals = running_totals(
        df, [desc("id")], {"rows": lit(1), "odd": when(col("id") % 2 == 1, col("id"))}
    )
    prefix_sums = accumulate((n * (n % 2) for n in range(199, 0, -1)), initial=0)
    assert collect_sorted_tuples(
        totals, "rows_before", "id", "odd_before", "odd_total"
    ) == [
        (rows_before, 199 - rows_before, prefix_sum, 10_000)
        for rows_before, prefix_sum in enumerate(prefix_sums)
    ]


def test_sample_has_requested_size_regardless_of_partitioning(spark):
    df = spark.range(50_000)
    assert 200 < downsample(df, "id", 100).count() < 400
    sample = collect_sorted_tuples(bounded_sample(df, "id", 100))
    assert (
        len(sample) == 100
        and collect_sorted_tuples(bounded_sample(df.repartition(7), "id", 100))
        == sample
    )
