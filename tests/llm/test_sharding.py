from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    write_corpus_tables,
    documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import jobs
from weighbridge.llm.hilbert import hilbert_index
from weighbridge.llm.sharding import assign_shards, shard_ranges, write_shards
from weighbridge.llm.tables import read_table


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (7, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_grid_shards_are_square_for_pruning_on_either_column(spark, output):
    grid = spark.range(256).selectExpr(
        "id AS doc_id", "pow(2, id % 16) AS x", "char(65 + id div 16) AS y"
    )
    write_shards(assign_shards(grid, ["x", "y"], 16), output)
    stored = spark.read.parquet(output)
    ranges = shard_ranges(stored, ["x", "y"]).selectExpr(
        "rows", "max_x / min_x", "ascii(max_y) - ascii(min_y)"
    )
    assert collect_sorted_tuples(ranges) == [(16, 8, 3)] * 16
    assert collect_sorted_tuples(stored, "shard", "slot") == list(
        product(range(16), repeat=2)
    )


def test_shards_are_balanced_with_nulls_and_skewed_keys(spark):
    rows = [
        (None, None),
        (None, None),
        *[(1, "same")] * 30,
        *((n, "ab"[n % 2] * n) for n in range(2, 20)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "nothing", lit(None).cast("date")
    )
    sharded = assign_shards(docs, ["text", "nothing"], 7)
    assignments = collect_sorted_tuples(sharded, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert (
        sharded.columns == docs.columns
        and collect_sorted_tuples(sharded, "doc_id", "text") == rows
    )
    assert sorted(counts.values()) == [7] * 6 + [8]
    assert assignments == [
        (shard, slot) for shard in range(7) for slot in range(counts[shard])
    ]


def test_shard_weights_are_balanced(spark):
    df = spark.range(500).selectExpr(
        "id AS doc_id", "IF(id % 50 = 0, NULL, id % 97 - 2) AS bytes"
    )
    totals = (
        assign_shards(df, ["bytes"], 5, col("bytes"))
        .filter("bytes > 0")
        .groupBy("shard")
        .sum("bytes")
    )
    sizes = np.array([size for _, size in collect_sorted_tuples(totals)])
    assert len(sizes) == 5 and np.abs(sizes - sizes.mean()).max() <= 94


def test_assign_shards_handles_empty_table(spark):
    assert assign_shards(documents(spark, []), ["text"], 3).isEmpty()


def test_shards_match_naive_sort_and_split_on_sample_corpus(spark, sample):
    def bucketize(values: tuple) -> list[int]:
        counts = sorted(Counter(values).items())
        ends = accumulate(count for _, count in counts)
        bucket_by_value = {
            value: (2 * end - count) * 32 // len(values)
            for (value, count), end in zip(counts, ends)
        }
        return list(map(bucket_by_value.get, values))

    docs = collect_sorted_tuples(
        read_table(spark, sample, "documents"), "doc_id", "lang", "source", "text"
    )
    ids, *dimensions = zip(
        *(
            (doc_id, lang, source, len(text.encode()) + 8)
            for doc_id, lang, source, text in docs
        )
    )
    order = sorted(
        zip(
            hilbert_index(
                np.column_stack(list(map(bucketize, dimensions))), 6
            ).tolist(),
            ids,
        )
    )
    shards = [int((rank + 0.5) / len(order) * 24) for rank in range(len(order))]
    expected = [
        (doc_id, shards[i], i - shards.index(shards[i]), index)
        for i, (index, doc_id) in enumerate(order)
    ]
    assert set(Counter(shards).values()) == {41, 42}
    assert collect_sorted_tuples(
        jobs.document_shards(spark, sample), "doc_id", "shard", "slot", "curve_index"
    ) == sorted(expected)


def test_document_shards_match_hand_computed_values(spark, tmp_path):
    docs = documents(spark, [None, "", "123456789", "é" * 500_000])
    docs = docs.withColumns({"lang": lit("en"), "source": lit("a")})
    result = jobs.document_shards(
        spark, write_corpus_tables(tmp_path, documents=docs), shards=1
    )
    assert collect_sorted_tuples(
        result, "doc_id", "size", "law", "shard", "grown_shard"
    ) == [
        (doc_id, size, "rows", 0, None)
        for doc_id, size in enumerate([8, 8, 17, 1_000_008])
    ]
    assert collect_sorted_tuples(result.filter("doc_id < 3"), "text_crc32") == [
        (0,),
        (0,),
        (0xCBF43926,),
    ]
