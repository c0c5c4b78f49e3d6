import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import collocations, jobs, jobs_sql, phrases
from weighbridge.llm.collocations import mine_collocations
from weighbridge.llm.fm_index import SEPARATOR_ID, LEFT, RIGHT, FmIndex
from weighbridge.llm.phrases import frequent_phrases


def make_multilingual_docs(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id bigint, lang string, text string"
        ).repartition(3)
    )


def naive_phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words, lang = tuple(re.findall("[^ \t]+", segment)), (
                "und" if lang is None else lang
            )
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return counts


def naive_collocations(rows: list[tuple], min_count: int, top_k: int) -> list[tuple]:
    counts = naive_phrase_counts(rows, 4)
    entries_by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
            and 100 * other_count >= 80 * count
            for (other_lang, other_words), other_count in candidates.items()
        ):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            prefix_count, suffix_count = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            entry = (
                phrase,
                count,
                prefix_count,
                suffix_count,
                counts[lang, ()],
                2_000_000 * count // (prefix_count + suffix_count),
            )
            entries_by_lang.setdefault(lang, []).append(entry)
    return [
        (lang, rank, *entry)
        for lang in sorted(entries_by_lang)
        for rank, entry in enumerate(
            sorted(entries_by_lang[lang], key=lambda e: (-e[-1], -e[1], e[0].encode()))[
                :top_k
            ],
            1,
        )
    ]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = Random(3)
    words = [
        "a ",
        "A\t",
        "b  ",
        "É ",
        "é ",
        "～ ",
        "😀 ",
        "x\xa0y ",
        "\0 ",
        "new york city ",
        "ad hoc ",
    ]
    fragments = [*words, *".,;:!?\n\v\f\r"]
    languages = ["en", "en", "de", "", "und", None]
    rows = [
        (
            n,
            rng.choice(languages),
            "".join(rng.choices(fragments, k=rng.randint(0, 90))),
        )
        for n in range(150)
    ]
    rows_without_words = [(None, "en", None), (None, "fr", ""), (1, "it", " .\n")]
    return [*rows, rows[0], rows[0], *rows_without_words, (2, "la", "la " * 100_000)]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([SEPARATOR_ID, 1, 2, 2, 2**30]), max_size=60),
    st.lists(st.sampled_from([LEFT, RIGHT]), min_size=1, max_size=6),
)
def test_fm_index_counts_all_ngrams_when_extended_in_any_direction(words, sides):
    index = FmIndex(np.int32([SEPARATOR_ID, *words]), len(sides))
    phrases = index.empty_phrase()
    for size, side in enumerate(sides, 1):
        phrases = index.extend(phrases, side)
        ngrams = (
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        )
        expected = Counter(ngram for ngram in ngrams if SEPARATOR_ID not in ngram)
        assert sorted(
            zip(map(tuple, phrases.words.T.tolist()), phrases.counts.tolist())
        ) == sorted(expected.items())


@pytest.mark.parametrize(
    "max_words, min_count, shard_bytes", [(4, 5, 400), (6, 1, 10**6), (2, 300, 3000)]
)
def test_phrase_counts_match_naive_implementation_for_any_shard_size(
    spark, odd_rows, max_words, min_count, shard_bytes
):
    counts = naive_phrase_counts(odd_rows, max_words).items()
    expected = [
        (lang, " ".join(words), count, len(words))
        for (lang, words), count in counts
        if count >= min_count
    ]
    actual = frequent_phrases(
        make_multilingual_docs(spark, odd_rows), max_words, min_count, shard_bytes
    )
    assert collect_sorted_tuples(actual) == sorted(expected)


def test_finds_globally_frequent_phrase_that_is_rare_per_shard(spark, either_join):
    rows = [(i, "en", f"w{i} thinly spread v{i}") for i in range(30)]
    actual = frequent_phrases(
        make_multilingual_docs(spark, rows), shard_bytes=5
    ).filter("n_words > 1")
    assert collect_sorted_tuples(actual) == [("en", "thinly spread", 30, 2)]


def test_duplicate_texts_are_indexed_once_and_fully_counted(spark):
    docs = spark.range(300_000).selectExpr(
        "'en' AS lang", "IF(id % 3 = 0, 'hot dog stand', 'hot ' || id) AS text"
    )
    shards, _ = phrases._assign_shards(docs, 100_000)
    assert collect_sorted_tuples(
        shards.filter("string(text) LIKE '%dog%'"), "copies"
    ) == [(100_000,)]
    actual = frequent_phrases(docs, shard_bytes=100_000).filter(
        "phrase LIKE 'hot%' OR phrase = ''"
    )
    expected = {
        "": 700_000,
        "hot": 300_000,
        "hot dog": 100_000,
        "hot dog stand": 100_000,
    }
    assert {row.phrase: row["count"] for row in actual.collect()} == expected
    assert re.search(r"ReusedExchange \[lang.*shard.*text", plan(actual))


def test_long_document_is_split_across_shards_and_fully_counted(spark):
    rows = [
        (
            1,
            "en",
            "\n".join(f"Verse {i} 😀 of a long, long book" for i in range(30_000)),
        )
    ]
    docs = make_multilingual_docs(spark, rows)
    counts = naive_phrase_counts(rows, 4).items()
    shards, n_shards = phrases._assign_shards(docs, 100_000)
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            shards.groupBy("shard").agg(F.sum(length("text")))
        )
    ]
    assert (
        n_shards > 10
        and sum(sizes) == len(rows[0][2].encode())
        and max(sizes) < 200_000
    )
    expected = [
        (lang, " ".join(words), count, len(words))
        for (lang, words), count in counts
        if count >= 30
    ]
    assert collect_sorted_tuples(frequent_phrases(docs, shard_bytes=100_000)) == sorted(
        expected
    )


def test_multi_stage_ranking_with_ties_matches_naive_implementation(
    spark, odd_rows, monkeypatch
):
    monkeypatch.setattr(collocations, "_LISTS_PER_TASK", 3)
    actual = mine_collocations(
        make_multilingual_docs(spark, odd_rows), top=25, min_count=3, shard_bytes=5000
    )
    assert collect_sorted_tuples(actual.drop("left", "right")) == naive_collocations(
        odd_rows, 3, 25
    )


def test_drops_subsumed_phrases_and_reports_extensions(spark):
    texts = (
        ["New York City"] * 8
        + ["new york"] * 2
        + ["hot dog stand"] * 7
        + ["a hot dog"] * 3
        + ["city"] * 4
    )
    docs = documents(spark, texts).withColumn("lang", lit("en"))
    assert collect_sorted_tuples(
        mine_collocations(docs, min_count=3).drop("lang", "lang_words")
    ) == [
        (1, "hot dog", 10, 10, 10, 1_000_000, (3, "a"), (7, "stand")),
        (2, "hot dog stand", 7, 10, 7, 823_529, None, None),
        (3, "new york city", 8, 10, 12, 727_272, None, None),
        (4, "a hot dog", 3, 3, 10, 461_538, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(make_multilingual_docs(spark, [])).isEmpty()


def test_sample_corpus_matches_sql_reference(spark, sample):
    expected = run_sql(jobs_sql.PHRASE_COLLOCATIONS, sample)
    assert expected.num_rows > 100
    assert_same_rows(jobs.phrase_collocations(spark, sample).toArrow(), expected)
