import struct
import sys
from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import bpe, jobs
from weighbridge.llm.bpe import ByteBpe
from weighbridge.llm.merges import MergeTable, RankQueue
from weighbridge.llm.tables import read_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "I'll say it's  twice\n\n\t over    x\x1c\x85 ",
    "<|endoftext|> naïve 漢字 👩‍🔬 ١٢٣ é \x00",
    "\ua7ce's \U000323b0'll \U00011de0'd",
    "a" * 5001,
    " " * 3000 + "x",
    prose(1, 3000).replace(" ", ""),
    prose(2, 100_000),
]


def naive_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def merged(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    return [
        np.frombuffer(packed, "<u4").tolist()
        for packed in MergeTable(ranks).merge(pieces)
    ]


def test_rank_queue_pops_buckets_in_rank_order():
    ranks = np.random.default_rng(1).choice(
        [0, 63, 64, 4095, 4096, 262_144, 299_999], 200
    )
    queue, actual = RankQueue(300_000), []
    for batch in np.split(np.arange(200), 2):
        queue.push(ranks[batch], batch)
    while queue:
        rank, positions = queue.pop()
        actual += [(rank, position) for position in sorted(positions)]
    assert actual == sorted(zip(ranks, range(200)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=40), max_size=6),
)
@example(["aba", "ab"], ["ababab", "bababa"])
def test_merge_matches_naive_bpe_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 70 * index for index, token in enumerate(tokens)
    }
    pieces = [text.encode() for text in texts]
    assert merged(pieces, ranks) == [naive_bpe_merge(piece, ranks) for piece in pieces]


def test_large_pre_token_is_merged_without_splitting():
    assert merged([b"a" * 2_000_003], BYTE_RANKS | {b"aa": 256, b"aaaa": 257}) == [
        [257] * 500_000 + [256, ord("a")]
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_CHARACTERS_AT_ONCE", 4000)
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice")]
    encoded = with_conflicting_columns(documents(spark, rows)).withColumn(
        "ids", tokenizer.encode("text")
    )
    assert collect_sorted_tuples(
        encoded.select(
            "doc_id", "ids", tokenizer.decode("ids"), tokenizer.count("text")
        )
    ) == [
        (doc_id, expected_ids(text), (text or "").encode(), len(expected_ids(text)))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    encoding = tiktoken.Encoding(
        "own", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert not set(bpe.pre_tokenize(all_chars, regex.compile(kind))) ^ set(expected)


def test_invalid_utf8_bytes_are_replaced(spark, tokenizer):
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(tokenizer.round_trip("text")["decoded"]).first()[0]
        == "a\ufffdb".encode()
    )


def test_unknown_ids_decode_to_null(spark):
    ids = spark.createDataFrame(
        [(0, None), (1, [104, 105]), (2, [104, 999]), (3, [None])],
        "n int, ids array<int>",
    )
    assert collect_sorted_tuples(
        ids.select("n", ByteBpe(BYTE_RANKS).decode("ids"))
    ) == [(0, b""), (1, b"hi"), (2, None), (3, None)]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_sample_corpus_digests_match_reference(spark, sample, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = collect_sorted_tuples(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(jobs.bpe_round_trip(spark, sample)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    ]
