"""Count all frequent phrases in a corpus, using one FM-index per shard.

Texts are partitioned into shards of bounded size. A phrase can be frequent overall without occurring twice in any
shard, so shards cannot prune locally, and emitting every phrase as text would shuffle many times the corpus. Instead:

1. Each shard enumerates its phrases and emits a fingerprint and count for each. The counts are summed across shards.
2. The first shard that contains a frequent phrase traverses its index again to recover the phrase's text.

One hash assigns a phrase to a bucket, and a second, 64-bit hash identifies it within that bucket. Bucket size is
bounded, so the collision probability per phrase stays near 1e-13 regardless of corpus size. Nothing that grows with
the corpus is broadcast, and even the most common phrase costs only one entry per shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_extract_all,
    when,
    xxhash64,
)

from weighbridge.llm.fm_index import SEPARATOR_ID, FmIndex, PhraseBatch
from weighbridge.llm.words import mix64
from weighbridge.operators.skew import (
    broadcast_if_small,
    first_per_group,
    broadcast_or_salted_lookup,
)
from weighbridge.sources.workspace import stage, stage_with_count

UNKNOWN_LANGUAGE = "und"
# A task needs about 30x this in memory per shard. Larger shards emit fewer, longer rows: raise it for a large corpus.
SHARD_BYTES = 6_000_000
# Long texts are split into passages, sized so that this many fill a shard.
_PASSAGES_PER_SHARD = 16
# Characters that end a text segment.
_SEPARATORS = ".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{_SEPARATORS}".encode(),
    f"{ascii_lowercase} {'.' * len(_SEPARATORS)}".encode(),
)
_SHARD_KEY = ("lang", "shard")
_PARTIAL_COUNTS_SCHEMA = "lang string, shard bigint, copies bigint, bucket bigint, fingerprints array<bigint>, counts array<int>"
_TOTAL_COUNTS_SCHEMA = "lang string, shard bigint, fingerprint bigint, count bigint"
_PHRASE_COUNTS_SCHEMA = "lang string, phrase binary, count bigint, n_words int"


def frequent_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    The result has ``lang``, ``phrase``, ``count`` and ``n_words``. Each full text is split into segments at line breaks
    and ``.,;:!?``, then into words at spaces and tabs, with ASCII letters lowercased. A phrase is a sequence of words
    from one segment, joined by spaces, and overlapping occurrences all count. The count of the empty phrase is the
    language's total word count.

    A null language becomes ``und``, and null or empty texts have no words. Duplicate rows are each counted, other
    columns are ignored, and an empty input gives an empty result.
    """
    if min(max_words, min_count, shard_bytes) < 1:
        raise ValueError("max_words, min_count and shard_bytes must be positive")
    shards, num_shards = _assign_shards(docs, shard_bytes)
    counter = _PhraseCounter(max_words, min_count, buckets=num_shards)

    def group_by_shard() -> GroupedData:
        # Each use needs fresh column aliases. If the plans are otherwise identical, Spark shuffles the texts only once.
        return shards.toDF(*shards.columns).groupBy(*_SHARD_KEY)

    partial_counts = group_by_shard().applyInArrow(
        lambda texts: counter.tally(texts), _PARTIAL_COUNTS_SCHEMA
    )
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: counter.add_up(bucket), _TOTAL_COUNTS_SCHEMA
    )
    cogrouped = group_by_shard().cogroup(total_counts.groupBy(*_SHARD_KEY))
    phrase_counts = cogrouped.applyInArrow(
        lambda texts, totals: counter.spell(texts, totals), _PHRASE_COUNTS_SCHEMA
    )
    return phrase_counts.withColumn("phrase", col("phrase").cast("string"))


def _assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a per-language ``shard`` and its ``copies`` multiplier, and the number of full shards.

    Identical texts go to the same shard, which enumerates their phrases once. A text with enough duplicates to skew a
    shard is instead deduplicated into a shard of its own, weighted by ``copies``.
    """
    passages = _split_passages(
        col("text"), ceil(shard_bytes / _PASSAGES_PER_SHARD)
    ).cast("array<binary>")
    texts = docs.where(col("text") != "").select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        explode(passages).alias("text"),
    )
    texts = texts.withColumn("draw", xxhash64("lang", "text"))
    size_aggs = count("*").alias("copies"), F.sum(F.length("text")).alias("bytes")
    text_stats = stage(texts.groupBy("draw", "lang").agg(*size_aggs))
    total_bytes = text_stats.agg(F.sum("bytes")).first()[0] or 1
    target_bytes = min(
        shard_bytes,
        ceil(total_bytes / docs.sparkSession.sparkContext.defaultParallelism),
    )
    shards_per_lang = stage_with_count(
        text_stats.groupBy("lang").agg(
            F.ceil(F.sum("bytes") / target_bytes).alias("shards")
        )
    )
    staged_hot_keys = stage_with_count(
        text_stats.where(f"copies > 1 AND bytes > {target_bytes // 4}").select(
            "draw", "copies"
        )
    )
    hot_keys = (
        broadcast_if_small(*staged_hot_keys)
        if staged_hot_keys.count
        else staged_hot_keys.rows.limit(0)
    )
    regular_texts = broadcast_or_salted_lookup(
        texts.join(hot_keys, "draw", "left_anti"), shards_per_lang, ["lang"], "draw"
    )
    hot_texts = first_per_group(texts.join(hot_keys, "draw"), ["draw"], ["draw"])
    shards = regular_texts.selectExpr(
        "lang", "pmod(draw, shards) AS shard", "1L AS copies", "text"
    )
    return shards.union(
        hot_texts.selectExpr("lang", "draw | shiftleft(1L, 63)", "copies", "text")
    ), ceil(total_bytes / target_bytes)


def _split_passages(text: Column, length: int) -> Column:
    """Split a text at the first separator after every ``length`` characters, so a long text does not skew a shard.

    Phrases never span a separator, so counts are unaffected. Invalid UTF-8 is left unsplit because regex matching
    would alter it.
    """
    passages = regexp_extract_all(
        text, lit(f"(?s).{{1,{length}}}+[^{_SEPARATORS}]*+"), 0
    )
    return when(
        (octet_length(text) > length) & is_valid_utf8(text), passages
    ).otherwise(array(text))


def _word_ids(texts: pa.ChunkedArray) -> pa.DictionaryArray:
    """Tokenise texts into dictionary-encoded words and separators. A separator is prepended so it gets the first id."""
    joined = (
        b".".join([b"", *texts.to_numpy()])
        .translate(_NORMALISATION_TABLE)
        .replace(b".", b" . ")
    )
    tokens = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten()
    return tokens.filter(
        pc.not_equal(tokens, pa.scalar(b"", tokens.type))
    ).dictionary_encode()


class _ShardIndex:
    """An FM-index over one shard's word ids, with the ``vocabulary`` that maps ids back to words."""

    def __init__(self, texts: pa.Table, max_words: int):
        encoded = _word_ids(texts["text"])
        # Release the memory that Arrow's pool retains after tokenising; NumPy needs as much again for the index.
        pa.default_memory_pool().release_unused()
        ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.cast(pa.binary())
        self._language = texts["lang"][:1].cast(pa.binary())
        self._index = FmIndex(ids, max_words)
        self._words = np.count_nonzero(ids != SEPARATOR_ID)

    def phrases(self) -> Iterator[PhraseBatch]:
        """Yield a batch per phrase length, starting with the empty phrase, whose count is the number of words."""
        yield self._index.empty_phrase()._replace(counts=np.int32([self._words]))
        yield from self._index.phrases()

    def hashing(self, salt: str) -> Callable[[PhraseBatch], np.ndarray]:
        """Return a phrase hash function that is consistent across a language's shards and independent between salts."""
        word_hashes, language_hash = (
            hash_array(
                values.to_numpy(zero_copy_only=False),
                hash_key=salt.ljust(16),
                categorize=False,
            )
            for values in (self.vocabulary, self._language)
        )

        def hash_phrases(phrases: PhraseBatch) -> np.ndarray:
            position_hashes = (
                mix64(word_hashes + np.uint64(position))[ids]
                for position, ids in enumerate(phrases.words)
            )
            return sum(position_hashes, language_hash).view(np.int64)

        return hash_phrases


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side counting steps. ``buckets`` is the number of full shards, so a bucket is roughly shard-sized."""

    max_words: int
    min_count: int
    buckets: int

    def tally(self, texts: pa.Table) -> pa.Table:
        """Return the fingerprint and count of every phrase in a shard, as one row per bucket."""
        index = _ShardIndex(texts, self.max_words)
        bucket_dtype = np.min_scalar_type(self.buckets)
        bucket_hash = index.hashing("bucket")
        fingerprint_hash = index.hashing("fingerprint")
        hashed_batches = (
            (
                (bucket_hash(batch) % self.buckets).astype(bucket_dtype),
                fingerprint_hash(batch),
                batch.counts,
            )
            for batch in index.phrases()
        )
        bucket_ids, *value_arrays = map(np.concatenate, zip(*hashed_batches))
        order = np.argsort(bucket_ids, kind="stable")
        sizes = np.bincount(bucket_ids)
        used_buckets = np.flatnonzero(sizes)
        list_arrays = (
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes[used_buckets])), values[order]
            )
            for values in value_arrays
        )
        shard_keys = texts.select([*_SHARD_KEY, "copies"]).take(
            np.zeros_like(used_buckets)
        )
        return pa.table(
            [*shard_keys.columns, used_buckets, *list_arrays],
            [*shard_keys.column_names, "bucket", "fingerprints", "counts"],
        )

    def add_up(self, bucket: pa.Table) -> pa.Table:
        """Sum a bucket's counts across shards. Return each frequent fingerprint with the first shard containing it."""
        bucket = bucket.sort_by("shard")
        fingerprints, counts = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("fingerprints", "counts")
        )
        order = np.argsort(fingerprints)
        lengths = pc.list_value_length(bucket["counts"]).to_numpy()
        group_starts = np.flatnonzero(
            np.append(True, np.diff(fingerprints[order]) != 0)
        )
        totals = np.add.reduceat(
            (np.repeat(bucket["copies"].to_numpy(), lengths) * counts)[order],
            group_starts,
        )
        first_idx = np.minimum.reduceat(order, group_starts)[totals >= self.min_count]
        totals = totals[totals >= self.min_count]
        shard_keys = bucket.select(_SHARD_KEY).take(
            np.cumsum(lengths).searchsorted(first_idx, "right")
        )
        return pa.table(
            [*shard_keys.columns, fingerprints[first_idx], totals],
            [*_SHARD_KEY, "fingerprint", "count"],
        )

    def spell(self, texts: pa.Table, totals: pa.Table) -> pa.Table:
        """Resolve the fingerprints in ``totals`` to phrase text. The shard is not re-indexed if there are none."""
        phrase_texts = np.empty(len(totals), object)
        lengths = np.zeros(len(totals), np.int32)
        if len(totals):
            index = _ShardIndex(texts, self.max_words)
            fingerprint_hash = index.hashing("fingerprint")
            for batch in index.phrases():
                row_idx = (
                    pc.index_in(fingerprint_hash(batch), totals["fingerprint"])
                    .fill_null(-1)
                    .to_numpy()
                )
                words = [
                    index.vocabulary.take(ids) for ids in batch.words[:, row_idx >= 0]
                ]
                phrase_texts[row_idx[row_idx >= 0]] = (
                    pc.binary_join_element_wise(*words, b" ").to_numpy(False)
                    if words
                    else b""
                )
                lengths[row_idx[row_idx >= 0]] = len(words)
        columns = [
            totals["lang"],
            pa.array(phrase_texts, pa.binary()),
            totals["count"],
            lengths,
        ]
        return pa.table(columns, ["lang", "phrase", "count", "n_words"])
