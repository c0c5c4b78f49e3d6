"""Find documents that contain most of a benchmark item, even if its passages are reordered or spread out.

1. Scan the corpus once. A Bloom filter of the benchmark's seeds (n-grams of ``min_match`` words) reduces each text to
   the seed occurrences that could be part of a tile. Most texts have none and are filtered out.
2. Join documents and items on their seeds. The match count gives an upper bound on coverage, which prunes nearly all
   pairs. Seeds shared by many items are excluded from this join when they span too few words to be a leak on their own.
3. Join each remaining pair to the occurrences of its item's seeds only. A page that contains a whole benchmark is
   therefore distributed across the cluster, and costs the same as its items would on separate pages.
4. Compute each pair's exact coverage with greedy string tiling (Wise, "String similarity via greedy string tiling and
   running Karp-Rabin matching", 1993).

The first three steps never drop a leak or change a tile. Benchmarks of any size are supported, because only the Bloom
filter is always broadcast.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from weighbridge.functions.arrays import evaluate_once
from weighbridge.llm.columns import map_texts, map_values
from weighbridge.llm.words import Words, alphanumeric_alphabet, hash_ngrams
from weighbridge.operators.skew import (
    broadcast_if_small,
    salted_lookup,
    broadcast_or_salted_lookup,
)
from weighbridge.sources.workspace import Counted, stage, stage_with_count

# The filter has one 64-bit block per seed, clamped to between 512 kB and 32 MB. Each seed sets four bits in one block.
_BLOOM_BLOCK_LIMITS = (1 << 16, 1 << 22)
_BLOOM_SHIFTS = (40, 46, 52, 58)
# A seed that occurs at least this often in one text is treated as boilerplate, such as the heading of every question.
_FREQUENT_SEED_THRESHOLD = 8
# A seed occurrence: the position of its first word, its hash, and its span in code points.
_OCCURRENCE_FIELDS = ("at", "seed", "start", "end")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the pairs of document and benchmark item (``item_id``, ``text``) whose tiles cover enough of the item.

    Words are case-insensitive runs of letters and digits. A tile is a run of at least ``min_match`` words that occurs
    in both texts, and tiles never overlap. Among runs of equal length, the earliest in the item is tiled first, at its
    first unused position in the document. Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words``, their
    ratio ``coverage``, and ``tiles``: start word in the item, word count, and the document's span in code points.

    Texts are never truncated. Null texts, empty texts and texts shorter than a tile match nothing. Null ids are
    preserved, duplicate rows count once, other columns are ignored, and empty input gives an empty result.
    """
    leaks = _compute_leaks(docs, benchmark, min_match, min_coverage)
    return leaks.select(
        "doc.doc_id", "item.item_id", "item_words", "covered_words", "coverage", "tiles"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop only the rows whose own text is flagged by :func:`find_leaks`, even if ids are null or duplicated."""
    contaminated = stage_with_count(
        _compute_leaks(docs, benchmark, min_match, min_coverage)
        .select("doc")
        .distinct()
    )
    contaminated_keys = broadcast_if_small(*contaminated)
    return docs.join(
        contaminated_keys,
        _record_key("doc_id") == contaminated_keys["doc"],
        "left_anti",
    )


def _record_key(id_column: str) -> Column:
    return struct(id_column, xxhash64("text").alias("text_hash"))


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    tiles = map_values(
        array("words", *(f"places.{field}" for field in _OCCURRENCE_FIELDS)),
        lambda: partial(_tile_pair, min_match=min_match),
        "array<struct<item_start: int, words: int, start: bigint, end: bigint>>",
    )
    return (
        candidate_pairs(docs, benchmark, min_match, min_coverage)
        .select(
            "doc",
            "item",
            size("words").alias("item_words"),
            evaluate_once(tiles).alias("tiles"),
        )
        .withColumn(
            "covered_words",
            expr("aggregate(tiles, 0, (total, tile) -> total + tile.words)"),
        )
        .withColumn("coverage", col("covered_words") / col("item_words"))
        .filter(col("coverage") >= min_coverage)
    )


def candidate_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the ``doc`` and ``item`` pairs to tile, with the item's ``words`` and seed occurrences (``places``)."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = stage(_parse_benchmark_items(benchmark, min_match))
    seeds = items.select(
        "item",
        size("words").alias("item_words"),
        posexplode("seeds").alias("at", "seed"),
    )
    seed_counts = stage_with_count(seeds.groupBy("seed").agg(count("*").alias("uses")))
    seed_index = stage_with_count(
        _prefix_filter_seeds(
            broadcast_or_salted_lookup(seeds, seed_counts, ["seed"], "item"),
            min_match,
            min_coverage,
        )
    )
    max_item_words = items.agg(F.max(size("words"))).first()[0] or 1
    excerpts = stage(
        _extract_excerpts(
            docs, _build_bloom_filter(seed_counts), min_match, max_item_words
        )
    )

    doc_seeds = excerpts.select("doc", explode(array_distinct("key")).alias("seed"))
    upper_bound = (F.max("common_words") + F.sum("places") * min_match).alias("bound")
    pair_bounds = (
        broadcast_or_salted_lookup(doc_seeds, seed_index, ["seed"], "doc", "inner")
        .groupBy("doc", "item", "item_words")
        .agg(upper_bound)
    )
    pairs, pair_count = stage_with_count(
        pair_bounds.filter(col("bound") / col("item_words") >= min_coverage)
    )

    pairs_with_items = stage(salted_lookup(pairs, items, ["item"], "doc"))
    candidate_excerpts = excerpts.join(
        broadcast_if_small(pairs.select("doc").distinct(), pair_count), "doc"
    )
    return (
        pairs_with_items.select(
            "doc", "item", "item_words", explode(array_distinct("seeds")).alias("key")
        )
        .join(
            candidate_excerpts.select(
                "doc", inline(arrays_zip("key", "copy", *_OCCURRENCE_FIELDS))
            ).hint("merge"),
            ["doc", "key"],
        )
        .filter("copy < item_words")
        .groupBy("doc", "item")
        .agg(collect_list(struct(*_OCCURRENCE_FIELDS)).alias("places"))
        .join(pairs_with_items.select("doc", "item", "words"), ["doc", "item"])
    )


def _parse_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def make_parser() -> Callable[[str], tuple]:
        alphabet = alphanumeric_alphabet()

        def parse(text: str) -> tuple:
            word_hashes = Words(text, alphabet).hashes()
            return word_hashes.view(np.int64), hash_ngrams(word_hashes, min_match).view(
                np.int64
            )

        return parse

    parsed = map_texts(
        "text", make_parser, "struct<words: array<bigint>, seeds: array<bigint>>"
    ).alias("parsed")
    distinct_items = benchmark.select("item_id", "text").distinct()
    return distinct_items.select(_record_key("item_id").alias("item"), parsed).select(
        "item", "parsed.*"
    )


def _prefix_filter_seeds(
    occurrences: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's prefix seeds and their occurrence counts (``places``). A leak must share at least one.

    The most frequent seeds are excluded, as long as the ``common_words`` they span are too few to be a leak.
    """
    covering_seeds = (
        f"slice(seeds, greatest(word - {min_match} + 1, 1), least(word, {min_match}))"
    )
    max_uses_per_word = expr(
        f"transform(sequence(1, item_words), word -> array_max({covering_seeds}.uses))"
    )
    min_covered_words = greatest(floor(col("item_words") * min_coverage), lit(1)).cast(
        "int"
    )
    return (
        occurrences.groupBy("item", "item_words")
        .agg(sort_array(collect_list(struct("at", "seed", "uses"))).alias("seeds"))
        .withColumn(
            "word_uses", evaluate_once(sort_array(max_uses_per_word, asc=False))
        )
        .withColumn("limit", element_at("word_uses", min_covered_words))
        .withColumn("common_words", array_position("word_uses", col("limit")) - 1)
        .selectExpr(
            "item",
            "item_words",
            "common_words",
            "inline(filter(seeds, seed -> seed.uses <= limit))",
        )
        .groupBy("seed", "item", "item_words", "common_words")
        .agg(count("*").alias("places"))
    )


def _build_bloom_filter(seeds: Counted) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds. Spark sets the bits, so only the filter is collected to the driver."""
    num_blocks = int(np.clip(1 << seeds.count.bit_length(), *_BLOOM_BLOCK_LIMITS))
    mask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    used_blocks = (
        seeds.rows.groupBy(col("seed").bitwiseAND(num_blocks - 1))
        .agg(bit_or(expr(mask)))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[used_blocks[0].to_numpy()] = used_blocks[1].to_numpy()
    return blocks.view(np.uint64)


def _extract_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int, max_item_words: int
) -> DataFrame:
    """Return the :func:`_index_occurrences` of each document with a Bloom filter hit, as one array per field."""

    def make_extractor() -> Callable[[str], tuple | None]:
        alphabet = alphanumeric_alphabet()

        def extract_excerpt(text: str) -> tuple | None:
            words = Words(text, alphabet)
            seeds = hash_ngrams(words.hashes(), min_match)
            block, hits = bloom_filter.take(
                (seeds & (len(bloom_filter) - 1)).view(np.int64)
            ), np.uint64(1)
            for shift in _BLOOM_SHIFTS:
                hits = hits & (block >> (seeds >> shift & 63))
            if not hits.any():
                return None
            seeds = seeds.view(np.int64)
            keys, copy_indices, positions = np.hstack(
                [
                    np.broadcast_arrays(*run)
                    for run in _index_occurrences(seeds, hits, max_item_words)
                ]
            )
            return (
                keys,
                copy_indices,
                positions,
                seeds[positions],
                words.starts[positions],
                words.ends[positions + min_match - 1],
            )

        return extract_excerpt

    fields = ", ".join(
        f"{name}: array<bigint>" for name in ("key", "copy", *_OCCURRENCE_FIELDS)
    )
    excerpt = evaluate_once(
        map_texts("text", make_extractor, f"struct<{fields}>")
    ).alias("excerpt")
    matched_docs = docs.select(_record_key("doc_id").alias("doc"), excerpt).filter(
        "excerpt IS NOT NULL"
    )
    return matched_docs.select("doc", "excerpt.*").dropDuplicates(["doc"])


def _index_occurrences(
    seeds: np.ndarray, hits: np.ndarray, max_item_words: int
) -> Iterator[tuple]:
    """Yield a text's Bloom filter hits as ``(key, copy, at)``. Items join on the key and need up to one copy per word.

    Each occurrence is keyed by its own seed. Joining every item to all occurrences of boilerplate would be quadratic,
    so seeds are bucketed into levels by their frequency in the text. A tile lies within a run of occurrences at or
    above its lowest level, and identical runs are numbered: the tile takes the first unused copy, and earlier tiles
    block at most one copy per word. Its higher-level occurrences are also keyed by the adjacent seed, with that seed's
    copy index.
    """
    positions = np.flatnonzero(hits)
    _, inverse, counts = np.unique(
        seeds[positions], return_inverse=True, return_counts=True
    )
    # The extra last element is a sentinel that serves as the neighbour of both ends of the text.
    levels = np.full(len(seeds) + 1, -1)
    copy_indices = np.zeros(len(seeds), np.int64)
    levels[positions] = np.frexp(counts // _FREQUENT_SEED_THRESHOLD)[1][inverse]
    for lower_level, level in pairwise(np.union1d(levels[positions], 0)):
        frequent_positions = positions[levels[positions] >= level]
        run_counts = Counter()
        for run in np.split(
            frequent_positions, np.flatnonzero(np.diff(frequent_positions) > 1) + 1
        ):
            run_key = seeds[run].tobytes()
            copy_indices[run] = run_counts[run_key]
            run_counts[run_key] += 1
            for neighbour in (run[0] - 1, run[-1] + 1):
                if (
                    levels[neighbour] == lower_level
                    and copy_indices[neighbour] < max_item_words
                ):
                    yield seeds[neighbour], copy_indices[neighbour], run[
                        np.abs(run - neighbour) < max_item_words
                    ]
    needed_positions = positions[copy_indices[positions] < max_item_words]
    yield seeds[needed_positions], copy_indices[needed_positions], needed_positions


def _tile_pair(
    arrays: Sequence[Sequence[int]], min_match: int
) -> list[tuple[int, int, int, int]]:
    """Tile an item against a text rebuilt from seed occurrences, expanding each shared seed to the item's words."""
    pattern, *occurrences = map(np.int64, arrays)
    pattern = pattern.view(np.uint64)
    item_seeds, first_indices = np.unique(
        hash_ngrams(pattern, min_match).view(np.int64), return_index=True
    )
    positions, seeds, starts, ends = np.compress(
        np.isin(occurrences[1], item_seeds), occurrences, axis=1
    )
    # The word after each seed stays 0 unless another seed covers it, which separates non-adjacent runs.
    retained_positions = np.unique(positions[:, None] + np.arange(min_match + 1))
    offsets = np.arange(min_match)
    text = np.zeros(len(retained_positions), np.uint64)
    spans = np.zeros((2, len(retained_positions)), np.int64)
    positions = retained_positions.searchsorted(positions)
    text[positions[:, None] + offsets] = pattern[
        first_indices[item_seeds.searchsorted(seeds)][:, None] + offsets
    ]
    spans[:, positions] = starts, ends
    return sorted(
        (
            item_start,
            length,
            spans[0, text_start],
            spans[1, text_start + length - min_match],
        )
        for item_start, text_start, length in greedy_tiles(pattern, text, min_match)
    )


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> Iterator[tuple[int, int, int]]:
    """Tile two arrays of word hashes, yielding ``(pattern start, text start, length)``, longest unmarked match first.

    Ties are broken by the earliest position in the pattern, then in the text. The longest length is found by binary
    search over Karp-Rabin hashes, so texts that repeat one word cost no more than others.
    """
    pattern_marked = np.zeros(len(pattern), bool)
    text_marked = np.zeros(len(text), bool)
    max_length = min(len(pattern), len(text))
    while max_length >= min_match:
        length = min_match - 1
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if set(_unmarked_ngrams(pattern, pattern_marked, mid)[1]).isdisjoint(
                _unmarked_ngrams(text, text_marked, mid)[1]
            ):
                max_length = mid - 1
            else:
                length = mid
        if length < min_match:
            return
        starts_by_hash = defaultdict(deque)
        for text_start, ngram_hash in zip(*_unmarked_ngrams(text, text_marked, length)):
            starts_by_hash[ngram_hash].append(text_start)
        for pattern_start, ngram_hash in zip(
            *_unmarked_ngrams(pattern, pattern_marked, length)
        ):
            # Earlier tiles are at least this long, so any that overlaps an n-gram covers one of its endpoints.
            while starts_by_hash[ngram_hash] and not (
                pattern_marked[pattern_start]
                or pattern_marked[pattern_start + length - 1]
            ):
                text_start = starts_by_hash[ngram_hash].popleft()
                pattern_slice = slice(pattern_start, pattern_start + length)
                text_slice = slice(text_start, text_start + length)
                if not (
                    text_marked[text_start] or text_marked[text_start + length - 1]
                ) and np.array_equal(pattern[pattern_slice], text[text_slice]):
                    pattern_marked[pattern_slice] = text_marked[text_slice] = True
                    yield pattern_start, text_start, length
        max_length = length - 1


def _unmarked_ngrams(
    words: np.ndarray, marked: np.ndarray, length: int
) -> tuple[list[int], list[int]]:
    """Return the start positions and hashes of the n-grams of the given length that contain no marked word."""
    marked_cumsum = np.concatenate([[0], np.cumsum(marked)])
    starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
    return starts.tolist(), hash_ngrams(words, length)[starts].tolist()
