"""MinHash signatures and an LSH forest for generating candidate pairs of similar documents.

Each tree in the forest (Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search", 2005) sorts
all documents by a key of 16 MinHash digits. Similar documents share long prefixes and so sort close together.
Each document is compared with its neighbours at a prefix depth that adapts to local density: shallow in sparse
regions, and deep in regions dense with boilerplate. Near duplicates would fill each other's neighbour windows and mask
more distant matches, so each run of already connected rows is pruned to three, and the search repeats until no longer
run remains. The trees are range-partitioned, so dense regions are split across partitions like any other rows.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, substring

from weighbridge.llm.columns import map_texts
from weighbridge.llm.words import Words, non_whitespace_alphabet, hash_ngrams, mix64
from weighbridge.sources.workspace import stage

# Two sets with similarity 0.8 share no three-digit prefix in any of the 24 trees with probability about 3e-8.
TREES, DIGITS, MIN_DEPTH = 24, 16, 3
NUM_NEIGHBOURS = 32
# The sketch stores one bit per MinHash. The tolerance is five standard errors of its estimate at similarity 0.8.
_SKETCH_TOLERANCE = 0.16
_NUM_HASHES = TREES * DIGITS
_SHINGLE_BATCH_SIZE = 256
_CANDIDATE_EDGES_SCHEMA = "a bigint, b bigint, prefix int"


def shingle_set(text: str, shingle_words: int, alphabet: np.ndarray) -> np.ndarray:
    """Return sorted, distinct shingle hashes. Text shorter than a shingle yields one, or none if it has no words."""
    word_hashes = Words(text, alphabet).hashes()
    hashes = np.sort(
        hash_ngrams(word_hashes, max(1, min(shingle_words, len(word_hashes))))
    )
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def signature(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's ``n_shingles``, shingle set ``digest``, per-tree ``keys`` and one-bit MinHash ``sketch``."""

    def make_signature_fn() -> Callable[[str], tuple]:
        alphabet = non_whitespace_alphabet()
        multipliers = (
            mix64(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

        def compute_signature(doc_text: str) -> tuple:
            shingles = shingle_set(doc_text, shingle_words, alphabet)
            if not len(shingles):
                return 0, None, None, None
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            minhashes = np.full(_NUM_HASHES, 2**32 - 1, np.uint32)
            for offset in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    minhashes,
                    (
                        odd_hashes[offset : offset + _SHINGLE_BATCH_SIZE] * multipliers
                    ).min(axis=0),
                    out=minhashes,
                )
            mixed = mix64(minhashes.astype(np.uint64))
            digits = mixed.astype(np.uint8).tobytes()
            keys = [
                bytes([tree]) + digits[tree * DIGITS : (tree + 1) * DIGITS]
                for tree in range(TREES)
            ]
            return (
                len(shingles),
                blake2b(shingles, digest_size=16).digest(),
                keys,
                bytes(np.packbits(mixed >> 63 > 0)),
            )

        return compute_signature

    return map_texts(
        text,
        make_signature_fn,
        "struct<n_shingles: bigint, digest: binary, keys: array<binary>, sketch: binary>",
    )


def find_candidate_edges(signatures: DataFrame, similarity: float) -> DataFrame:
    """Return edges ``(a, b)`` connecting all neighbours whose sketches are consistent with the similarity threshold.

    There is about one edge per ``id`` and tree. ``prefix`` is the length of the longest prefix that ``a`` shares in
    that tree. Neighbours across partition boundaries are compared in a second pass over the first and last rows that
    remain in each partition after pruning.
    """
    max_hamming = _NUM_HASHES * (1 - similarity + _SKETCH_TOLERANCE) / 2

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, tail = [], None
        for batch in batches:
            rows = batch if tail is None else pa.concat_batches([tail, batch])
            edges, tail = _connect_neighbours(
                rows, max_hamming, carried=len(rows) - len(batch)
            )
            if head or len(tail) >= 2 * NUM_NEIGHBOURS:
                head = head or [pa.table(tail[:NUM_NEIGHBOURS])]
                tail = tail[-NUM_NEIGHBOURS:]
            yield from pa.concat_tables(
                [edges, pa.table(rows[:0])], promote_options="default"
            ).to_batches()
        if tail is not None:
            boundary_tables = [edges[:0], *head, pa.table(tail)]
            yield from pa.concat_tables(
                boundary_tables, promote_options="default"
            ).to_batches()

    def sort_and_scan(entries: DataFrame) -> DataFrame:
        sorted_entries = entries.select("key", "id", "sketch").sortWithinPartitions(
            "key", "id"
        )
        return sorted_entries.mapInArrow(
            scan_partition,
            f"{_CANDIDATE_EDGES_SCHEMA}, key binary, id bigint, sketch binary",
        )

    first_pass = stage(
        sort_and_scan(
            signatures.withColumn("key", explode("keys")).repartitionByRange(
                "key", "id"
            )
        )
    )
    boundary_rows = first_pass.filter("key IS NOT NULL").repartition(
        substring("key", 1, 1)
    )
    return (
        first_pass.unionByName(stage(sort_and_scan(boundary_rows)))
        .filter("a IS NOT NULL")
        .select("a", "b", "prefix")
    )


def _connect_neighbours(
    rows: pa.RecordBatch, max_hamming: float, carried: int
) -> tuple[pa.Table, pa.RecordBatch]:
    """Return edges from each linked row of a sorted batch to its component's minimum id, and the unpruned rows.

    The first ``carried`` rows come from the previous batch, so their prefixes are not counted again.
    """
    keys = _as_matrix(rows["key"])
    sketches = _as_matrix(rows["sketch"])
    ids = rows["id"].to_numpy()
    active = np.arange(len(ids))
    roots = np.arange(len(ids))
    is_linked = np.zeros(len(ids), bool)
    while True:
        pairs = active[
            _find_similar_neighbours(keys[active], sketches[active], max_hamming)
        ]
        is_linked[pairs] = True
        roots = _merge_components(roots, *pairs)
        keep_mask = _select_run_representatives(
            roots[active], keys[active], sketches[active]
        )
        if keep_mask.all():
            break
        active = active[keep_mask]
    linked = np.flatnonzero(is_linked)
    padded_lengths = np.pad(_adjacent_prefix_lengths(keys), 1).astype(np.int32)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    prefix_lengths = np.maximum(padded_lengths[linked], padded_lengths[linked + 1]) * (
        linked >= carried
    )
    return pa.table(
        {"a": ids[linked], "b": min_ids[roots[linked]], "prefix": prefix_lengths}
    ), rows.take(active)


def _find_similar_neighbours(
    keys: np.ndarray, sketches: np.ndarray, max_hamming: float
) -> np.ndarray:
    """Return index pairs of neighbours whose sketches differ by at most ``max_hamming`` bits.

    Adjacent rows only need to share :data:`MIN_DEPTH` digits, regardless of region depth.
    """
    adjacent_lengths = _adjacent_prefix_lengths(keys)
    depths = region_depths(adjacent_lengths)
    starts = np.arange(len(adjacent_lengths))
    prefix_lengths = adjacent_lengths
    pairs = []
    for offset in range(1, NUM_NEIGHBOURS + 1):
        required_depth = (
            MIN_DEPTH
            if offset == 1
            else np.minimum(depths[starts], depths[starts + offset])
        )
        candidates = starts[prefix_lengths >= required_depth]
        hamming_distances = np.bitwise_count(
            sketches[candidates] ^ sketches[candidates + offset]
        ).sum(axis=1)
        pairs.append(
            candidates[hamming_distances <= max_hamming] + np.array([[0], [offset]])
        )
        can_extend = (prefix_lengths >= MIN_DEPTH) & (
            starts + offset < len(adjacent_lengths)
        )
        starts = starts[can_extend]
        prefix_lengths = np.minimum(
            prefix_lengths[can_extend], adjacent_lengths[starts + offset]
        )
    return np.concatenate(pairs, axis=1)


def _adjacent_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Count prefix digits shared with the next row. Keys start with the tree index, so this is -1 between trees."""
    return np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(axis=1) - 1


def _select_run_representatives(
    roots: np.ndarray, keys: np.ndarray, sketches: np.ndarray
) -> np.ndarray:
    """Return a mask selecting each connected run's endpoints and the interior row closest to its majority sketch."""
    is_boundary = (roots[1:] != roots[:-1]) | (
        _adjacent_prefix_lengths(keys) < MIN_DEPTH
    )
    bounds = np.flatnonzero(np.pad(is_boundary, 1, constant_values=True))
    keep_mask = np.ones(len(roots), bool)
    for run in np.flatnonzero(np.diff(bounds) > 3):
        start, end = bounds[run : run + 2]
        majority = np.packbits(
            2 * np.unpackbits(sketches[start:end], axis=1).sum(axis=0) > end - start
        )
        inner = np.arange(start + 1, end - 1)
        keep_mask[inner] = (
            inner
            == inner[np.bitwise_count(sketches[inner] ^ majority).sum(axis=1).argmin()]
        )
    return keep_mask


def region_depths(adjacent_lengths: np.ndarray) -> np.ndarray:
    """Return each row's longest prefix length shared with :data:`NUM_NEIGHBOURS` others, at least :data:`MIN_DEPTH`."""
    window_minima = sliding_window_view(
        np.pad(adjacent_lengths, NUM_NEIGHBOURS), NUM_NEIGHBOURS
    ).min(axis=1)
    return np.maximum(
        sliding_window_view(window_minima, NUM_NEIGHBOURS + 1).max(axis=1), MIN_DEPTH
    )


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components in ``roots`` along edges ``(a, b)``, returning the minimum index in each row's component."""
    roots = roots.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _as_matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(values), -1)
