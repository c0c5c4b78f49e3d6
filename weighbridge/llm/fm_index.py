"""A bidirectional FM-index over one shard's word ids, used to enumerate and count its phrases.

A phrase maps to an interval of rows in the sorted rotations of the text, and another in those of the reversed text (Lam
et al., "High throughput short read alignment via bi-directional BWT", 2009). The interval's width is the phrase count,
and its slice of the Burrows-Wheeler transform (BWT) holds the words that extend the phrase. All phrases of the same
length are extended in one batch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The id that terminates a text segment. No phrase contains it.
SEPARATOR_ID = 0
LEFT, RIGHT = 0, 1
_ROW_BITS = 32


class PhraseBatch(NamedTuple):
    """Phrases of equal length, one per column: their ``words``, ``counts``, and start ``rows`` in both transforms."""

    words: np.ndarray
    counts: np.ndarray
    rows: np.ndarray


class FmIndex:
    """An index for phrases of up to ``max_words`` words. The text must start or end with :data:`SEPARATOR_ID`."""

    def __init__(self, text: np.ndarray, max_words: int):
        self._max_words = max_words
        self._first_column = np.sort(text)
        self._last_to_first = [
            _last_to_first(sequence, max(max_words - 1, 1))
            for sequence in (text, text[::-1])
        ]

    def empty_phrase(self) -> PhraseBatch:
        """Return the empty phrase, whose interval spans all rows."""
        return PhraseBatch(
            np.empty((0, 1), np.int32),
            np.int32([len(self._first_column)]),
            np.zeros((2, 1), np.int32),
        )

    def extend(self, phrases: PhraseBatch, side: int) -> PhraseBatch:
        """Return all one-word extensions of the given phrases on the :data:`LEFT` or :data:`RIGHT` side.

        An interval's rows map to one contiguous run of rows per word, which is the new interval. In the other
        transform, the new intervals partition the old one in word id order.
        """
        offsets = np.cumsum(phrases.counts) - phrases.counts
        keys = np.repeat(np.arange(len(offsets)) << _ROW_BITS, phrases.counts)
        last_to_first = self._last_to_first[side]
        keys |= last_to_first[
            np.repeat(phrases.rows[side] - offsets, phrases.counts)
            + np.arange(len(keys))
        ]
        keys.sort()
        parents = (keys >> _ROW_BITS).astype(np.int32)
        rows = keys.astype(np.int32)
        words = self._first_column[rows]
        run_starts = np.flatnonzero(
            np.diff(parents, prepend=np.int32(-1))
            | np.diff(words, prepend=np.int32(-1))
        )
        is_word = words[run_starts] != SEPARATOR_ID
        counts = np.diff(run_starts, append=len(keys)).astype(np.int32)[is_word]
        run_starts = run_starts[is_word]
        parents = parents[run_starts]
        intervals = [
            rows[run_starts],
            (phrases.rows[1 - side][parents] + run_starts - offsets[parents]).astype(
                np.int32
            ),
        ]
        phrase_words = [words[run_starts], phrases.words.take(parents, axis=1)]
        step = 1 if side == LEFT else -1
        return PhraseBatch(
            np.vstack(phrase_words[::step]), counts, np.vstack(intervals[::step])
        )

    def phrases(self) -> Iterator[PhraseBatch]:
        """Yield all phrases in one batch per length, starting at one word and extending left and right alternately."""
        phrases = self.empty_phrase()
        for length in range(self._max_words):
            phrases = self.extend(phrases, RIGHT if length % 2 else LEFT)
            yield phrases


def _last_to_first(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the LF mapping from each row to the rotation starting one word earlier, encoding the BWT and its ranks."""
    bwt = np.roll(text, 1)[_sorted_rotations(text, depth)]
    positions = np.arange(len(text), dtype=np.int32)
    mapping = np.empty_like(positions)
    mapping[np.sort(bwt.astype(np.int64) << _ROW_BITS | positions).astype(np.int32)] = (
        positions
    )
    return mapping


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each rotation, sorted by its first ``depth`` words. Longer phrases are never extended."""
    alphabet_size = int(text.max()) + 1
    keys = text.astype(np.int64)
    for offset in range(1, depth):
        if (int(keys.max()) + 1) * alphabet_size >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * alphabet_size + np.roll(text, -offset)
    return np.argsort(keys)
