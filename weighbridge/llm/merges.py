"""Apply BPE merges using a hierarchical-bitmap priority queue.

All pre-tokens in a batch form one doubly linked list. Each merge rank has a bucket of candidate positions,
find-first-set selects the lowest non-empty rank, and that bucket is merged in one vectorised operation. The cost is
linear in the number of bytes, whether the input is a million words or a single million-letter pre-token.
"""

from collections.abc import Sequence

import numpy as np

_NO_MERGE = np.iinfo(np.int32).max
# Sentinel token ids: a boundary between pre-tokens, and a position that has been merged into the previous token.
_BOUNDARY, _ABSORBED = -1, -2
_ENQUEUE_BATCH_SIZE = 1 << 17


class RankQueue:
    """A bucket queue of positions keyed by rank, indexed by a hierarchical bitmap of 64-bit words.

    A set bit marks a non-empty bucket at the lowest level, and a non-zero child word at every other level.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()][
            : len(ranks)
        ]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                for height, level in enumerate(self._levels):
                    word, bit = divmod(rank >> 6 * height, 64)
                    level[word] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            rank = 64 * rank + (level[rank] & -level[rank]).bit_length() - 1
        for height, level in enumerate(self._levels, 1):
            word = rank >> 6 * height
            level[word] &= level[word] - 1
            if level[word]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class MergeTable:
    """A lookup table from token pairs to merged tokens. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ranks = zip(*merges, (np.iinfo(np.int64).max, _NO_MERGE))
        self._pairs = np.array(pairs)
        self._results = np.array(merged_ranks, np.int32)
        self.byte_pair_ranks = self.rank_of(self.byte_tokens[:, None], self.byte_tokens)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each ``(left, right)`` token pair, or ``_NO_MERGE`` if it has none."""
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._results[indices], _NO_MERGE
        )

    def merge(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Encode each pre-token as little-endian 32-bit token ids, merging lowest rank first and then leftmost."""
        linked_list = _TokenLinkedList(self, pre_tokens)
        while linked_list.queue:
            linked_list.merge(*linked_list.queue.pop())
        ids = linked_list.token[linked_list.token != _ABSORBED]
        packed = ids.astype("<i4").tobytes()
        bounds = (4 * np.flatnonzero(ids == _BOUNDARY)).tolist()
        return [packed[start + 4 : end] for start, end in zip(bounds, bounds[1:])]


class _TokenLinkedList:
    """A doubly linked list of tokens, indexed by start byte. ``pending`` is each token's merge rank with the next."""

    def __init__(self, table: MergeTable, pre_tokens: Sequence[bytes]):
        self.table = table
        self.queue = RankQueue(table.size)
        self.boundaries = np.cumsum(
            [0, *(len(pre_token) + 1 for pre_token in pre_tokens)]
        )
        content = np.frombuffer(b" ".join([b"", *pre_tokens, b""]), np.uint8)
        self.token = table.byte_tokens[content]
        self.pending = table.byte_pair_ranks[content, np.roll(content, -1)]
        self.token[self.boundaries] = _BOUNDARY
        self.pending[self.boundaries] = self.pending[self.boundaries - 1] = _NO_MERGE
        positions = np.arange(len(content), dtype=np.int32)
        self.following = positions + 1
        self.preceding = positions - 1
        for offset in range(0, len(positions), _ENQUEUE_BATCH_SIZE):
            self._enqueue(positions[offset : offset + _ENQUEUE_BATCH_SIZE])

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Apply a merge at a bucket's positions, skipping stale entries."""
        active = np.sort(positions[self.pending[positions] == rank])
        if not len(active):
            return
        starts = self._without_overlaps(active)
        absorbed = self.following[starts]
        successors = self.following[absorbed]
        follows_merge = np.concatenate([[False], successors[:-1] == starts[1:]])
        left_ranks = self.table.rank_of(
            np.where(follows_merge, rank, self.token[self.preceding[starts]]), rank
        )
        right_ranks = self.table.rank_of(rank, self.token[successors])
        # In an irregular vocabulary a merge can enable a lower-ranked one, which preempts the rest of its pre-token.
        if (
            len(preempting := starts[np.minimum(left_ranks, right_ranks) < rank])
            and (is_deferred := self._behind(preempting, active)).any()
        ):
            self._enqueue(active[is_deferred])
            return self.merge(rank, active[~is_deferred])

        self.token[starts], self.token[absorbed] = rank, _ABSORBED
        self.following[starts], self.preceding[successors] = successors, starts
        predecessors = self.preceding[starts]
        self.pending[absorbed], self.pending[starts] = _NO_MERGE, right_ranks
        self.pending[predecessors] = left_ranks
        self._enqueue(np.concatenate([starts, predecessors[~follows_merge]]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping merges, keeping every other pair from the left in a run of identical tokens."""
        overlapping = starts[1:] == self.following[starts[:-1]]
        if not overlapping.any():
            return starts
        index = np.arange(len(starts))
        run_start = np.maximum.accumulate(
            np.where(np.concatenate([[False], overlapping]), 0, index)
        )
        return starts[(index - run_start) % 2 == 0]

    def _behind(self, markers: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return whether each position is preceded by a marker within the same pre-token."""
        pre_token_starts = self.boundaries[self.boundaries.searchsorted(positions) - 1]
        return markers.searchsorted(positions) > markers.searchsorted(pre_token_starts)

    def _enqueue(self, positions: np.ndarray) -> None:
        positions = positions[self.pending[positions] != _NO_MERGE]
        self.queue.push(self.pending[positions], positions)
