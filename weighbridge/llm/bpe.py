"""Column functions for byte-level BPE encoding and decoding, using a vocabulary in tiktoken's rank format.

The functions need no shuffle and read only their input column: duplicate rows give duplicate results, and empty input
gives empty output. Texts and pre-tokens are never truncated. Null text is treated as the empty string, which has no
tokens. Special token strings are encoded as ordinary text.
"""

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from weighbridge.llm.columns import map_text_batches, map_values
from weighbridge.llm.merges import MergeTable

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Chunk size in characters, which bounds task memory. Each distinct pre-token is merged once per chunk.
_CHARACTERS_AT_ONCE = 4_000_000
# Letters and numbers that the regex package recognises but that are unassigned in tiktoken's older Unicode tables,
# listed separately for the Basic Multilingual Plane and the supplementary planes.
_RECENT_BASIC = r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
_RECENT_HIGHER = (
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_RECENT = re.compile(f"[{_RECENT_BASIC}{_RECENT_HIGHER}]")
_PERHAPS_RECENT = re.compile(rf"[{_RECENT_BASIC}\U00010000-\U0010FFFF]")
_NEVER_ASSIGNED = "\uffff"


def pre_tokenize(text: str, split_regex: "regex.Pattern") -> list[str]:
    """Split text into pre-tokens, treating recently added Unicode characters as unassigned to match tiktoken."""
    if not _PERHAPS_RECENT.search(text):
        return split_regex.findall(text, concurrent=False)
    matches = split_regex.finditer(_RECENT.sub(_NEVER_ASSIGNED, text), concurrent=False)
    return [text[match.start() : match.end()] for match in matches]


class ByteBpe:
    """Byte-level BPE tokenizer, defined by a map of token bytes to ranks (token IDs) and a pre-tokenization regex."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._merges = MergeTable(ranks)

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a tokenizer from a rank file, by default the one in ``TOKENIZER_DIR``. Executors don't need the file."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token IDs."""
        return self._map_ids(text, lambda: np.asarray, "array<int>")

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text."""
        return self._map_ids(text, lambda: len, "bigint")

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Returns empty bytes for a null array, and null if any ID is null or unknown."""
        return map_values(
            coalesce(ids, array().cast("array<int>")), self._start_decoding, "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning ``packed_ids`` (little-endian uint32) and the ``decoded`` bytes."""

        def make_mapper() -> Callable[[np.ndarray], tuple]:
            decode = self._start_decoding()
            return lambda ids: (ids.tobytes(), decode(ids.tolist()))

        return self._map_ids(
            text, make_mapper, "struct<packed_ids: binary, decoded: binary>"
        )

    def encode_and_decode(self, text: Column | str) -> Column:
        """Like :meth:`round_trip`, but return ``ids`` as ``array<int>`` along with the ``decoded`` bytes."""

        def make_mapper() -> Callable[[np.ndarray], tuple]:
            decode = self._start_decoding()
            return lambda ids: (ids, decode(ids.tolist()))

        return self._map_ids(
            text, make_mapper, "struct<ids: array<int>, decoded: binary>"
        )

    def _map_ids(
        self, text: Column | str, start: Callable[[], Callable], return_type: str
    ) -> Column:
        return map_text_batches(
            text, lambda texts: map(start(), self._encode_all(texts)), return_type
        )

    def _encode_all(self, texts: Iterator[str]) -> Iterator[np.ndarray]:
        split_regex = regex.compile(self.pattern)
        while True:
            piece_to_index, indexed_texts, num_chars = (
                defaultdict(count().__next__),
                [],
                0,
            )
            for text in texts:
                pieces = pre_tokenize(text, split_regex)
                indexed_texts.append(
                    np.fromiter(
                        map(piece_to_index.__getitem__, pieces), np.int32, len(pieces)
                    )
                )
                if (num_chars := num_chars + len(text)) >= _CHARACTERS_AT_ONCE:
                    break
            if not indexed_texts:
                return
            packed_ids = np.array(
                self._packed_ids([piece.encode() for piece in piece_to_index]), object
            )
            yield from (
                np.frombuffer(b"".join(packed_ids[indices].tolist()), "<i4")
                for indices in indexed_texts
            )

    def _packed_ids(self, pieces: Sequence[bytes]) -> list[bytes]:
        piece_ranks = list(map(self.ranks.get, pieces))
        merged = iter(
            self._merges.merge(
                [piece for piece, rank in zip(pieces, piece_ranks) if rank is None]
            )
        )
        return [
            next(merged) if rank is None else rank.to_bytes(4, "little")
            for rank in piece_ranks
        ]

    def _start_decoding(self) -> Callable[[Sequence[int]], bytes | None]:
        id_to_token = {rank: token for token, rank in self.ranks.items()}

        def decode(ids: Sequence[int]) -> bytes | None:
            try:
                return b"".join(map(id_to_token.__getitem__, ids))
            except KeyError:
                return None

        return decode
