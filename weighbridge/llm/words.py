"""Word tokenisation with 64-bit word hashes, and Karp-Rabin rolling hashes of word n-grams."""

import sys

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_CODE_POINT_BITS = 21


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def alphanumeric_alphabet() -> np.ndarray:
    """Build a case-insensitive lookup table that treats Unicode letters and digits as word characters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    alphabet = np.where(np.char.isalnum(characters), code_points + 1, 0).astype(
        np.uint32
    )
    uppercase = np.flatnonzero(np.char.isupper(characters) & (alphabet > 0))
    alphabet[uppercase] = [
        ord(chr(code_point).lower()[0]) + 1 for code_point in uppercase
    ]
    return alphabet


def non_whitespace_alphabet() -> np.ndarray:
    """Build a lookup table that splits only on ASCII whitespace and lowercases only A to Z."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] = alphabet[ord("a") : ord("z") + 1]
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


class Words:
    """A tokenised text, with word ``starts`` and ``ends`` as code point offsets.

    ``alphabet`` maps each code point to a positive code shared by equivalent characters, or to 0 for a separator.
    """

    def __init__(self, text: str, alphabet: np.ndarray):
        codes = alphabet.take(np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32))
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self._lengths = self.ends - self.starts
        self._first = np.cumsum(self._lengths) - self._lengths
        word_chars = codes[is_word_char]
        positions = np.arange(len(word_chars)) - np.repeat(self._first, self._lengths)
        self._sums = np.zeros(len(word_chars) + 1, np.uint64)
        np.cumsum(
            mix64((positions << _CODE_POINT_BITS | word_chars).view(np.uint64)),
            out=self._sums[1:],
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return mix64(self._sums[self._first + self._lengths] - self._sums[self._first])

    def stems(self, length: int) -> np.ndarray:
        """Hash each word's ``length``-character prefix, skipping shorter words. These differ from whole-word hashes."""
        offsets = self._first[self._lengths >= length]
        return mix64(
            self._sums[offsets + length] - self._sums[offsets] + np.uint64(length)
        )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every word n-gram, in time independent of ``n``."""
    ngram_count = len(word_hashes) - n + 1
    if ngram_count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(len(word_hashes), _BASE, np.uint64)),
        out=sums[1:],
    )
    return mix64(
        (sums[n:] - sums[:ngram_count])
        * np.cumprod(np.full(ngram_count, _INVERSE_BASE, np.uint64))
    )
