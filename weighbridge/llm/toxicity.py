"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013) uses per-feature learning rates,
so rare toxic terms are learnt quickly, and its L1 penalty leaves nearly all weights at exactly zero. A bounded sample
of examples is hashed in parallel, then streamed through a single learner in an order determined by the ids. The model
therefore depends only on the examples, not on how they are partitioned.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from weighbridge.llm.columns import map_texts
from weighbridge.llm.learning import labelled_sample, sigmoid
from weighbridge.llm.words import Words, alphanumeric_alphabet, mix64
from weighbridge.sources.workspace import stage_with_count

# Unigrams and word pairs are each hashed into 2 ** 21 features, which bounds the model size.
_HASH_BITS = 21
_PAIR_OFFSET = 1 << _HASH_BITS
_BIAS_INDEX = 2 << _HASH_BITS
# Word prefixes of these lengths act as stems, so other inflections of a word are recognised.
_STEM_LENGTHS = (4, 5, 6, 7)
# A word or stem gets an extra feature if it is repeated and its term frequency is at least 1 in this many words.
_DWELLS_ON = 250
# Bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_VALUE = 0.25

# A text's distinct feature indices and its label.
Example = tuple[np.ndarray, int]


def hashed_features(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct feature indices of the full text, including the bias."""
    words = Words(text, alphabet)
    hashes, shift = words.hashes(), 64 - _HASH_BITS
    unique_hashes, counts = np.unique(
        np.concatenate([hashes, *map(words.stems, _STEM_LENGTHS)]), return_counts=True
    )
    unigrams = np.concatenate(
        [
            unique_hashes,
            mix64(unique_hashes[counts >= max(2, len(hashes) / _DWELLS_ON)]),
        ]
    )
    pairs = np.concatenate(
        [
            hashes[:-distance] * np.uint64(2 * distance + 1) + hashes[distance:]
            for distance in _PAIR_DISTANCES
        ]
    )
    indices = np.concatenate(
        [unigrams >> shift, (pairs >> shift) + _PAIR_OFFSET, np.uint64([_BIAS_INDEX])]
    ).astype(np.int32)
    indices.sort()
    return indices[np.diff(indices, prepend=-1) > 0]


def feature_values(examples: Iterable[Example]) -> np.ndarray:
    """Compute each feature's value when present: its absolute smoothed log-odds ratio between the classes.

    Words common to both classes get values near zero, so they neither dilute a single toxic term in a long text nor
    accumulate into a false positive (based on Wang and Manning, "Baselines and bigrams", 2012).
    """
    clean_counts, toxic_counts = counts = np.zeros((2, _BIAS_INDEX + 1), np.int32)
    for indices, label in examples:
        counts[label][indices] += 1
    toxic_prior = (toxic_counts[_BIAS_INDEX] + 1) / (
        clean_counts[_BIAS_INDEX] + toxic_counts[_BIAS_INDEX] + 2
    )
    values = np.abs(
        np.log(
            (toxic_counts / toxic_prior + 4) / (clean_counts / (1 - toxic_prior) + 4)
        )
    )
    values[_PAIR_OFFSET:] *= _PAIR_VALUE
    values[_BIAS_INDEX] = 4
    return values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal hyperparameters, named as in the paper. Training runs full epochs until it reaches ``min_steps``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    min_steps: int = 12_000

    def fit(self, examples: Iterable[Example], values: np.ndarray) -> np.ndarray:
        """Run one update per example and return each feature's contribution to the log-odds.

        Examples are streamed rather than held in memory.
        """
        z = np.zeros_like(values)
        sqrt_n = np.zeros_like(values)
        for indices, label in examples:
            active_values = values[indices]
            old_z = z[indices]
            old_sqrt_n = sqrt_n[indices]
            weights = self._weights(old_z, old_sqrt_n)
            gradient = (sigmoid(weights @ active_values) - label) * active_values
            sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[indices] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
            )
        nonzero_mask = np.abs(z) > self.l1
        contributions = np.zeros(len(values))
        contributions[nonzero_mask] = (
            self._weights(z[nonzero_mask], sqrt_n[nonzero_mask]) * values[nonzero_mask]
        )
        return contributions

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as feature indices and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        learner: Ftrl = Ftrl(),
    ) -> "ToxicityModel":
        """Train on the full text of at most ``max_examples`` documents with a ``label`` of 1 (toxic) or 0.

        See :func:`labelled_sample` for how null and duplicate ids and labels are handled. Other columns are ignored.
        With no training examples, every text scores 0.5.
        """
        sample_df = labelled_sample(docs, labels, col("text"), max_examples)
        hashed_df, num_examples = stage_with_count(
            sample_df.select("doc_id", "label", _pack_features("value").alias("packed"))
        )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(batch["packed"], batch["label"])
            )
            examples = (
                (_unpack_features(packed.as_py()), label.as_py())
                for packed, label in rows
            )
            weights = learner.fit(
                examples, feature_values(islice(examples, num_examples))
            )
            nonzero_indices = np.flatnonzero(weights)
            yield pa.record_batch(
                {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
            )

        # Epoch 0 is only used to compute the feature values.
        epochs = sequence(lit(0), lit(ceil(learner.min_steps / max(num_examples, 1))))
        steps_df = hashed_df.coalesce(1).withColumn("pass", explode(epochs))
        sorted_df = steps_df.sortWithinPartitions(
            "pass", xxhash64("pass", "doc_id"), "doc_id"
        )
        weights_table = (
            sorted_df.select("packed", "label")
            .mapInArrow(train_partition, "feature bigint, weight double")
            .toArrow()
        )
        return cls(
            weights_table["feature"].to_numpy().astype(np.int32),
            weights_table["weight"].to_numpy().astype(np.float32),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating it. Null and empty texts use only the bias.

        No other column is read, so identical texts get the same score regardless of id. Empty input yields no rows.
        """
        # Capture the arrays in the closure instead of the model, whose class executors may be unable to import.
        features, weights = self.features, self.weights

        def make_scorer() -> Callable[[str], float]:
            alphabet = alphanumeric_alphabet()
            dense_weights = np.zeros(_BIAS_INDEX + 1, np.float32)
            dense_weights[features] = weights
            return lambda doc_text: float(
                sigmoid(
                    dense_weights.take(hashed_features(doc_text, alphabet)).sum(
                        dtype=float
                    )
                )
            )

        return map_texts(text, make_scorer, "double")


def _pack_features(text_col: str) -> Column:
    """Delta-encode, byte-shuffle and compress a text's sorted feature indices, to under two bytes per feature."""

    def make_packer() -> Callable[[str], bytes]:
        alphabet = alphanumeric_alphabet()

        def pack(doc_text: str) -> bytes:
            deltas = np.diff(hashed_features(doc_text, alphabet), prepend=0).astype(
                "<u4"
            )
            return zlib.compress(
                deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), level=1
            )

        return pack

    return map_texts(text_col, make_packer, "binary")


def _unpack_features(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(byte_planes.T.copy().view("<u4"), dtype=np.intp)
