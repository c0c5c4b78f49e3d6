"""Shared classifier utilities: bounded sampling of labelled documents, and lightweight models fitted to the sample."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, tanh, xxhash64

from weighbridge.llm.ordering import bounded_sample
from weighbridge.operators.skew import broadcast_if_small, first_per_group
from weighbridge.sources.workspace import stage

_LEAF_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


def labelled_sample(
    docs: DataFrame, labels: DataFrame, value: Column, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, label, value)`` for at most ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated
    by id, keeping the maximum label and the value with the smallest hash.
    """
    valid_labels = labels.filter(col("label").cast("double").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sample = broadcast_if_small(
        bounded_sample(stage(deduped_labels), "doc_id", max_examples), max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("doc_id", "label", value.alias("value"))
    )
    return first_per_group(examples, ["doc_id"], [xxhash64("value")])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margin / 2)) / 2


def sigmoid_column(margin: Column) -> Column:
    """Compute :func:`sigmoid` as a column expression."""
    return (1 + tanh(margin / 2)) / 2


class Split(NamedTuple):
    """An internal tree node. Rows whose feature is at most the threshold go to ``low``. Leaves are floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    share: float,
) -> list[Split | float]:
    """Fit gradient-boosted trees whose leaf values sum to the log-odds of label 1.

    ``share`` is the fraction of rows and features randomly sampled for each tree. Empty input returns no trees.
    """
    rng = np.random.default_rng(0)
    margin = np.zeros(len(labels))
    ensemble = []

    def build_tree(rows: np.ndarray, remaining_depth: int) -> Split | float:
        in_bag = rows[sample_mask[rows]]
        if remaining_depth and (
            best := _best_split(
                features[np.ix_(in_bag, columns)], grad[in_bag], hess[in_bag]
            )
        ):
            feature = int(columns[best[0]])
            threshold = best[1]
            is_left = features[rows, feature] <= threshold
            return Split(
                feature,
                threshold,
                build_tree(rows[is_left], remaining_depth - 1),
                build_tree(rows[~is_left], remaining_depth - 1),
            )
        leaf_value = float(
            -rate * grad[in_bag].sum() / (hess[in_bag].sum() + _LEAF_L2_PENALTY)
        )
        margin[rows] += leaf_value
        return leaf_value

    for _ in range(trees if len(labels) else 0):
        probability = sigmoid(margin)
        grad, hess = probability - labels, probability * (1 - probability)
        sample_mask = rng.random(len(labels)) < share
        columns = rng.permutation(features.shape[1])[
            : int(np.ceil(share * features.shape[1]))
        ]
        ensemble.append(build_tree(np.arange(len(labels)), depth))
    return ensemble


def _best_split(
    features: np.ndarray, grad: np.ndarray, hess: np.ndarray
) -> tuple[int, float] | None:
    """Return the column and threshold with the highest second-order gain, or None if no gain exceeds ``_MIN_GAIN``."""
    if len(features) < 2:
        return None
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    left_grad = np.cumsum(grad[order], axis=0)[:-1]
    left_hess = np.cumsum(hess[order], axis=0)[:-1]
    gain = (
        left_grad**2 / (left_hess + _LEAF_L2_PENALTY)
        + (grad.sum() - left_grad) ** 2 / (hess.sum() - left_hess + _LEAF_L2_PENALTY)
        - grad.sum() ** 2 / (hess.sum() + _LEAF_L2_PENALTY)
    ) * (values[1:] > values[:-1])
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (column, float(values[row : row + 2, column].mean()))
        if gain[row, column] > _MIN_GAIN
        else None
    )
