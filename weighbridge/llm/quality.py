"""An interpretable quality classifier built from a small set of rules over text statistics.

Candidate rules are decision paths from boosted trees, and a lasso selects a sparse subset (Friedman and Popescu,
"Predictive learning via rule ensembles", 2008). Statistics and rules compile to one column expression, so a corpus is
scored inside the JVM and without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from weighbridge.llm.columns import let, text_or_empty
from weighbridge.llm.learning import (
    Split,
    fit_boosted_trees,
    labelled_sample,
    sigmoid,
    sigmoid_column,
)

# Each statistic is a ratio of two counts, given as (numerator, denominator).
STATISTICS = {
    "words": ("words", "one"),
    "characters_per_word": ("characters", "words"),
    "words_per_line": ("words", "lines"),
    "distinct_word_share": ("distinct_words", "words"),
    "distinct_line_share": ("distinct_lines", "lines"),
    "capital_share": ("capitals", "characters"),
    "digit_share": ("digits", "characters"),
    "symbols_per_word": ("symbols", "words"),
    "stops_per_word": ("stops", "words"),
    "commas_per_word": ("commas", "words"),
    "exclamations_per_word": ("exclamations", "words"),
}
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "symbols": r"""[^\p{L}\p{M}\p{N}\s.,;:!?'"()-]""",
    "stops": r"[.]",
    "commas": r"[,;:]",
    "exclamations": r"[!?]",
}
# Count distinct words per chunk of this size; otherwise every long text would look repetitive.
_CHUNK_WORDS = 256
_LASSO_ITERATIONS = 60


def text_statistics(text: Column | str) -> Column:
    """Compute :data:`STATISTICS` over the full text as an array. All values are 0 for null or empty text."""
    text, empty_string = text_or_empty(text), lit("")
    tokenized = struct(
        array_remove(split(text, r"\s+"), empty_string).alias("words"),
        array_remove(split(text, "\n"), empty_string).alias("lines"),
        # Stripping lowercase letters and spaces leaves a short string, so the other characters are cheap to count.
        regexp_replace(text, r"[a-z \p{Ll}]+", empty_string).alias("rest"),
    )

    def compute_counts(parts: Column) -> Column:
        remaining_chars = parts["rest"]
        return struct(
            lit(1).alias("one"),
            length(text).alias("characters"),
            *(size(parts[name]).alias(name) for name in ("words", "lines")),
            _count_distinct_per_chunk(parts["words"]).alias("distinct_words"),
            size(array_distinct(parts["lines"])).alias("distinct_lines"),
            *(
                (
                    length(remaining_chars)
                    - length(
                        regexp_replace(remaining_chars, f"{pattern}+", empty_string)
                    )
                ).alias(name)
                for name, pattern in _CHARACTER_CLASSES.items()
            ),
        )

    def compute_ratios(counts: Column) -> Column:
        return array(
            *(
                counts[numerator] / greatest(counts[denominator], lit(1))
                for numerator, denominator in STATISTICS.values()
            )
        )

    return let(let(tokenized, compute_counts), compute_ratios)


def _count_distinct_per_chunk(words: Column) -> Column:
    chunk_starts = sequence(lit(1), size(words) + 1, lit(_CHUNK_WORDS))
    return aggregate(
        chunk_starts,
        lit(0),
        lambda acc, start: acc
        + size(array_distinct(F.slice(words, start, _CHUNK_WORDS))),
    )


class Condition(NamedTuple):
    """A threshold predicate on the statistic at a given index: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: int
    above: bool
    threshold: float

    def holds(self, statistics: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on an array column, or on a matrix with one row per statistic."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{list(STATISTICS)[self.statistic]} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Column | np.ndarray) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _extract_rules(tree: Split | float, parent_path: Rule = ()) -> Iterator[Rule]:
    """Yield the decision path to each non-root node of a tree."""
    if isinstance(tree, Split):
        for above, child in ((False, tree.low), (True, tree.high)):
            path = (*parent_path, Condition(tree.feature, above, tree.threshold))
            yield path
            yield from _extract_rules(child, path)


def fit_lasso_logistic(
    rule_masks: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression by coordinate descent on mean log-loss plus an L1 penalty.

    Returns the intercept followed by one weight per boolean mask.
    """
    covered_rows = [np.arange(len(labels)), *map(np.flatnonzero, rule_masks)]
    weights = np.zeros(len(covered_rows))
    margin = np.zeros(len(labels))
    for _ in range(_LASSO_ITERATIONS):
        previous_weights = weights.copy()
        for index, rows in enumerate(covered_rows):
            probabilities = sigmoid(margin[rows])
            hessian = (probabilities * (1 - probabilities)).sum() + 1e-6
            newton_weight = (
                weights[index] - (probabilities - labels[rows]).sum() / hessian
            )
            shrinkage = penalty * len(labels) / hessian if index else 0
            step = np.clip(
                newton_weight
                - np.clip(newton_weight, -shrinkage, shrinkage)
                - weights[index],
                -1,
                1,
            )
            weights[index] += step
            margin[rows] += step
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble. The log-odds that a text is good are the intercept plus the weights of its matching rules."""

    intercept: float
    rules: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        num_trees: int = 40,
        penalty: float = 3e-4,
    ) -> "QualityModel":
        """Train on the statistics of at most ``max_examples`` documents with a ``label`` of 1 (good) or 0.

        See :func:`labelled_sample` for how null and duplicate ids and labels are handled. Other columns are ignored.
        Rules that match the same examples are deduplicated, keeping the shortest. With no training examples, every
        text scores 0.5.
        """
        examples = sorted(
            labelled_sample(
                docs, labels, text_statistics("text"), max_examples
            ).collect()
        )
        statistics = np.array([example.value for example in examples]).reshape(
            -1, len(STATISTICS)
        )
        targets = np.array([example.label for example in examples], float)
        trees = fit_boosted_trees(
            statistics, targets, num_trees, depth=3, rate=0.15, share=0.6
        )
        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            (path for tree in trees for path in _extract_rules(tree)), key=len
        ):
            rules_by_mask.setdefault(
                np.packbits(_evaluate_rule(rule, statistics.T)).tobytes(), rule
            )
        rules = list(rules_by_mask.values())
        intercept, *weights = fit_lasso_logistic(
            [_evaluate_rule(rule, statistics.T) for rule in rules], targets, penalty
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality, without truncating it. Null text is treated as empty.

        No other column is read, so identical texts get the same score regardless of id. Empty input yields no rows.
        """

        def compute_margin(statistics: Column) -> Column:
            terms = (
                when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
                for rule, weight in self.rules.items()
            )
            return aggregate(
                array(lit(0.0), *terms),
                lit(self.intercept),
                lambda acc, term: acc + term,
            )

        return sigmoid_column(let(text_statistics(text), compute_margin))

    def __str__(self) -> str:
        ranked_rules = sorted(self.rules.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])
