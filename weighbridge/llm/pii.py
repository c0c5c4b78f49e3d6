"""Detect and redact personally identifiable information (PII) using only DataFrame functions, without a shuffle.

Candidate generators produce overlapping spans. Well-formed e-mail addresses, IPv4 addresses, card numbers and
international phone numbers are marked as certain. Gradient-boosted trees score all other candidates on format and
context; the scores are calibrated on a holdout set, and a threshold per kind selects the spans to redact.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    array_union,
    col,
    concat,
    count_if,
    decode,
    element_at,
    encode,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from weighbridge.functions.arrays import evaluate_once
from weighbridge.llm.columns import nested_literal, let, prefix_scan, text_or_empty
from weighbridge.llm.learning import Split, fit_boosted_trees, sigmoid, sigmoid_column
from weighbridge.llm.ordering import downsample
from weighbridge.llm.pii_candidates import KINDS, candidates, features

_UNREACHABLE_THRESHOLD = 2.0
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees over candidate features, a linear calibration of their sum to log-odds, and per-kind thresholds."""

    trees: list[Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        max_candidates: int = 30_000,
        min_precision: float = 0.98,
    ) -> "PiiModel":
        """Train on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``; null if there are none).

        At most ``max_candidates`` candidates are sampled by the hash of their source text. Two thirds of the texts
        train the trees. The rest are held out to calibrate them and to set each threshold as low as ``min_precision``
        allows, but not below 0.5. For a kind without examples, only certain spans are redacted. If the input has an
        ``annotated`` column (``start``, ``end``), only candidates that overlap that range are used.
        """
        texts = downsample(annotated, "text", max_candidates)
        candidate_rows = texts.withColumn(
            "it", explode(candidates(col("text")))
        ).filter(_is_annotated("it", annotated))
        labelled = candidate_rows.select(
            xxhash64("text").alias("draw"),
            "it.kind",
            features(col("it")).alias("features"),
            expr(
                "exists(spans, s -> s.kind = it.kind AND s.start = it.start AND s.end = it.end) AS label"
            ),
        )
        sample = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
        if not sample:
            return cls([], 1.0, 0.0, dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD))
        text_hashes, kinds, feature_matrix, labels = map(np.array, zip(*sample))
        labels, is_holdout = labels.astype(bool), text_hashes % 3 == 0
        trees = fit_boosted_trees(
            feature_matrix[~is_holdout],
            labels[~is_holdout],
            trees=40,
            depth=5,
            rate=0.3,
            share=0.8,
        )
        margins = np.array(
            [
                sum(_predict_tree(tree, row) for tree in trees)
                for row in feature_matrix[is_holdout].tolist()
            ],
            float,
        )
        slope, intercept = _calibrate(margins, labels[is_holdout])
        probs, labels, kinds = (
            sigmoid(slope * margins + intercept),
            labels[is_holdout],
            kinds[is_holdout],
        )
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def find(self, docs: DataFrame, output_col: str = "spans") -> DataFrame:
        """Add the PII spans detected in each full ``text``: ``start``, ``end``, ``kind``, ``certain`` and ``chance``.

        Offsets are in code points with exclusive ends, and spans are sorted by start, then longest first. Spans marked
        ``certain`` are always kept; others are dropped if an earlier span contains them. Null and empty texts have no
        spans. Rows are processed independently, including duplicates and rows with a null id, so an empty input gives
        an empty result. All columns are preserved, except that an existing ``output_col`` is overwritten.
        """
        thresholds = nested_literal(self.thresholds, "map<string, double>")
        margin_sql = f"aggregate(array(0D, {', '.join(map(_tree_to_sql, self.trees or [0.0]))}), 0D, (sum, leaf) -> sum + leaf)"

        def add_features(candidate: Column) -> Column:
            return candidate.withField(
                "features", when(~candidate["certain"], features(candidate))
            )

        def apply_threshold(span: Column) -> Column:
            calibrated = sigmoid_column(self.slope * span["margin"] + self.intercept)
            prob = when(span["certain"], 1.0).otherwise(calibrated)
            is_selected = span["certain"] | (calibrated >= thresholds[span["kind"]])
            return when(
                is_selected, span.dropFields("margin").withField("chance", prob)
            )

        scoring_sql = f"""transform(`{output_col}`, it -> named_struct(
            'start', it.start, 'end', it.end, 'kind', it.kind, 'certain', it.certain, 'margin', {margin_sql}))"""
        return (
            docs.withColumn(
                output_col, evaluate_once(candidates(text_or_empty("text")))
            )
            .withColumn(output_col, transform(output_col, add_features))
            .withColumn(output_col, expr(scoring_sql))
            .withColumn(
                output_col,
                evaluate_once(
                    _outermost_spans(
                        array_compact(transform(output_col, apply_threshold))
                    )
                ),
            )
        )

    def evaluate(self, annotated: DataFrame) -> DataFrame:
        """Return the number of ground-truth ``spans``, the ``precision`` and the ``recall`` per ``kind``.

        The input is annotated as for :meth:`fit`. A prediction is correct only if its kind, start and end all match.
        """
        detected_sql = f"filter(found, it -> {_is_annotated('it', annotated)})"
        truth_sql, predicted_sql = (
            f"transform({spans_sql}, it -> struct(it.kind, it.start, it.end))"
            for spans_sql in ("spans", detected_sql)
        )
        comparison = self.find(annotated, "found").selectExpr(
            f"nvl({truth_sql}, array()) AS truth", f"{predicted_sql} AS claims"
        )
        is_true, is_predicted = (
            array_contains(col_name, col("span")) for col_name in ("truth", "claims")
        )
        true_positives = count_if(is_true & is_predicted)
        return (
            comparison.withColumn("span", explode(array_union("truth", "claims")))
            .groupBy("span.kind")
            .agg(
                count_if(is_true).alias("spans"),
                try_divide(true_positives, count_if(is_predicted)).alias("precision"),
                try_divide(true_positives, count_if(is_true)).alias("recall"),
            )
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Apply :func:`redact_spans` to the spans :meth:`find` detects in ``text``, keeping all rows and columns."""
        spans_col = "_" * max(map(len, docs.columns)) + "spans"
        return (
            self.find(docs, spans_col)
            .withColumn("text", redact_spans(col("text"), col(spans_col)))
            .drop(spans_col)
        )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in a text with placeholders such as ``[EMAIL]``. Spans must be sorted by start.

    Overlapping spans share the placeholder of the first. Texts without spans, including nulls, are unchanged.
    """

    def build_redacted_text(state: Column) -> Column:
        # UTF-32 is fixed-width, so each substring can be extracted without scanning from the start of the text.
        def slice_text(start: Column, end: Column) -> Column:
            utf32_bytes = substring(state["wide"], start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_UTF32_BOM), utf32_bytes), "UTF-32")

        def build_segment(span: Column, idx: Column) -> Column:
            prev_end = state["reached"][idx]
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(state["reached"], -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    state = struct(
        encode(text, "UTF-32").alias("wide"), _running_max_end(spans).alias("reached")
    )
    return when(size(spans) > 0, let(state, build_redacted_text)).otherwise(text)


def _is_annotated(span: str, texts: DataFrame) -> str:
    overlap_sql = f"{span}.start < annotated.end AND {span}.end > annotated.start"
    return overlap_sql if "annotated" in texts.columns else "true"


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _outermost_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        sort_fields = {
            "start": span["start"],
            "longer": -span["end"],
            "doubted": ~span["certain"],
            "span": span,
        }
        return struct(*(value.alias(name) for name, value in sort_fields.items()))

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, idx: span["certain"] | (span["end"] > max_ends[idx]),
            )

        return let(_running_max_end(sorted_spans), filter_spans)

    return let(sort_array(transform(spans, add_sort_key))["span"], drop_nested_spans)


def _predict_tree(tree: Split | float, row: list[float]) -> float:
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"IF(it.features[{tree.feature}] <= {tree.threshold!r}D, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return its slope and intercept. Labels are smoothed to keep the slope finite."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``min_precision``, or an unreachable one if none does."""
    for threshold in (0.5, *np.unique(probs[probs > 0.5])):
        if (
            selected := labels[probs >= threshold]
        ).size and selected.mean() >= min_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD
