"""Tests for the toxicity and quality models. All texts, including the insults, are synthetic."""

import re
from collections import Counter, defaultdict
from math import copysign, exp, log, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    documents,
    plan,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import jobs, toxicity
from weighbridge.llm.learning import Split, fit_boosted_trees, labelled_sample
from weighbridge.llm.quality import (
    STATISTICS,
    Condition,
    QualityModel,
    fit_lasso_logistic,
    text_statistics,
)
from weighbridge.llm.tables import read_table, training_labels
from weighbridge.llm.toxicity import (
    Ftrl,
    ToxicityModel,
    feature_values,
    hashed_features,
)
from weighbridge.llm.words import alphanumeric_alphabet


def insulting(seed: int, words: int = 80) -> str:
    return f"{prose(seed, words)} Zarkwit {prose(-seed, 5)} glorbface"


def shouting(seed: int, words: int = 80) -> str:
    return prose(seed, words).upper().replace(" ", "!! ")


def make_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, label int")


def fit_model(spark, model_class, make_positive, make_negative):
    docs = with_conflicting_columns(
        documents(
            spark,
            [make_positive(n) if n % 4 == 0 else make_negative(n) for n in range(240)],
        )
    )
    return model_class.fit(
        docs, make_labels(spark, ((n, int(n % 4 == 0)) for n in range(240)))
    )


@pytest.mark.parametrize(
    "model, one, zero",
    [(ToxicityModel, insulting, prose), (QualityModel, prose, shouting)],
)
def test_scores_unseen_and_edge_case_rows(spark, model, one, zero):
    fitted = fit_model(spark, model, one, zero)
    rows = [
        (None, one(901)),
        (1, one(902, 100_000)),
        (2, zero(903)),
        (2, zero(903)),
        (3, zero(904, 100_000)),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (4, None), (5, "")]))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            docs.select("doc_id", fitted.score("text"))
        )
    ]
    assert min(scores[:2]) >= 0.7 and max(scores[2:5]) < 0.5
    assert scores[2] == scores[3] and 0 <= scores[5] == scores[6] <= 1
    assert documents(spark, []).select(fitted.score("text")).isEmpty()


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
def test_fit_handles_empty_and_single_class_training_data(spark, model):
    docs = documents(spark, [None, "", *map(prose, range(20))])
    empty_model = model.fit(documents(spark, []), make_labels(spark, []))
    assert set(collect_sorted_tuples(docs.select(empty_model.score("text")))) == {
        (0.5,)
    }
    negative_model = model.fit(docs, make_labels(spark, ((n, 0) for n in range(22))))
    assert docs.agg(F.max(negative_model.score("text"))).first()[0] < 0.5


@pytest.mark.parametrize(
    "job, column, accuracy",
    [(jobs.toxicity_scores, "toxic", 0.98), (jobs.quality_scores, "quality", 0.99)],
)
def test_held_out_accuracy(spark, data_root, job, column, accuracy):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out_df = (
        job(spark, str(data_root / "sf0.1")).where("held_out").join(labels, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("predicted") == col(column)).cast("int"))).first()[0]
        >= accuracy
    )


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, job):
    source = data_root / "sf0.001"
    labels = pq.read_table(source / "labels.parquet").to_pandas()
    held_out_mask = labels["doc_id"].map(
        lambda doc_id: crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.loc[held_out_mask, ["quality", "toxic"]] = (
        1 - labels.loc[held_out_mask, ["quality", "toxic"]]
    )
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(source / "documents.parquet"), tmp_path / "documents.parquet"
    )
    scores = collect_sorted_tuples(job(spark, str(source)))
    assert collect_sorted_tuples(job(spark, str(tmp_path))) == scores
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, *_ in scores
    )


def test_high_quality_text_longer_than_training_examples_scores_high(spark, sample):
    docs = read_table(spark, sample, "documents")
    model = QualityModel.fit(docs, training_labels(spark, sample, "quality"))
    high_quality_df = docs.join(read_table(spark, sample, "labels"), "doc_id").where(
        "quality = 1 AND lang = 'en'"
    )
    long_text = "\n".join(
        text
        for (text,) in collect_sorted_tuples(high_quality_df.select("text").distinct())
    )
    assert (
        len(long_text) > 400_000
        and documents(spark, [long_text]).select(model.score("text")).first()[0] > 0.9
    )


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "e"), (6, "f")],
        )
    )
    labels = make_labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (4, 0), (None, 1), (6, 1), (99, 1)]
    )
    assert collect_sorted_tuples(labelled_sample(docs, labels, col("text"), 10)) == [
        (1, 1, "a"),
        (4, 0, None),
        (6, 1, "f"),
    ]
    assert labelled_sample(docs, labels, col("text"), 2).count() == 2


def test_skip_grams_capture_word_order_with_sparse_weights():
    def make_features(seed: int, toxic: bool) -> np.ndarray:
        first, last = ("you", "snarf") if toxic else ("snarf", "you")
        return hashed_features(
            f"{prose(seed, 9)} {first} {prose(-seed, 2)} {last}", alphabet
        )

    alphabet = alphanumeric_alphabet()
    labels = np.arange(300) % 2
    examples = [
        (make_features(seed, toxic), toxic) for seed, toxic in enumerate(labels)
    ]
    weights = Ftrl().fit(examples * 40, feature_values(examples))
    assert (
        weights[make_features(999, True)].sum()
        > 1
        > -1
        > weights[make_features(999, False)].sum()
    )
    assert np.count_nonzero(weights) < 50


def naive_ftrl_weights(
    examples: dict[int, tuple[list[int], int]], order: list[int], ftrl: Ftrl
) -> dict[int, float]:
    """Compute reference weights with the per-coordinate update from the FTRL-Proximal paper."""
    counts = Counter(
        (feature, label)
        for features, label in examples.values()
        for feature in features
    )
    prior = (sum(label for _, label in examples.values()) + 1) / (len(examples) + 2)
    z, n = defaultdict(float), defaultdict(float)

    def get_value(i: int) -> float:
        odds_ratio = (
            (counts[i, 1] + 4 * prior)
            / (counts[i, 0] + 4 * (1 - prior))
            * (1 - prior)
            / prior
        )
        return (
            4
            if i == toxicity._BIAS_INDEX
            else abs(log(odds_ratio)) * (0.25 if i >= toxicity._PAIR_OFFSET else 1)
        )

    def get_weight(i: int) -> float:
        soft_thresholded = z[i] - copysign(ftrl.l1, z[i]) if abs(z[i]) > ftrl.l1 else 0
        return -soft_thresholded / ((ftrl.beta + sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for features, label in map(examples.get, order):
        probability = 1 / (
            1 + exp(-sum(get_weight(i) * get_value(i) for i in features))
        )
        for i in features:
            gradient = (probability - label) * get_value(i)
            z[i] += gradient - (
                sqrt(n[i] + gradient**2) - sqrt(n[i])
            ) / ftrl.alpha * get_weight(i)
            n[i] += gradient**2
    return {i: get_weight(i) * get_value(i) for i in z if get_weight(i)}


@pytest.mark.parametrize("partitions", [1, 7])
def test_weights_match_naive_ftrl_regardless_of_partitioning(spark, partitions):
    texts = [insulting(n, 20) if n % 4 == 0 else prose(n, 20) for n in range(80)]
    alphabet = alphanumeric_alphabet()
    examples = {
        n: (hashed_features(text, alphabet).tolist(), int(n % 4 == 0))
        for n, text in enumerate(texts)
    }
    steps = spark.range(80).selectExpr("explode(sequence(1, 3)) AS pass", "id")
    order = [
        n
        for *_, n in collect_sorted_tuples(
            steps.selectExpr("pass", "xxhash64(pass, id)", "id")
        )
    ]
    labels = make_labels(spark, ((n, label) for n, (_, label) in examples.items()))
    ftrl = Ftrl(l1=0.5, min_steps=200)
    model = ToxicityModel.fit(
        documents(spark, texts).repartition(partitions), labels, learner=ftrl
    )
    expected = naive_ftrl_weights(examples, order, ftrl)
    assert len(expected) > 20 and dict(
        zip(model.features, model.weights)
    ) == pytest.approx(expected, rel=1e-5)


def naive_text_statistics(text: str) -> list[float]:
    def count_matches(pattern: str) -> int:
        return len(regex.findall(pattern, text))

    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line]
    n_words, n_lines, n_characters = (
        max(len(items), 1) for items in (words, lines, text)
    )
    return [
        len(words),
        len(text) / n_words,
        len(words) / n_lines,
        sum(len(set(words[start : start + 256])) for start in range(0, len(words), 256))
        / n_words,
        len(set(lines)) / n_lines,
        *(count_matches(pattern) / n_characters for pattern in (r"\p{Lu}", r"\p{N}")),
        *(
            count_matches(pattern) / n_words
            for pattern in (
                r"""[^\p{L}\p{M}\p{N} \t-\r.,;:!?'"()-]""",
                "[.]",
                "[,;:]",
                "[!?]",
            )
        ),
    ]


def test_quality_scores_match_naive_implementation(spark, sample):
    def compute_expected_score(text: str) -> float:
        values = naive_text_statistics(text)
        matched_weights = (
            weight
            for rule, weight in model.rules.items()
            if all((values[i] > threshold) == above for i, above, threshold in rule)
        )
        return 1 / (1 + exp(-model.intercept - sum(matched_weights)))

    docs = read_table(spark, sample, "documents")
    model = QualityModel.fit(docs, training_labels(spark, sample, "quality"))
    expected = {
        doc_id: compute_expected_score(text)
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
    }
    actual = collect_sorted_tuples(
        jobs.quality_scores(spark, sample), "doc_id", "score"
    )
    assert model.rules and dict(actual) == pytest.approx(expected)


def test_text_statistics_match_known_values(spark):
    actual = collect_sorted_tuples(
        documents(spark, ["Ab ab, 12!\n\nÉ # ab.\nÉ # ab.", None]).select(
            "doc_id", text_statistics("text")
        )
    )
    assert actual[0][1] == pytest.approx(
        [9, 3, 3, 6 / 9, 2 / 3, 3 / 27, 2 / 27, 2 / 9, 2 / 9, 1 / 9, 1 / 9]
    )
    assert actual[1][1] == [0] * len(STATISTICS)


def test_rules_are_readable_and_compile_to_native_expressions(spark):
    model = QualityModel(
        -1.0, {(Condition(0, True, 2.5), Condition(5, False, 0.5)): 3.0}
    )
    assert str(model) == "-1.00 always\n+3.00 if words > 2.5 and capital_share <= 0.5"
    scored = documents(spark, ["a b c", "a b", "AA BB CC"]).select(
        "doc_id", F.round(model.score("text"), 3)
    )
    assert collect_sorted_tuples(scored) == [(0, 0.881), (1, 0.269), (2, 0.269)]
    assert "Python" not in plan(scored)


def test_trees_split_at_midpoints_and_lasso_drops_uninformative_rules():
    features = np.column_stack([np.arange(200) % 2, np.arange(200) // 100 * 10]).astype(
        float
    )
    labels = (features[:, 1] > 0).astype(float)
    [tree] = fit_boosted_trees(features, labels, trees=1, depth=3, rate=1, share=1)
    assert tree == Split(1, 5.0, pytest.approx(-50 / 26), pytest.approx(50 / 26))
    intercept, noise_weight, signal_weight = fit_lasso_logistic(
        list(features.T > 0), labels, 0.01
    )
    assert noise_weight == 0 and intercept < -3 < 3 < intercept + signal_weight
