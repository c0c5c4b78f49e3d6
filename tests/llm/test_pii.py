"""All addresses, card numbers and other PII in these tests are synthetic."""

import re
from hashlib import sha256
from math import exp
from random import Random

import pytest
from pyspark.sql.functions import col, struct, transform

from tests.llm.corpus import (
    write_corpus_tables,
    documents,
    plan,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm import jobs
from weighbridge.llm.learning import Split
from weighbridge.llm.pii import PiiModel
from weighbridge.llm.pii_candidates import KINDS, candidates, features
from weighbridge.llm.pii_examples import (
    inject_synthetic_pii,
    generate_synthetic_examples,
)
from weighbridge.llm.tables import read_table
from weighbridge.sources.workspace import stage


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark, sample) -> PiiModel:
    return PiiModel.fit(
        generate_synthetic_examples(read_table(spark, sample, "documents"))
    )


def test_high_confidence_spans_match_regex_reference(spark, sample, tmp_path):
    rng = Random(1)
    fragments = [
        *"0159..@@+-- _(é😀a\n",
        "0255",
        "256",
        "1.2.",
        "b.c",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 (555) 010",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "999.1.2.3.4.5.6.7",
        "0" * 30 + "1.2.3.4",
        "1.2.3." + "9" * 30,
    ]
    texts += [
        text
        for (text,) in collect_sorted_tuples(
            read_table(spark, sample, "documents"), "text"
        )
    ]
    actual = collect_sorted_tuples(
        jobs.personal_data(
            spark, write_corpus_tables(tmp_path, documents=documents(spark, texts))
        )
    )
    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        ]
        assert counts == list(map(len, expected)), text
        assert digest == sha256(",".join(sum(expected, [])).encode()).hexdigest()
        assert set(sum(expected, [])) <= set(spans.split(","))


def test_ambiguous_spans_are_classified_by_format_and_context(spark, model):
    redactions = {
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "Please call 5550104477 after noon": "Please call [PHONE] after noon",
        "My number is 07911 123456": "My number is [PHONE]",
        "Meine Nummer ist 030/5550104, danke": "Meine Nummer ist [PHONE], danke",
        "Our office: (555) 010-4477.": "Our office: [PHONE].",
        "My SSN is 987-65-4321, sadly": "My SSN is [SSN], sadly",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
        "Amex 3782 822463 10005 expired": "Amex [CARD] expired",
        "It came from 2001:db8:85a3::7334 again": "It came from [IP] again",
        "😀 \ufeffa@b.co\ufeff and 10.0.0.1é": "😀 \ufeff[EMAIL]\ufeff and [IP]é",
        "both +1 555.10.4.77@example.org at once": "both [PHONE] at once",
    }
    non_pii_texts = [
        "Your order 5550104477 has shipped",
        "I will tell you 1 000 000 times",
        "The television drew 4821937461 viewers",
        "Population: 8 336 817 (2019)",
        "Journal of Tests 12(3) 123-145",
        "It opened on 2021-03-14 at 12:30:45",
        "ISBN 978-3-16-148410-0, pages 12-34",
        "Some 1 250 000 people lived there in 1990-2005",
        "Update to version 10.0.19045.3803 now",
        prose(1),
    ]
    actual = collect_sorted_tuples(
        model.redact(documents(spark, [*redactions, *non_pii_texts]))
    )
    assert [text for _, text in actual] == [*redactions.values(), *non_pii_texts]


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    metrics = collect_sorted_tuples(
        jobs.personal_data_accuracy(spark, str(data_root / "sf0.1"))
    )
    assert {kind for kind, *_ in metrics} == set(KINDS)
    assert all(
        span_count > 100 and min(scores) >= 0.95 for _, span_count, *scores in metrics
    ), metrics


def test_compiled_trees_match_python_evaluation(spark, sample, model):
    def predict(tree: Split | float, values: list[float]) -> float:
        if not isinstance(tree, Split):
            return tree
        return predict(
            tree.low if values[tree.feature] <= tree.threshold else tree.high, values
        )

    def select_spans(proposals: list) -> list[tuple]:
        spans, max_end = [], 0
        for span, values in sorted(
            proposals,
            key=lambda p: (p[0].start, -p[0].end, not p[0].certain, p[0].kind),
        ):
            prob = 1 / (
                1
                + exp(
                    -model.slope * sum(predict(tree, values) for tree in model.trees)
                    - model.intercept
                )
            )
            if span.certain or (
                prob >= model.thresholds[span.kind] and span.end > max_end
            ):
                spans.append(
                    (
                        span.start,
                        span.end,
                        span.kind,
                        span.certain,
                        pytest.approx(span.certain * 1 or prob),
                    )
                )
                max_end = max(max_end, span.end)
        return spans

    docs = stage(
        inject_synthetic_pii(
            read_table(spark, sample, "documents").withColumn("doc_id", -col("doc_id"))
        )
    )
    proposals_col = transform(
        candidates(col("text")), lambda span: struct(span, features(span))
    )
    results = model.find(docs).select("spans", proposals_col).collect()
    assert sum(not span.certain for spans, _ in results for span in spans) > 300
    assert [list(map(tuple, spans)) for spans, _ in results] == [
        select_spans(proposals) for _, proposals in results
    ]


def test_redaction_handles_edge_case_rows_and_preserves_columns(spark, model):
    long_texts = [
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "7" * 300_000,
        "a@" + "b." * 150_000 + "c",
        "é x@y.z " * 30_000,
    ]
    rows = [
        (None, "x@y.z"),
        (1, None),
        (2, ""),
        *[(3, "1.2.3.4")] * 2,
        *enumerate(long_texts, 4),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = model.redact(docs)
    assert redacted.columns == docs.columns and "Python" not in plan(redacted)
    assert [text for _, text in collect_sorted_tuples(redacted, "doc_id", "text")] == [
        *("[EMAIL]", None, "", "[IP]", "[IP]"),
        *(*long_texts[:3], "[EMAIL]", "é [EMAIL] " * 30_000),
    ]
    assert model.find(docs).filter("doc_id IS NULL").first().spans == [
        (0, 5, "email", True, 1.0)
    ]
    assert model.redact(documents(spark, [])).isEmpty()


def test_redacts_only_high_confidence_spans_without_training_examples(spark):
    model = PiiModel.fit(inject_synthetic_pii(documents(spark, [])))
    assert (
        model.redact(documents(spark, ["call 555-010-4477 or x@y.z"])).first().text
        == "call 555-010-4477 or [EMAIL]"
    )
