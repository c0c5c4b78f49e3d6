from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    write_corpus_tables,
    documents,
    plan,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from weighbridge.llm.decontamination import drop_contaminated
from weighbridge.llm.tables import read_table
from weighbridge.sources.workspace import stage


def test_each_stage_handles_injected_and_edge_case_rows(spark, sample, expected_ids):
    labels = read_table(spark, sample, "labels")
    quality_docs = read_table(spark, sample, "documents").join(
        labels.filter("quality = 1"), "doc_id"
    )
    benchmark = [
        text
        for (text,) in collect_sorted_tuples(
            read_table(spark, sample, "benchmark"), "text"
        )
    ]
    clean_docs = quality_docs.filter(
        "n_chars BETWEEN 2000 AND 4000 AND NOT text RLIKE '[0-9@]'"
    ).dropDuplicates(["lang", "source"])
    a, b, c, d, *rest = [
        text
        for (text,) in collect_sorted_tuples(clean_docs, "text")
        if not any(item in text for item in benchmark)
    ][::3]
    # The email address is synthetic.
    rows = [
        (None, d),
        (1, a),
        (1, a),
        (2, a + " more"),
        (3, f"{b} {max(benchmark, key=len)}"),
    ]
    rows += [
        (4, f"{c} jo@example.org"),
        (5, a.replace(" ", "### ")),
        (6, "\n".join(rest)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(None).cast("bigint")
    )

    doc_ids_by_stage, columns = [], docs.columns
    for _, step in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(step(spark, docs, sample))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 6],
        [None, 1, 3, 4, 6],
        *[[None, 1, 4, 6]] * 3,
    ]
    token_ids = expected_ids(f"{c} [EMAIL]")
    assert collect_sorted_tuples(
        docs.filter("doc_id = 4"), "token_ids", "n_tokens", "n_chars"
    ) == [(token_ids, len(token_ids), len(c) + 8)]


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stages_handle_null_texts_and_empty_tables(spark, data_root, name, step):
    data_dir = str(data_root / "sf0.001")
    retained_ids = collect_sorted_tuples(
        step(spark, documents(spark, [None, ""]), data_dir), "doc_id"
    )
    assert retained_ids == [(0,), (1,)] or (name == "quality" and not retained_ids)
    assert step(spark, documents(spark, []), data_dir).isEmpty()


def test_long_text_passes_all_stages_without_truncation(spark, sample, expected_ids):
    labels, benchmark = (
        read_table(spark, sample, name) for name in ("labels", "benchmark")
    )
    quality_docs = read_table(spark, sample, "documents").join(
        labels.filter("quality = 1"), "doc_id"
    )
    clean_docs = drop_contaminated(
        quality_docs.filter("lang = 'en' AND NOT text RLIKE '[0-9@]'"), benchmark
    )
    long_text = "\n".join(
        text for (text,) in collect_sorted_tuples(clean_docs.select("text").distinct())
    )
    # The email address is synthetic.
    docs = documents(spark, [f"{long_text} jo@example.org", f"{long_text} again"])
    for _, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, sample))
    assert len(long_text) > 300_000 and collect_sorted_tuples(
        docs, "doc_id", "token_ids"
    ) == [(0, expected_ids(f"{long_text} [EMAIL]"))]


def test_empty_corpus_returns_empty_result_with_token_ids_column(
    spark, sample, tmp_path
):
    tables = {
        name: read_table(spark, sample, name)
        for name in ("documents", "labels", "benchmark")
    }
    result = corpus_pipeline.run(
        spark,
        write_corpus_tables(
            tmp_path, **tables | {"documents": tables["documents"].limit(0)}
        ),
    )
    assert "token_ids" in result.columns and result.isEmpty()


def test_tokenize_encodes_and_decodes_in_single_pass(spark, sample, expected_ids):
    texts = [None, "", "It's 10 °C in 東京 🙂\n", prose(1, 5000)]
    result = corpus_pipeline.tokenize(spark, documents(spark, texts), sample)
    assert plan(result).count("ArrowEvalPython") == 1
    assert collect_sorted_tuples(result, "doc_id", "token_ids", "decoded_sha256") == [
        (doc_id, expected_ids(text), sha256((text or "").encode()).hexdigest())
        for doc_id, text in enumerate(texts)
    ]


def test_full_pipeline_deduplicates_texts_and_redacts_emails(
    spark, data_root, tokenizer
):
    result = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    texts = [
        text
        for (text,) in collect_sorted_tuples(
            result.select(tokenizer.decode("token_ids").cast("string"))
        )
    ]
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert 120 < len(texts) == len(set(texts)) < 180
    assert any("[EMAIL]" in text for text in texts) and not any(
        "example.com" in text for text in texts
    )
