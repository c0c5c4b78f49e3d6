"""Turn raw documents into training token ids: filter, deduplicate, decontaminate, redact, encode and decode.

Each stage consumes the output of the previous one, and all but the last preserve the input schema, including extra
columns. Every stage processes the full text without truncation and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from weighbridge.llm.bpe import ByteBpe
from weighbridge.llm.decontamination import drop_contaminated
from weighbridge.llm.jobs import GOOD_FROM
from weighbridge.llm.near_duplicates import drop_near_duplicates
from weighbridge.llm.pii import PiiModel
from weighbridge.llm.pii_examples import generate_synthetic_examples
from weighbridge.llm.quality import QualityModel
from weighbridge.llm.tables import read_table, training_labels
from weighbridge.sources.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labels in ``sf_dir`` and keep documents that score at least 0.5.

    The score depends only on the text, with null treated as empty, so duplicate rows are kept or dropped together.
    """
    model = QualityModel.fit(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    return docs.filter(model.score("text") >= GOOD_FROM)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group (five-word shingle similarity of at least 80%).

    Rows with no words or a null id are never grouped and are kept. Among rows that share an id, the one with the
    longest text is kept, with ties broken by the sort order of the columns.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item, regardless of their id.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. The model is trained on examples built from ``docs``.

    All rows are kept, including duplicates, and identical texts are redacted identically. Null texts stay null.
    """
    redacted = PiiModel.fit(generate_synthetic_examples(docs)).redact(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded_sha256``, overwriting columns with those names.

    The digest is computed from the decoded bytes so that the round trip can be verified. A null text has no tokens. All
    rows are kept, and duplicates get the same token ids.
    """
    round_trip = ByteBpe.from_file().encode_and_decode("text")
    result_struct = col("text")
    output_columns = {
        "token_ids": result_struct["ids"],
        "n_tokens": size(result_struct["ids"]).cast("bigint"),
        "decoded_sha256": sha2(result_struct["decoded"], 256),
    }
    return docs.withColumn("text", round_trip).withColumns(output_columns).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
