"""Readers for the tables in a corpus directory, and the train/holdout split of its labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents whose labels no model may train on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of ``labels`` as ``(doc_id, label)``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )
