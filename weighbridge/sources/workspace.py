"""Staging and checkpointing on shared storage, so intermediate results survive executor loss.

Nothing here is ever deleted, because the DataFrames that jobs return read from it lazily. Configure a retention
policy on the directory.
"""

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="weighbridge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by multiple consumers that need all of its columns."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def write_with_count(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> int:
    """Write to a path that must not already exist, and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.save(
        path, file_format, **options
    )
    return observation.get["rows"]


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back in its own session, or in ``reader`` if given.

    Unlike a checkpoint, this allows column pruning and gives the planner the actual size, which informs the join
    strategy and keeps size estimates from compounding in a loop.
    """
    path = generate_staging_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


class Counted(NamedTuple):
    """A materialised DataFrame and its row count, used to decide whether to broadcast it in a join."""

    rows: DataFrame
    count: int

    def renamed(self, *columns: str) -> "Counted":
        """Return a copy with the columns renamed."""
        return Counted(self.rows.toDF(*columns), self.count)


def stage_with_count(rows: DataFrame) -> Counted:
    """Materialise a DataFrame like :func:`stage` and return it with its row count."""
    path = generate_staging_path(rows.sparkSession, "stage")
    row_count = write_with_count(rows, path)
    return Counted(rows.sparkSession.read.schema(rows.schema).parquet(path), row_count)
