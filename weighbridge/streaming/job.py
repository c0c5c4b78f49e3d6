"""Shared source, checkpoint and sink logic for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weighbridge.session import STREAMING_CONF, with_defaults
from weighbridge.sources.store import Store
from weighbridge.sources.workspace import stage


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files recursively from a directory. Backlogs are processed in size-limited micro-batches."""
    options = {"maxBytesPerTrigger": max_batch_bytes, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of ``key``, including null, regardless of how often or how late duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to the task that holds its key's state. To limit skew,
    rows are first deduplicated map-side, so a repeatedly redelivered row is shuffled only once per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """Base class for a streaming job that maintains tables in its own directory.

    Spark replays the last micro-batch after a failure. Every write is tagged with its batch id, so a table that has
    already committed the batch skips it, giving exactly-once semantics. No job sets a watermark, because corrections
    can arrive years late and must still be applied.
    """

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the transformations that Spark runs incrementally, including any stateful ones."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Update the tables with the new or changed rows from one micro-batch of :meth:`prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        With a trigger ``interval`` such as ``5 minutes``, run indefinitely. Otherwise, process available data and stop.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.store.folder}/_checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with with_defaults(stream_df.sparkSession, STREAMING_CONF):
            return writer.start()

    def _staged(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a micro-batch and read it in the job's session, since AQE is disabled in a stateful stream's."""
        return stage(batch_df, self.store.spark)
