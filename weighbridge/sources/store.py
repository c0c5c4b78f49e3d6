"""Parquet output tables with atomic commits.

Overwriting a directory in place leaves a partial table if the job fails, and is not possible while the job is reading
it. Instead, tables are partitioned and copy-on-write: Spark writes each changed partition to a new directory, and a
small commit record listing all partition directories publishes them atomically. Nothing is deleted: directories that
:meth:`Table.folders` no longer lists are left to the storage retention policy.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from weighbridge.operators.skew import broadcast_if_small
from weighbridge.sources.files import Journal, size, list_subfolders
from weighbridge.sources.workspace import generate_staging_path, write_with_count

log = logging.getLogger(__name__)

# Default number of buckets per year for stored reports.
DEFAULT_BUCKETS = 4
# Appends roll over to a new partition once the last one reaches this size.
FULL_PART_BYTES = 64 << 20


class Table:
    """A single-writer table, partitioned by the integer column ``part`` if present.

    A write may carry a ``tag``, an idempotency key identifying its run or batch. A write with the same tag as the last
    commit is treated as a retry after a restart and skipped. Columns added by later writes, such as a new county, are
    null in existing rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Journal(spark, f"{path}/_commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.last() is not None

    def rows_written_by(self, tag: str | None) -> int | None:
        """Return the number of rows written by the last commit if it has this tag, otherwise ``None``."""
        state = self._commits.last() if tag else None
        return state["rows"] if state and state["tag"] == tag else None

    def folders(self) -> dict[int, str]:
        """Return each partition's current directory. Any Parquet reader can load the table from these paths."""
        return self._folders(self._state())

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes do not affect the returned DataFrame."""
        partition_dirs = self._folders(state := self._state())
        paths = [
            partition_dirs[p]
            for p in (partition_dirs if parts is None else parts)
            if p in partition_dirs
        ]
        return self.spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *paths
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        row_count = self.rows_written_by(tag)
        return self._commit(self._write(rows, tag)) if row_count is None else row_count

    def prepare_replacement(
        self, build_fn: Callable[[], DataFrame], tag: str
    ) -> Callable[[], int]:
        """Stage a full overwrite without exposing it to readers, and return a function that commits it.

        Data staged under the same tag before a restart is reused.
        """
        prepare_log = Journal(self.spark, f"{self.path}/_prepared")
        if (pending_commit := prepare_log.last()) is None or pending_commit[
            "tag"
        ] != tag:
            prepare_log.add(pending_commit := self._write(build_fn(), tag))
        return partial(self._commit, pending_commit)

    def replace_parts(
        self, rows: DataFrame, tag: str | None = None, emptied: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others listed in ``emptied``."""
        if self.rows_written_by(tag) is None:
            self._commit(self._beside_other_parts(self._write(rows, tag), emptied))

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Delete existing rows whose key is in ``rows`` or ``delete``, then insert ``rows``. Matching is null-safe.

        Only partitions referenced by either DataFrame are read and rewritten. To move a key, delete it from its old
        partition.
        """
        keys_df = rows.select("part", *keys)
        keys_df = (
            keys_df if delete is None else keys_df.union(delete.select("part", *keys))
        )
        partition_counts = dict(keys_df.groupBy("part").count().collect())
        if self.exists():
            join_condition = [
                col(f"stored.{key}").eqNullSafe(col(f"gone.{key}")) for key in keys
            ]
            keys_df = broadcast_if_small(keys_df, sum(partition_counts.values())).alias(
                "gone"
            )
            unchanged_df = (
                self.read(partition_counts)
                .alias("stored")
                .join(keys_df, join_condition, "left_anti")
            )
            rows = unchanged_df.unionByName(rows, allowMissingColumns=True)
        self.replace_parts(rows, tag, emptied=partition_counts)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows without a ``part`` column to the last partition, or to a new one if the last is full."""
        if self.rows_written_by(tag) is None:
            partition = 0
            if self.exists():
                last_partition, partition_dir = max(self.folders().items())
                partition = last_partition + (
                    size(self.spark, partition_dir) >= FULL_PART_BYTES
                )
                rows = self.read([partition]).unionByName(
                    rows, allowMissingColumns=True
                )
            self._commit(self._beside_other_parts(self._write(rows, tag, partition)))

    def _state(self) -> dict:
        if (state := self._commits.last()) is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return state

    def _folders(self, state: dict) -> dict[int, str]:
        return {
            int(p): f"{self.path}/{name}/_part={p}"
            for p, name in state["parts"].items()
        }

    def _write(
        self, rows: DataFrame, tag: str | None, default_partition: int = 0
    ) -> dict:
        """Write rows to a new directory and return a commit record covering only those rows."""
        name = uuid.uuid4().hex
        if "part" in rows.columns:
            # Rebalancing writes one file per small partition while still splitting large ones across tasks.
            rebalanced_df = rows.hint("rebalance", "part").withColumn(
                "_part", col("part")
            )
            row_count = write_with_count(
                rebalanced_df, f"{self.path}/{name}", partitionBy="_part"
            )
        else:
            row_count = write_with_count(
                rows, f"{self.path}/{name}/_part={default_partition}"
            )
        partitions = {
            d.removeprefix("_part="): name
            for d in list_subfolders(self.spark, f"{self.path}/{name}")
        }
        return {
            "schema": rows.schema.jsonValue(),
            "parts": partitions,
            "tag": tag,
            "rows": row_count,
        }

    def _beside_other_parts(
        self, pending_commit: dict, emptied: Iterable[int] = ()
    ) -> dict:
        if (state := self._commits.last()) is None:
            return pending_commit
        old, new = (
            StructType.fromJson(record["schema"]) for record in (state, pending_commit)
        )
        schema = StructType(
            [*old, *(field for field in new if field.name not in old.names)]
        )
        dropped = set(emptied)
        retained_partitions = {
            p: name for p, name in state["parts"].items() if int(p) not in dropped
        }
        return {
            **pending_commit,
            "schema": schema.jsonValue(),
            "parts": retained_partitions | pending_commit["parts"],
        }

    def _commit(self, state: dict) -> int:
        self._commits.add(state)
        log.info("Wrote %d rows to %s", state["rows"], self.path)
        return state["rows"]


class Store:
    """A folder of output tables. Without a folder, a new one under ``spark.checkpoint.dir`` is used."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else generate_staging_path(spark, "output")
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}")

    def buckets(self, num_buckets: int) -> int:
        """Return the number of report buckets per year. The first call sets it permanently for this store."""
        layout = Journal(self.spark, f"{self.folder}/_layout")
        if layout.last() is None:
            layout.add({"buckets": num_buckets})
        return layout.last()["buckets"]

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back to avoid recomputing the rows downstream."""
        table = self.table(name)
        table.replace(rows)
        return table.read()
