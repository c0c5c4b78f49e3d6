"""File operations not covered by the DataFrame API, for any file system that Spark can write to."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return [
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if entry.isDirectory()
    ]


class Journal:
    """An append-only log of small, numbered JSON files, each written atomically. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._folder = _get_filesystem_and_path(spark, path)

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        sequence_number = self._last_number()
        if not sequence_number:
            return None
        stream = self._files.open(self._record(sequence_number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, record: dict[str, Any]) -> None:
        """Write a record to a temporary file, then rename it to the next sequence number."""
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._record(self._last_number() + 1)):
            raise OSError(f"Another writer got ahead in {self._folder.toString()}")

    def _record(self, sequence_number: int):
        return self._folder.suffix(f"/{sequence_number:010d}.json")

    def _last_number(self) -> int:
        """Find the latest sequence number by galloping search.

        This relies on contiguous numbering and avoids listing the many records that a stream writes.
        """
        last, step = 0, 1
        while step:
            if self._files.exists(self._record(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        return last
