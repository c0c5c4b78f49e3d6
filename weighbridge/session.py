"""Spark session helpers and default configuration.

Results do not depend on any setting: every job also runs in an externally configured session, in any time
zone and with ANSI mode on or off.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a Python call site for every expression dominates the cost of building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A publication run generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Whole-stage codegen over a full report produces a method too large to JIT-compile, which runs three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Use RocksDB because streaming state retains every id seen and would outgrow the heap.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("weighbridge").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def in_background(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Submit independent Spark actions concurrently, so executors do not idle during their small final stages.

    Exiting the context waits for all actions to finish.
    """
    with ThreadPoolExecutor() as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions with :func:`in_background` and return their results. If one fails, the others still finish."""
    with in_background(spark, *actions) as futures:
        return [future.result() for future in futures]
