"""Streaming jobs that track the latest version of each report from export rows that may arrive out of order."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set

from weighbridge.functions.measures import MEASURES
from weighbridge.functions.numbers import total
from weighbridge.operators import counties, reports
from weighbridge.sources.store import DEFAULT_BUCKETS, Store
from weighbridge.streaming.job import StreamJob

_ORIGIN_KEY = ("year_text", "data_year", "name")


class LatestReports(StreamJob):
    """Upserts reports into ``current_reports``. A late-arriving older version never overwrites a newer one.

    The table is partitioned by year and facility bucket, and each batch reads and rewrites only the affected
    partitions. Choose ``buckets`` so that each partition is a few hundred megabytes; it is fixed on the first run.
    Applying a batch is idempotent.
    """

    def __init__(self, store: Store, buckets: int = DEFAULT_BUCKETS):
        super().__init__(store)
        self._current = store.table("current_reports")
        self._buckets = store.buckets(buckets)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return reports.submitted_reports(
            stream_df, keep=reports.unused_columns(stream_df)
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self._merge(batch_df)

    def result(self) -> DataFrame:
        return self._current.read().drop("part")

    def _merge(self, batch_df: DataFrame) -> list[int]:
        """Upsert a batch, keeping the latest version of each report, and return the affected partition IDs."""
        incoming_df = batch_df.withColumn(
            "part", reports.storage_partition(self._buckets)
        )
        if not self._current.exists():
            self._current.replace_parts(reports.current_reports(incoming_df))
            return list(self._current.folders())
        # Collect partition IDs while staging the batch, then deduplicate incoming and stored versions together.
        observation = Observation()
        incoming_df = self._staged(
            incoming_df.observe(observation, collect_set("part").alias("parts"))
        )
        partition_ids = observation.get["parts"]
        combined_df = self._current.read(partition_ids).unionByName(
            incoming_df, allowMissingColumns=True
        )
        self._current.replace_parts(reports.current_reports(combined_df))
        return partition_ids


class CountySummaries(LatestReports):
    """Upserts current reports and maintains ``county_summaries`` by aggregating their per-partition ``totals``.

    Totals are fully recomputed for each affected partition. Old values are never subtracted, so correcting even a very
    large value leaves no floating-point residue, and a county with no remaining tonnage totals exactly zero.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return counties.allocation_inputs(reports.submitted_reports(stream_df))

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        affected_df = self._current.read(self._merge(batch_df))
        totals_table = self.store.table("totals")
        totals_table.replace_parts(
            _sum_tons_by_origin(counties.origin_tons(affected_df, "part"), "part"), tag
        )
        df = counties.complete_summaries(
            _sum_tons_by_origin(totals_table.read()), counties.origin_names(affected_df)
        )
        self.store.table("county_summaries").replace(df, tag)

    def result(self) -> DataFrame:
        return self.store.table("county_summaries").read()


def _sum_tons_by_origin(tons_df: DataFrame, *extra_keys: str) -> DataFrame:
    return tons_df.groupBy(*_ORIGIN_KEY, *extra_keys).agg(
        *(total(measure).alias(measure) for measure in MEASURES)
    )
