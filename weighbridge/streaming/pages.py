"""Streaming jobs over change feed pages. Each page is processed once, even with duplicate or late delivery."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weighbridge.functions.times import utc_date
from weighbridge.operators import anomalies, ingest
from weighbridge.session import run_concurrently
from weighbridge.sources import feed
from weighbridge.sources.store import Store
from weighbridge.streaming.job import StreamJob, deduplicate_stream


class _PageJob(StreamJob):
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed.parse_pages(deduplicate_stream(stream_df, "page_id"))


class PageIngest(_PageJob):
    """Appends submitted reports to ``feed_reports``, invalid pages to ``bad_pages`` and daily counts to ``ledger``."""

    _COUNTS = ("pages", "bad_pages", "records", "submitted_records")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        pages_df = self._staged(batch_df)
        submitted_df = self._staged(
            ingest.submitted_records(feed.explode_page_records(pages_df))
        )
        counts_df = pages_df.selectExpr(
            "fetched_at",
            "1 AS pages",
            "int(fault IS NOT NULL) AS bad_pages",
            "array_size(records) AS records",
        ).unionByName(
            submitted_df.selectExpr("fetched_at", "1 AS submitted_records"),
            allowMissingColumns=True,
        )
        daily_counts_df = self._per_day(
            counts_df.fillna(0).withColumn("fetch_date", utc_date(col("fetched_at")))
        )
        run_concurrently(
            self.store.spark,
            partial(self.store.table("feed_reports").append, submitted_df, tag),
            partial(
                self.store.table("bad_pages").append, feed.bad_pages(pages_df), tag
            ),
            partial(self.store.table("ledger").append, daily_counts_df, tag),
        )

    def result(self) -> DataFrame:
        return self._per_day(self.store.table("ledger").read())

    def _per_day(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("fetch_date").agg(
            *(F.sum(col_name).alias(col_name) for col_name in self._COUNTS)
        )


class JumpAlerts(_PageJob):
    """Appends to ``alerts`` when an incoming report shows a large year-over-year change in a facility's tonnage.

    Baselines are computed from ``dated`` on first initialization and persisted, so a restart cannot change which
    reports trigger an alert.
    """

    def __init__(self, store: Store, dated: DataFrame):
        super().__init__(store)
        self._baselines = store.table("baselines")
        if not self._baselines.exists():
            self._baselines.replace(anomalies.baselines(dated))

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        submitted_df = ingest.submitted_records(
            feed.explode_page_records(self._staged(batch_df))
        )
        self.store.table("alerts").append(
            anomalies.jump_alerts(submitted_df, self._baselines.read()), tag
        )

    def result(self) -> DataFrame:
        return self.store.table("alerts").read()
