"""Streaming jobs that track filing volume and edit sessions. Reports are deduplicated by id."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    max_by,
    struct,
    unix_micros,
    year,
)

from weighbridge import fields
from weighbridge.functions.numbers import total
from weighbridge.functions.times import week_start
from weighbridge.operators import reports
from weighbridge.streaming.job import StreamJob, deduplicate_stream

SESSION_GAP = timedelta(minutes=30)
_GAP_MICROS = SESSION_GAP // timedelta(microseconds=1)
_PERIOD_MICROS = timedelta(weeks=4) // timedelta(microseconds=1)


def _deduplicate_filings(stream_df: DataFrame, *columns: str) -> DataFrame:
    timestamped_df = reports.submitted_reports(stream_df).filter(
        col("modified").isNotNull()
    )
    return deduplicate_stream(timestamped_df.select("id", "modified", *columns), "id")


class WeeklyFilings(StreamJob):
    """Maintains ``weekly_filings``: report totals by week and classification. Late reports count by event time."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            _deduplicate_filings(stream_df, "classification", fields.TONS_RECYCLED)
            .groupBy(week_start(col("modified")).alias("week_start"), "classification")
            .agg(
                count("*").alias("reports"),
                total(fields.TONS_RECYCLED).alias("tons_recycled"),
                F.max("modified").alias("last_modified"),
            )
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        updates_df = self._staged(batch_df.withColumn("part", year("week_start")))
        self.store.table("weekly_filings").upsert(
            updates_df, ["week_start", "classification"], tag=tag
        )

    def result(self) -> DataFrame:
        return self.store.table("weekly_filings").read().drop("part")


class EditSessions(StreamJob):
    """Maintains ``edit_sessions``: each facility's reports, split into sessions at gaps above :data:`SESSION_GAP`.

    A session window would need a watermark, which drops late rows, and would shuffle all reports for a hot key to one
    task. Instead, each batch is pre-aggregated by facility and half-hour bucket, which never spans two sessions. These
    partial sessions are then merged with the stored sessions, so a late report can bridge two of them.

    The table is partitioned into four-week periods, and a batch reads and rewrites only the partitions it has reports
    for. A session that crosses a period boundary is stored as partial sessions, which :meth:`result` merges.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_filings(stream_df, "facility_id").filter(
            col("facility_id").isNotNull()
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        table = self.store.table("edit_sessions")
        start = unix_micros("session_start")
        events_df = batch_df.selectExpr(
            "facility_id",
            "modified AS session_start",
            "modified AS session_end",
            "1 AS reports",
            "id AS last_id",
        ).withColumn("part", _get_period_index(start))
        partial_df = self._staged(
            _aggregate_sessions(
                events_df, floor(start / _GAP_MICROS), "facility_id", "part"
            )
        )
        if table.exists():
            partial_df = partial_df.unionByName(
                table.read(
                    row.part for row in partial_df.select("part").distinct().collect()
                )
            )
        table.replace_parts(
            _merge_adjacent_sessions(partial_df, "facility_id", "part"), tag
        )

    def result(self) -> DataFrame:
        """Return the sessions with two or more reports."""
        df = self.store.table("edit_sessions").read().drop("part")
        lower = unix_micros("session_start") - _GAP_MICROS
        upper = unix_micros("session_end") + _GAP_MICROS
        in_period = _get_period_index(lower) == _get_period_index(upper)
        sessions_df = df.filter(in_period).unionByName(
            _merge_adjacent_sessions(df.filter(~in_period), "facility_id")
        )
        return sessions_df.filter(col("reports") > 1)


def _get_period_index(micros: Column) -> Column:
    return floor(micros / _PERIOD_MICROS)


def _aggregate_sessions(
    partial_df: DataFrame, session_key: Column, *keys: str
) -> DataFrame:
    return (
        partial_df.withColumn("whole", session_key)
        .groupBy("whole", *keys)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reports").alias("reports"),
            max_by("last_id", struct("session_end", "last_id")).alias("last_id"),
        )
        .drop("whole")
    )


def _merge_adjacent_sessions(partial_df: DataFrame, *keys: str) -> DataFrame:
    """Merge partial sessions that overlap or are at most :data:`SESSION_GAP` apart.

    A facility has at most two partial sessions per half-hour bucket.
    """
    window = Window.partitionBy(*keys).orderBy("session_start", "last_id")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = unix_micros("session_start") - unix_micros(max_previous_end) > _GAP_MICROS
    return _aggregate_sessions(
        partial_df.withColumn("is_new", is_new), count_if("is_new").over(window), *keys
    )
