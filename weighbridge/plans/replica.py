"""Incremental change feed processing, for jobs that recompute only the data affected by a change."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from weighbridge.operators import merge, reports
from weighbridge.operators.ingest import RECORD_KEY
from weighbridge.operators.reports import REPORT_KEY
from weighbridge.operators.skew import first_per_group
from weighbridge.plans.inputs import Inputs
from weighbridge.session import run_concurrently
from weighbridge.sources import feed
from weighbridge.sources.records import with_export_columns
from weighbridge.sources.store import DEFAULT_BUCKETS, Store, Table
from weighbridge.sources.workspace import stage

_METADATA_COLUMNS = ("id", *REPORT_KEY, "data_year", "modified", "part")


class NewPages:
    """Feed pages that are not yet in a job's ``seen_pages`` checkpoint table.

    ``parsed`` holds the parsed pages and ``records`` their records, cast to the export schema, with the page and
    position of each record in ``sent``. A job writes its results and then calls :meth:`commit`; if it stops before
    that, its next run reprocesses the same pages. Pass another job's new pages as ``among`` to avoid parsing them
    again; they must include every page that is new to this job.
    """

    def __init__(
        self, inputs: Inputs, seen_pages: Table, among: "NewPages | None" = None
    ):
        self._seen = seen_pages
        if among is None:
            self.parsed = stage(
                feed.parse_pages(
                    first_per_group(self._unseen(inputs.feed), ["page_id"], ["page_id"])
                )
            )
        else:
            self.parsed = (
                stage(self._unseen(among.parsed))
                if seen_pages.exists()
                else among.parsed
            )
        typed_df = with_export_columns(
            feed.explode_page_records(self.parsed), inputs.export.schema
        )
        self.records = typed_df.withColumn("sent", struct(*RECORD_KEY))

    def commit(self) -> None:
        """Mark these pages as processed so that later runs skip them."""
        self._seen.append(self.parsed.select("page_id"))

    def _unseen(self, pages_df: DataFrame) -> DataFrame:
        return (
            pages_df.join(self._seen.read(), "page_id", "left_anti")
            if self._seen.exists()
            else pages_df
        )


class ReportReplica:
    """One run's view of the reports: the replica persisted by earlier runs plus the changes from new feed pages.

    The first run bootstraps the replica from the export, keeping the requested ``value_columns``. Later runs read
    neither the export nor already processed pages, so those pages may be pruned from the feed. A job writes its own
    results and then calls :meth:`commit`; if it stops before that, the next run reprocesses the same changes.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        value_columns: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._buckets = store.buckets(buckets)
        self._table = store.table("records")
        self._columns = [
            *_METADATA_COLUMNS,
            "sent",
            "status",
            "record_type",
            *value_columns,
        ]
        _, self._pages = run_concurrently(
            inputs.spark,
            partial(self._copy_export, inputs),
            partial(NewPages, inputs, store.table("seen_pages")),
        )
        self._stored, changes_df = self._table.read(), stage(
            self._narrowed(merge.latest_changes(self._pages.records))
        )
        matched_df = stage(
            self._stored.select(*_METADATA_COLUMNS, "sent")
            .join(changes_df, "id", "left_semi")
            .distinct()
        )
        self._winners = stage(merge.filter_superseding_changes(changes_df, matched_df))
        self._replaced = matched_df.join(self._winners, "id", "left_semi")

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the ``part`` partition column, derived from each row's facility and year."""
        return df.withColumn("part", reports.storage_partition(self._buckets))

    def current_before(self) -> DataFrame:
        """Return the current reports before this run's changes. Until the first commit, these match the export."""
        return reports.current_reports(self._stored.filter(reports.is_submitted()))

    def touched(self) -> DataFrame:
        """Return the metadata columns of every record version, of any status, that this run adds or supersedes."""
        return self._replaced.select(*_METADATA_COLUMNS).union(
            self._winners.select(*_METADATA_COLUMNS)
        )

    def current_among(self, keys_df: DataFrame) -> DataFrame:
        """Return the current reports matching ``keys_df``, with all changes applied.

        The keys must include ``data_year``, which is used to prune the partitions of other years.
        """
        years = {
            year
            for (year,) in keys_df.select(reports.year_partition()).distinct().collect()
        }
        stored_df = self._table.read(
            partition
            for partition in self._table.folders()
            if partition // self._buckets in years
        )
        merged_df = stored_df.join(
            self._winners.select("id"), "id", "left_anti"
        ).unionByName(self._winners)
        return reports.current_reports(
            merge.semi_join(merged_df.filter(reports.is_submitted()), keys_df)
        )

    def commit(self) -> None:
        """Upsert this run's changes, rewriting the affected partitions, then mark its pages as processed."""
        self._table.upsert(self._winners, ["id"], delete=self._replaced)
        self._pages.commit()

    def _copy_export(self, inputs: Inputs) -> None:
        if not self._table.exists():
            self._table.replace(
                self._narrowed(merge.with_empty_change_columns(inputs.export))
            )

    def _narrowed(self, records_df: DataFrame) -> DataFrame:
        return self.placed(reports.conform(records_df, keep=["sent"])).select(
            *self._columns
        )
