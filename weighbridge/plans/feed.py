"""Change feed jobs that update stored tables incrementally, without a full extract.

Each job initializes its table from the export if it is missing from ``output``, and is safe to rerun. Later runs parse
only unprocessed pages and rewrite only the affected partitions. Reports are stored in ``buckets`` partitions per year,
fixed on the first run. The stored tables are tied to that export and its feed, so use a new ``output`` after a new
full extract.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from weighbridge import fields
from weighbridge.operators import counties, ingest, merge, new_fields, reports
from weighbridge.operators.reports import FACILITY_YEAR, REPORT_KEY
from weighbridge.plans.inputs import Inputs
from weighbridge.plans.replica import NewPages, ReportReplica
from weighbridge.session import run_concurrently
from weighbridge.sources import feed
from weighbridge.sources.store import DEFAULT_BUCKETS, Store, Table
from weighbridge.sources.workspace import stage


def _filter_new_pages(table: Table, rows: DataFrame) -> DataFrame:
    """Return rows whose ``page_id`` is not yet in the table. Each page is always written atomically."""
    return (
        rows.join(table.read().select("page_id").distinct(), "page_id", "left_anti")
        if table.exists()
        else rows
    )


def ingest_report_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append submitted reports from new feed pages as typed rows, and quarantine malformed pages."""
    store = Store(spark, output)
    target = store.table("feed_reports")
    quarantine = store.table("bad_pages")
    pages = stage(
        feed.parse_pages(
            _filter_new_pages(
                target, _filter_new_pages(quarantine, Inputs(spark, data_dir).raw_pages)
            )
        )
    )
    run_concurrently(
        spark,
        partial(
            target.append, ingest.submitted_records(feed.explode_page_records(pages))
        ),
        partial(quarantine.append, feed.bad_pages(pages)),
    )
    return target.read().select(
        *ingest.RECORD_KEY,
        "id",
        *REPORT_KEY,
        "facility_name",
        "modified",
        col(fields.PERCENT_MSW).alias("percent_msw"),
        col(fields.TONS_RECYCLED).alias("tons_recycled"),
        "share_total",
    )


def report_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed field and whether it exists in the export, to detect schema drift in the report form."""
    inputs = Inputs(spark, data_dir)
    return ingest.field_census(
        feed.explode_page_records(inputs.pages), inputs.export.columns
    )


def label_feed_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label and total tons for every tonnage field in the feed, including new materials."""
    return ingest.material_totals(
        feed.explode_page_records(Inputs(spark, data_dir).pages)
    )


def _get_or_create_table(table: Table, rows: DataFrame) -> DataFrame:
    if not table.exists():
        table.replace(rows)
    return table.read()


def _with_new_fields(
    accepted: DataFrame, existing: DataFrame | None, pages: NewPages, export: DataFrame
) -> DataFrame:
    """Return the accepted changes and affected ``existing`` rows, with new fields backfilled from ``pages``."""
    new_values = stage(
        new_fields.extract_unknown_fields(
            pages.records.filter(merge.is_valid_change()), export.columns
        )
    )
    backfilled = new_fields.backfill_new_fields(accepted, new_values, how="left")
    if existing is None:
        return backfilled
    unmatched = new_values.join(accepted.select("id"), "id", "left_anti")
    return backfilled.unionByName(
        stage(new_fields.backfill_new_fields(existing, unmatched)),
        allowMissingColumns=True,
    )


def _merge_new_pages(
    inputs: Inputs, store: Store, buckets: int, unadopted: NewPages | None = None
) -> Table:
    """Upsert new changes into ``report_records``, and quarantine bad pages, bad records and stale changes.

    New fields from ``unadopted`` pages are backfilled in the same write. A page's fields are never backfilled before
    the page is merged, so ``unadopted`` includes every unmerged page.
    """
    target = store.table("report_records")
    buckets = store.buckets(buckets)
    target_existed = target.exists()
    exported = reports.with_storage_partition(
        merge.with_empty_change_columns(reports.deduplicate_by_id(inputs.export)),
        buckets,
    )
    load_pages = partial(NewPages, inputs, store.table("merged_pages"), among=unadopted)
    existing, pages = run_concurrently(
        inputs.spark, partial(_get_or_create_table, target, exported), load_pages
    )
    changes = stage(
        reports.with_storage_partition(merge.latest_changes(pages.records), buckets)
    )
    classified = stage(merge.classify_changes(changes, existing))
    quarantined = {
        store.table("bad_pages"): feed.bad_pages(pages.parsed),
        store.table("bad_records"): pages.records.filter(
            ~merge.is_valid_change()
        ).select(*ingest.RECORD_KEY, "record"),
        store.table("stale_changes"): classified.filter("action = 'stale'").select(
            "sent.*", "id"
        ),
    }
    run_concurrently(
        inputs.spark,
        *(
            partial(table.append, _filter_new_pages(table, rows))
            for table, rows in quarantined.items()
        ),
    )
    accepted = classified.filter("action != 'stale'")
    moved_keys = accepted.filter("old_part != part").selectExpr(
        "id", "old_part AS part"
    )
    rows = accepted.drop("old_part")
    try:
        if unadopted is not None:
            rows = _with_new_fields(
                rows, existing if target_existed else None, unadopted, inputs.export
            )
    finally:
        # A backfill failure must not block the merge. The affected pages remain pending for backfill.
        target.upsert(rows, ["id"], delete=moved_keys)
        pages.commit()
    return target


def upsert_report_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the feed into the stored copy of the export, and return each record's merge action since the export."""
    store = Store(spark, output)
    merged = reports.conform(
        _merge_new_pages(Inputs(spark, data_dir), store, buckets).read(),
        keep=["action"],
    )
    stale_ids = (
        store.table("stale_changes")
        .read()
        .selectExpr("id", "'stale' AS lost")
        .distinct()
    )
    return merged.join(stale_ids, "id", "left").selectExpr(
        "id",
        "coalesce(action, lost, 'untouched') AS action",
        "status",
        *REPORT_KEY,
        "modified",
        f"{fields.TONS_RECYCLED} AS tons_recycled",
    )


def adopt_new_report_fields(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Evolve the stored report schema with new county and material columns, and return the previously dropped tonnage.

    Also merges the feed like :func:`upsert_report_changes`, and may share that job's ``output``. Each row is
    backfilled from the change that produced it, so retain feed pages until this job has processed them too. County
    summaries that include the new counties are written to ``widened_county_summaries``.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    pages = NewPages(inputs, store.table("adopted_pages"))
    target = _merge_new_pages(inputs, store, buckets, unadopted=pages)
    pages.commit()

    evolved = target.read()
    new_columns = new_fields.classify_columns(
        column for column in evolved.columns if column not in inputs.export.columns
    )
    material_columns = [
        column for column, kind in new_columns.items() if kind != new_fields.COUNTY
    ]
    current = reports.current_reports(
        reports.submitted_reports(evolved, keep=material_columns)
    )
    store.table("widened_county_summaries").replace(counties.summaries(current))
    return new_fields.compute_backfilled_tonnage(current, list(new_columns))


def refresh_county_summaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Recompute the stored county summaries for the years affected by new feed pages.

    Returns the export's metrics (``before``) alongside the stored metrics (``after``), with a ``rewritten`` flag for
    rows recomputed in this run.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    value_columns = [
        fields.PERCENT_MSW,
        *fields.MEASURED_COLUMNS,
        *fields.share_columns(inputs.submitted.columns),
    ]
    replica = ReportReplica(
        inputs, Store(spark, f"{store.folder}/_county_replica"), value_columns, buckets
    )
    baseline = _get_or_create_table(
        store.table("exported_county_summaries"),
        counties.summaries(replica.current_before()),
    )
    table = store.table("county_summaries")
    partition_columns = {"part": reports.year_partition()}
    _get_or_create_table(table, baseline.withColumns(partition_columns))

    affected_years = stage(
        replica.touched().select("year_text", "data_year").dropna().distinct()
    )
    recomputed = stage(
        counties.summaries(replica.current_among(affected_years)).withColumns(
            partition_columns
        )
    )
    table.upsert(
        recomputed, ["year_text"], delete=affected_years.withColumns(partition_columns)
    )
    replica.commit()

    metrics = {
        "diverted": "msw_diverted_total",
        "landfilled": "msw_landfilled",
        "rate": "msw_recycling_rate",
    }
    comparison_columns = (
        col(f"{side}.{counties.COUNTY_PREFIX}{metric}").alias(f"{name}_{side}")
        for name, metric in metrics.items()
        for side in ("before", "after")
    )
    return (
        baseline.alias("before")
        .join(table.read().alias("after"), ["year_text", "name"], "full")
        .join(affected_years.withColumn("rewritten", lit(True)), "year_text", "left")
        .select(
            "year_text",
            "name",
            col("rewritten").isNotNull().alias("rewritten"),
            *comparison_columns,
        )
    )


def sync_facility_tonnage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update the stored tonnage for facility-years affected by new pages, and return the changes.

    The change log is written before the table. If a run stops between the two writes, the next run logs those changes
    again, so consumers get at-least-once delivery and may see duplicates.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    replica = ReportReplica(
        inputs,
        Store(spark, f"{store.folder}/_tonnage_replica"),
        fields.DIVERSION_COLUMNS,
        buckets,
    )
    table = store.table("facility_tonnage")
    existing = _get_or_create_table(
        table,
        replica.placed(merge.facility_tonnage(reports.dated(replica.current_before()))),
    )
    affected_keys = stage(
        reports.dated(replica.touched()).select(*FACILITY_YEAR).distinct()
    )
    recomputed = merge.facility_tonnage(
        reports.dated(replica.current_among(affected_keys))
    )
    changes = stage(
        merge.diff_tonnage(merge.semi_join(existing, affected_keys), recomputed)
    )

    store.table("facility_tonnage_changes").append(
        changes.withColumn("synced_at", current_timestamp())
    )
    upserts = changes.filter("change != 'delete'").selectExpr(
        *FACILITY_YEAR, "new_report_id AS report_id", "new_tons AS tons"
    )
    table.upsert(
        replica.placed(upserts),
        FACILITY_YEAR,
        delete=replica.placed(changes.filter("change = 'delete'")),
    )
    replica.commit()
    return changes
