"""Merge the change feed into the export and identify what needs to be recomputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from weighbridge import fields
from weighbridge.functions.numbers import row_total
from weighbridge.operators.reports import FACILITY_YEAR
from weighbridge.operators.skew import first_per_group, lookup


def is_valid_change() -> Column:
    """Check that a typed feed record has both an id and a last-modified timestamp."""
    return col("id").isNotNull() & col("lastmodifieddate").isNotNull()


def latest_changes(typed_records: DataFrame) -> DataFrame:
    """Return the latest valid change per id in the export schema. Timestamp ties go to the change sent last."""
    latest_first = [desc("lastmodifieddate"), desc("page_id"), desc("record_no")]
    latest = first_per_group(
        typed_records.filter(is_valid_change()), ["id"], latest_first
    )
    return latest.drop("page_id", "record_no", "fetched_at", "record", "fields")


def with_empty_change_columns(export: DataFrame) -> DataFrame:
    """Add the change-tracking columns ``sent`` and ``action`` as nulls, since export rows are not from the feed."""
    null_value = lit(None)
    return export.withColumns(
        {
            "sent": null_value.cast("struct<page_id: bigint, record_no: int>"),
            "action": null_value.cast("string"),
        }
    )


def classify_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``action`` and the matching stored record's partition (``old_part``) to the :func:`latest_changes`.

    A change is ``stale`` if the stored record supersedes it. Otherwise it is ``updated`` if its id was in the export,
    and ``inserted`` if not. Changes already applied are dropped. Only five columns of the stored records are read.
    """
    existing = stored.select("id", "lastmodifieddate", "sent", "action", "part").join(
        changes, "id", "left_semi"
    )
    action = (
        when(_is_stale_change("lastmodifieddate"), "stale")
        .when(expr("old.part IS NULL OR old.action = 'inserted'"), "inserted")
        .otherwise("updated")
    )
    joined = changes.alias("new").join(
        existing.alias("old"), col("new.id") == col("old.id"), "left"
    )
    unapplied = joined.filter("NOT old.sent <=> new.sent")
    return unapplied.select(
        "new.*", action.alias("action"), col("old.part").alias("old_part")
    )


def filter_superseding_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop conformed changes that are stale relative to the stored record with the same id."""
    stale_conditions = [col("new.id") == col("old.id"), _is_stale_change("modified")]
    return changes.alias("new").join(stored.alias("old"), stale_conditions, "left_anti")


def _is_stale_change(ts_column: str) -> Column:
    """Check whether ``old`` is newer than ``new``, or is tied and either from the export or not ``sent`` earlier."""
    return expr(
        f"old.{ts_column} > new.{ts_column} OR old.{ts_column} = new.{ts_column} AND nvl(old.sent >= new.sent, true)"
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df``, using all columns of ``keys_df`` as the join key."""
    return lookup(df, keys_df, keys_df.columns, "left_semi")


def facility_tonnage(dated: DataFrame) -> DataFrame:
    """Return the effective report id and total diverted tons per facility and year. Zero totals are preserved."""
    tons = row_total(fields.DIVERSION_COLUMNS).alias("tons")
    return dated.select(*FACILITY_YEAR, col("id").alias("report_id"), tons)


def diff_tonnage(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two :func:`facility_tonnage` snapshots."""
    before, after = (
        df.withColumnsRenamed(
            {"report_id": f"{prefix}_report_id", "tons": f"{prefix}_tons"}
        )
        for prefix, df in (("old", old), ("new", new))
    )
    old_id = col("old_report_id")
    new_id = col("new_report_id")
    change_type = (
        when(old_id.isNull(), "insert")
        .when(new_id.isNull(), "delete")
        .when(
            (old_id != new_id)
            | (F.abs(col("new_tons") - col("old_tons")) > fields.TONS_TOLERANCE),
            "update",
        )
    )
    return (
        before.join(after, list(FACILITY_YEAR), "full")
        .select(
            *FACILITY_YEAR,
            change_type.alias("change"),
            old_id,
            new_id,
            "old_tons",
            "new_tons",
        )
        .filter(col("change").isNotNull())
    )
