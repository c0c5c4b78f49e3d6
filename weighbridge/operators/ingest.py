"""Convert change feed records to reports and profile the form fields they contain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    lit,
    lower,
    map_filter,
    map_values,
    transform_values,
    when,
)

from weighbridge.functions.labels import (
    is_share_field,
    material_label,
    field_name_to_label,
)
from weighbridge.functions.numbers import decimal_number, total
from weighbridge.operators import reports
from weighbridge.sources.export import build_export_schema
from weighbridge.sources.records import parse_record_fields, with_export_columns

RECORD_KEY = ("page_id", "record_no")


def submitted_records(records: DataFrame) -> DataFrame:
    """Filter feed records to submitted annual reports and conform them to the report schema.

    The set of counties can change, so their percentages are stored in a ``shares`` map keyed by field name instead
    of in separate columns. The map includes the out-of-state share, and ``share_total`` is the sum of its values.
    """
    raw_shares = map_filter("fields", lambda name, _: is_share_field(name))
    parsed_shares = transform_values(raw_shares, lambda _, text: decimal_number(text))
    shares = map_filter(parsed_shares, lambda _, share: share.isNotNull())
    typed = (
        with_export_columns(records, build_export_schema([]))
        .withColumn("shares", shares)
        .drop("record", "fields")
    )
    submitted = reports.submitted_reports(typed, keep=reports.unused_columns(typed))
    return submitted.withColumn(
        "share_total", aggregate(map_values("shares"), lit(0.0), lambda acc, x: acc + x)
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    return records.select(
        "fetched_at", explode(parse_record_fields("record")).alias("field_name", "text")
    )


def field_census(records: DataFrame, known_columns: Sequence[str]) -> DataFrame:
    """Profile each feed field: record and non-null counts, first and last seen, and whether it is a known column."""
    field_name = col("field_name")
    field_stats = (
        _explode_fields(records)
        .groupBy(field_name)
        .agg(
            count("*").alias("records"),
            count("text").alias("filled"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    is_known = lower(field_name).isin([column.lower() for column in known_columns])
    return field_stats.withColumns(
        {
            "known": is_known,
            "origin": when(is_share_field(field_name), field_name_to_label(field_name)),
        }
    )


def material_totals(records: DataFrame) -> DataFrame:
    """Return the display label and total of every tonnage field in the feed, including new fields."""
    name = col("field_name")
    tons = decimal_number(col("text"))
    totals = (
        _explode_fields(records)
        .filter(name.contains("Total_"))
        .groupBy(name)
        .agg(total(tons).alias("tons"))
    )
    return totals.select(name, material_label(name).alias("material"), "tons")
