"""Conform, filter and deduplicate the raw report export.

* *Conformed* records have the schema produced by :func:`conform`.
* *Submitted* reports are the conformed annual reports with status ``Submitted``, including all their versions.
* *Current* reports are the latest submitted version per ``facility_id`` and ``year_text``.
* *Dated* reports have a facility id and a four-digit year, so a facility has at most one current one per year.
"""

from collections.abc import Container, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampType

from weighbridge import fields
from weighbridge.functions.arrays import quoted
from weighbridge.functions.measures import matches_classification
from weighbridge.functions.text import is_calendar_year, parse_year
from weighbridge.functions.times import utc_instant
from weighbridge.operators.skew import first_per_group, hash_prefixed_keys

REPORT_KEY = ("facility_id", "year_text")
FACILITY_YEAR = ("facility_id", "data_year")

# Maps each conformed string column to its source field in the export.
_TEXT_FIELDS = {
    "facility_id": "facility__r.solid_waste_facility_id_number__c",
    "year_text": "calendar_year__c",
    "status": "status__c",
    "record_type": "recordtype.name",
    "classification": "classifications__c",
    "facility_name": "facility_name__c",
    "phone": "facility_phone_number__c",
    "website": "facility_website__c",
    "drop_off": "are_materials_accepted_for_drop_off__c",
}
_MODIFIED_FIELD = "lastmodifieddate"


class MissingColumnsError(ValueError):
    """Raised when the export is missing required fields."""

    def __init__(self, missing: Sequence[str]):
        labels = {
            fields.column_for(label): f" ({label})" for label in fields.REQUIRED_LABELS
        }
        super().__init__(
            "The report export lacks "
            + ", ".join(name + labels.get(name, "") for name in missing)
        )
        self.missing = list(missing)


def require_columns(field_paths: Container[str]) -> None:
    """Raise :class:`MissingColumnsError` listing all required fields missing from the lowercase ``field_paths``."""
    required = dict.fromkeys(
        [
            *_TEXT_FIELDS.values(),
            _MODIFIED_FIELD,
            *map(fields.column_for, fields.REQUIRED_LABELS),
        ]
    )
    if missing := [name for name in required if name not in field_paths]:
        raise MissingColumnsError(missing)


def resolve_columns(schema: StructType) -> dict[str, str]:
    """Map each export field's lowercase path to its SQL identifier, raising if a required field is missing."""
    identifiers = {}
    for field in schema:
        identifiers[field.name.lower()] = quoted(field.name)
        for nested_name in (
            field.dataType.names if isinstance(field.dataType, StructType) else ()
        ):
            identifiers[f"{field.name}.{nested_name}".lower()] = (
                f"`{field.name}`.`{nested_name}`"
            )
    require_columns(identifiers)
    return identifiers


def unused_columns(export: DataFrame) -> list[str]:
    """Return the export columns that :func:`conform` drops, such as the filer's comments."""
    lowercase_names = [column.lower() for column in export.columns]
    used_columns = {
        "id",
        _MODIFIED_FIELD,
        *(path.partition(".")[0] for path in _TEXT_FIELDS.values()),
        *fields.number_columns(lowercase_names),
    }
    return [column for column in export.columns if column.lower() not in used_columns]


def conform(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate an export's schema, then rename and cast its columns to the schema that all operators expect.

    The result has ``id``, ``modified``, ``data_year``, the string columns, and every numeric field as a double with
    NaN and infinite values set to null, followed by the columns in ``keep``. If the export has no id column, a row
    hash is used instead so that tie-breaking stays deterministic across runs.
    """
    identifiers = resolve_columns(export.schema)
    column_types = {field.name.lower(): field.dataType for field in export.schema}
    numeric_casts = {
        name: f"try_cast({identifiers[name]} AS double)"
        for name in fields.number_columns(column_types)
    }
    records = export.selectExpr(
        f"{identifiers.get('id', 'xxhash64(*)')} AS id",
        *(
            f"string({identifiers[path]}) AS {name}"
            for name, path in _TEXT_FIELDS.items()
        ),
        f"{identifiers[_MODIFIED_FIELD]} AS modified",
        *(
            f"IF(abs({expr}) < double('inf'), {expr}, NULL) AS {quoted(name)}"
            for name, expr in numeric_casts.items()
        ),
        *map(quoted, keep),
    )
    derived_columns = {"data_year": parse_year(col("year_text"))}
    if not isinstance(column_types[_MODIFIED_FIELD], TimestampType):
        derived_columns["modified"] = utc_instant(col("modified"))
    return records.withColumns(derived_columns)


def is_submitted() -> Column:
    """Return whether a conformed record is a submitted annual report. Matching is case- and whitespace-sensitive."""
    return (col("status") == "Submitted") & (col("record_type") == "Annual Report")


def submitted_reports(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform an export and filter to submitted annual reports, keeping superseded versions and duplicate rows."""
    return conform(export, keep).filter(is_submitted()).drop("status", "record_type")


def version() -> Column:
    """Build a sort key for report versions: a null timestamp ranks highest, then later timestamps, then higher ids."""
    return struct(col("modified").isNull().alias("timeless"), "modified", "id")


def current_reports(submitted: DataFrame) -> DataFrame:
    """Keep the highest :func:`version` per ``facility_id`` and ``year_text``. Null keys are treated as equal.

    ``data_year`` is derived from ``year_text``; including it in the key enables predicate pushdown on that column.
    """
    return first_per_group(
        submitted,
        [*REPORT_KEY, "data_year"],
        [desc_nulls_first("modified"), desc("id")],
    )


def current_report_index(submitted: DataFrame) -> DataFrame:
    """Return each current report's identifying columns and ``rows_seen``, its row count before deduplication."""
    latest_report = max_by(
        struct("id", "modified", "classification", "facility_name"), version()
    )
    return (
        submitted.groupBy(*hash_prefixed_keys(REPORT_KEY), "data_year")
        .agg(latest_report.alias("won"), count("*").alias("rows_seen"))
        .select(
            "won.id",
            *REPORT_KEY,
            "data_year",
            "won.modified",
            "won.classification",
            "won.facility_name",
            "rows_seen",
        )
    )


def year_partition() -> Column:
    """Return a report's year partition. Null and out-of-range years map to 0 to limit the number of directories."""
    return when(col("data_year").between(1990, 2099), col("data_year")).otherwise(0)


def storage_partition(buckets: int) -> Column:
    """Return a report's storage partition: one of ``buckets`` facility hash buckets in its :func:`year_partition`."""
    return year_partition() * buckets + pmod(xxhash64("facility_id"), lit(buckets))


def with_storage_partition(export: DataFrame, buckets: int) -> DataFrame:
    """Add the :func:`storage_partition` as ``part`` to records that still have the raw export schema."""
    key_columns = {
        "facility_id": col(_TEXT_FIELDS["facility_id"]),
        "data_year": parse_year(col(_TEXT_FIELDS["year_text"])),
    }
    return (
        export.withColumns(key_columns)
        .withColumn("part", storage_partition(buckets))
        .drop(*key_columns)
    )


def is_dated() -> Column:
    """Return whether a report has a facility id and a four-digit year."""
    return col("facility_id").isNotNull() & is_calendar_year(col("year_text"))


def dated(reports: DataFrame) -> DataFrame:
    """Filter to reports with a facility id and a four-digit year."""
    return reports.filter(is_dated())


def deduplicate_by_id(reports: DataFrame) -> DataFrame:
    """Keep one row per id. Rows with the same id are exact duplicates, so it does not matter which is kept."""
    return first_per_group(reports, ["id"], ["id"])


def filter_by_classification(reports: DataFrame, classification: str) -> DataFrame:
    """Filter to reports matching a classification; ``Recycling`` includes recyclers without a permit."""
    return reports.filter(matches_classification(col("classification"), classification))


def filter_by_years(df: DataFrame, *years: int) -> DataFrame:
    """Filter to the given reporting years.

    The ``year_text`` predicate is logically redundant, but is pushed down to Parquet to skip other years' row groups.
    """
    pushdown_filter = reduce(
        or_, (col("year_text").contains(str(year)) for year in years)
    )
    return df.filter(pushdown_filter & col("data_year").isin(*years))


def drop_closed_facilities(reports: DataFrame, submitted: DataFrame) -> DataFrame:
    """Drop all reports from closed facilities. The filing system marks a closure as a submitted report with no year."""
    closure_notices = submitted.filter(col("year_text").isNull())
    closed_ids = closure_notices.select(
        col("facility_id").alias("closed_id")
    ).distinct()
    return reports.join(
        closed_ids, col("facility_id").eqNullSafe(col("closed_id")), "left_anti"
    )


def duplicated_years(submitted: DataFrame) -> DataFrame:
    """Return each facility's ``years`` with multiple submissions and ``surplus_rows``, the number of extra rows."""
    return (
        submitted.dropna(subset=list(REPORT_KEY))
        .groupBy(*REPORT_KEY)
        .agg((count("*") - 1).alias("surplus"))
        .filter(col("surplus") > 0)
        .groupBy("facility_id")
        .agg(
            array_join(sort_array(collect_list("year_text")), ", ").alias("years"),
            F.sum("surplus").alias("surplus_rows"),
        )
    )
