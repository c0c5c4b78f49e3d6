"""Per-facility metrics and contact details, derived from current reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    desc_nulls_last,
    isnull,
    min_by,
    struct,
    unix_micros,
    when,
)

from weighbridge import fields
from weighbridge.functions.measures import (
    FACILITY_METRICS,
    diverted_tons,
    msw_measures,
    recycling_rate,
)
from weighbridge.functions.numbers import null_if_zero, row_total
from weighbridge.functions.text import short_id
from weighbridge.operators.reports import REPORT_KEY
from weighbridge.operators.skew import salted_many_to_many_join, first_per_group
from weighbridge.sources.workspace import stage

# Published column names. The map service truncates names to 31 characters.
TONS_DIVERTED = "tons_of_material_diverted_from_"
TONS_RECYCLED = "tons_recycled_at_recycle_fac"
DROP_OFF = "accept_material_dropped_off_by_"
CONTACT_COLUMNS = ("facility_name", "phone_no_", "website", DROP_OFF)
_REPORTED_CONTACTS = ("facility_name", "phone", "website", "drop_off")


def with_metrics(reports: DataFrame) -> DataFrame:
    """Add the four municipal measures and the recycling rate. Null inputs propagate to the metrics that use them."""
    rate = recycling_rate(diverted_tons(), col("msw_landfilled"))
    return reports.withColumns(msw_measures()).withColumn("msw_recycling_rate", rate)


def metrics(current_reports: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the facility's ``id`` and ``name``, the metrics and ``extra_columns`` for each report that has a year."""
    return with_metrics(current_reports.filter(col("year_text").isNotNull())).select(
        col("id").alias("report_id"),
        col("facility_id").alias("id"),
        col("facility_name").alias("name"),
        "year_text",
        "data_year",
        *FACILITY_METRICS,
        *extra_columns,
    )


def _has_summary_fields() -> Column:
    return (
        col("facility_id").isNotNull()
        & col("year_text").isNotNull()
        & col("facility_name").isNotNull()
    )


def _tons() -> list[Column]:
    return [
        null_if_zero(row_total(fields.DIVERSION_COLUMNS)).alias(TONS_DIVERTED),
        null_if_zero(col(fields.TONS_RECYCLED)).alias(TONS_RECYCLED),
    ]


def _contact_columns() -> list[Column]:
    return [
        col(column).alias(published)
        for column, published in zip(_REPORTED_CONTACTS, CONTACT_COLUMNS)
    ]


def tons_diverted(current_reports: DataFrame) -> DataFrame:
    """Return the tons diverted from landfill and the tons recycled per named facility and year. Zero becomes null.

    These totals include non-municipal waste and combustion, so they do not reconcile with the county totals.
    """
    id_ = short_id(col("facility_id")).alias("id_")
    return current_reports.filter(_has_summary_fields()).select(
        *REPORT_KEY, "data_year", id_, *_tons()
    )


def get_latest_contacts(current_reports: DataFrame) -> DataFrame:
    """Return each facility's contact details from its most recently modified report, regardless of reporting year."""
    identified = current_reports.filter(col("facility_id").isNotNull())
    return first_per_group(
        identified, ["facility_id"], [desc_nulls_last("modified"), desc("id")]
    ).select(
        "facility_id",
        short_id(col("facility_id")).alias("id_"),
        col("id").alias("report_id"),
        "modified",
        *_contact_columns(),
    )


def join_contacts(rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join contact details on short id. Each row is repeated per matching facility, given in ``info_facility_id``."""
    details = contacts.select(
        "id_", col("facility_id").alias("info_facility_id"), *CONTACT_COLUMNS
    )
    return salted_many_to_many_join(rows, details, ["id_"], by="facility_id")


def stage_contact_details(
    current_reports: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Stage the inputs of :func:`get_latest_contacts` and ``extra_columns``, so that the export is read only once."""
    return stage(
        current_reports.select(
            "id",
            *REPORT_KEY,
            "data_year",
            "modified",
            *_REPORTED_CONTACTS,
            *extra_columns,
        )
    )


def summaries(current_reports: DataFrame) -> DataFrame:
    """Return yearly diverted tons joined with each facility's latest contact details."""
    details = stage_contact_details(
        current_reports, *map(col, fields.DIVERSION_COLUMNS)
    )
    return join_contacts(tons_diverted(details), get_latest_contacts(details))


def summary_per_short_id(current_reports: DataFrame, year: int) -> DataFrame:
    """Return the :func:`summaries` for ``year``, deduplicated to one row per short id for the map.

    Keeps the first summary by facility and year text, with the first facility's contact details. A single aggregation
    selects both, so the reports are read once and short id collisions cause no fan-out.
    """
    is_candidate = _has_summary_fields() & (col("data_year") == year)
    latest_first = [isnull("modified"), -unix_micros("modified"), bitwise_not("id")]
    return (
        current_reports.filter(col("facility_id").isNotNull())
        .groupBy(short_id(col("facility_id")).alias("id_"))
        .agg(
            min_by(struct(*_tons()), when(is_candidate, struct(*REPORT_KEY))).alias(
                "tons"
            ),
            min_by(
                struct(*_contact_columns()), struct("facility_id", *latest_first)
            ).alias("contacts"),
        )
        .filter(col("tons").isNotNull())
        .select("id_", "tons.*", "contacts.*")
    )
