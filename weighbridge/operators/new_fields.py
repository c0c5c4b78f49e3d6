"""Counties and materials that the form has gained since the export: their figures in the feed, and their tonnage."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lower,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from weighbridge import fields
from weighbridge.functions.arrays import name_at, packed
from weighbridge.functions.measures import (
    DIVERTED_MEASURES,
    matches_classification,
    in_state_msw_fraction,
    msw_measures,
)
from weighbridge.functions.numbers import decimal_number, row_total, total
from weighbridge.sources.feed import blank_string_values
from weighbridge.sources.records import parse_record_fields

COUNTY = "county"
# Field kinds in order of precedence, each with the substrings that a lowercase field name must contain.
_KIND_MARKERS = {
    COUNTY: (fields.COUNTY_COLUMN_MARKER,),
    fields.RECYCLED.name: ("total_", "_recycled"),
    fields.COMPOSTED.name: ("total_", "_recei"),
}
# More new fields than this at once indicates a faulty feed; avoid permanently adding that many columns to a table.
MAX_NEW_FIELDS = 1000


def classify_columns(columns: Iterable[str]) -> dict[str, str]:
    """Map each county share or material tonnage column to its kind, omitting all other columns."""
    matches = (
        (
            name,
            [
                kind
                for kind, markers in _KIND_MARKERS.items()
                if all(m in name for m in markers)
            ],
        )
        for name in columns
    )
    return {name: kinds[0] for name, kinds in matches if kinds}


def extract_unknown_fields(
    changes: DataFrame, known_columns: Sequence[str]
) -> DataFrame:
    """Return the ``field_name`` and ``value`` of each unknown county or material field per change (``id``, ``sent``).

    The value is null unless it is a finite JSON number, so the quoted string ``"12"`` yields null.
    """
    entries = changes.select(
        "id", "sent", explode(parse_record_fields(blank_string_values("record")))
    )
    name = lower("key")
    has_kind = reduce(
        or_,
        (
            reduce(and_, map(name.contains, markers))
            for markers in _KIND_MARKERS.values()
        ),
    )
    unknown_fields = entries.filter(
        ~name.isin([column.lower() for column in known_columns]) & has_kind
    )
    return unknown_fields.groupBy("id", "sent", name.alias("field_name")).agg(
        F.max(decimal_number(col("value"))).alias("value")
    )


def backfill_new_fields(
    stored: DataFrame, unknown_fields: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add a column per field from :func:`extract_unknown_fields` to the stored rows whose source change has a value.

    If ``how`` is ``left``, the remaining rows are also kept, with nulls in the new columns.
    """
    names = sorted(
        row.field_name
        for row in unknown_fields.select("field_name")
        .distinct()
        .take(MAX_NEW_FIELDS + 1)
    )
    if len(names) > MAX_NEW_FIELDS:
        raise ValueError(
            f"The feed has over {MAX_NEW_FIELDS} new counties and materials, such as {names[0]}"
        )
    grouped = unknown_fields.filter("value IS NOT NULL").groupBy("id", "sent")
    values = grouped.agg(
        map_from_entries(collect_list(struct("field_name", "value"))).alias("_values")
    )
    backfilled = stored.join(values, ["id", "sent"], how).withColumns(
        {name: col("_values")[name] for name in names}
    )
    return backfilled.drop("_values")


def compute_backfilled_tonnage(
    current_reports: DataFrame, new_columns: Sequence[str]
) -> DataFrame:
    """Count non-null values and sum tonnage by new column and ``year_text``, using the published tables' rules.

    Counties get diverted ``tons`` and ``landfilled_tons``. Materials get only ``tons``: the in-state municipal
    tonnage at facilities matching the material family's classification.
    """
    kind, value = col("kind"), col("value")
    matches_family = reduce(
        or_,
        (
            (kind == family.name)
            & matches_classification(col("classification"), family.classification)
            for family in fields.MATERIAL_FAMILIES
        ),
    )
    weight = when(kind == COUNTY, row_total(DIVERTED_MEASURES) / 100).when(
        matches_family, in_state_msw_fraction()
    )
    return (
        current_reports.filter("year_text IS NOT NULL")
        .withColumns(msw_measures())
        .select(
            "*",
            posexplode(packed(new_columns).cast("array<double>")).alias("pos", "value"),
        )
        .withColumn("kind", name_at(classify_columns(new_columns).values(), col("pos")))
        .groupBy(
            name_at(new_columns, col("pos")).alias("field_name"), "kind", "year_text"
        )
        .agg(
            count(value).alias("reports_filled"),
            total(weight * value).alias("tons"),
            when(kind == COUNTY, total(value / 100 * col("msw_landfilled"))).alias(
                "landfilled_tons"
            ),
        )
    )
