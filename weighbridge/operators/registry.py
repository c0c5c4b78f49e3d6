"""Build the site registry from two manually maintained worksheets and enrich it with annual report data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stack,
    struct,
    when,
)

from weighbridge.functions.labels import type_filter
from weighbridge.functions.numbers import amount, decimal_number
from weighbridge.functions.text import short_id
from weighbridge.functions.times import utc_midnight
from weighbridge.operators.facilities import (
    CONTACT_COLUMNS,
    DROP_OFF,
    TONS_DIVERTED,
    TONS_RECYCLED,
)
from weighbridge.operators.skew import salted_lookup

FACILITIES_SHEET = "facilities"
USED_OIL_SHEET = "used_oil"
SITE_KEY = ("sheet", "sheet_row")
GALLONS = "gallons_of_used_oil_collected_f"

# Maps worksheet column names to their published names, where the two differ.
_PUBLISHED_NAMES = {
    "longitude_": "longitude",
    "accept_material_dropped_off_by_the_public": DROP_OFF,
    "tons_of_material_diverted_from_landfills_last_year": TONS_DIVERTED,
    "gallons_of_used_oil_collected_for_recycling_last_year": GALLONS,
}


def normalize(df: DataFrame, sheet_name: str) -> DataFrame:
    """Apply the published column names, cast the key columns and add ``sheet``. Other values are left as entered."""
    column_mapping = _PUBLISHED_NAMES | (
        {"type": "class"} if sheet_name == USED_OIL_SHEET else {}
    )
    key_casts = {
        "sheet_row": col("sheet_row").cast("bigint"),
        "id_": col("id_").cast("string"),
    }
    return (
        df.drop("unnamed")
        .withColumnsRenamed(column_mapping)
        .withColumns(key_casts)
        .select(lit(sheet_name).alias("sheet"), "*")
    )


def union_sheets(facility_sheet: DataFrame, used_oil_sheet: DataFrame) -> DataFrame:
    """Union two normalized worksheets by name, with the amount columns last. Missing columns are filled with null."""
    sites = facility_sheet.unionByName(used_oil_sheet, allowMissingColumns=True)
    return sites.select(
        *sorted(sites.columns, key=lambda column: column in (TONS_DIVERTED, GALLONS))
    )


def is_open() -> Column:
    """Return whether a site is open. Only sites with one of these two exact status values appear on the map."""
    return col("status").isin("Open", "OPEN")


def is_public() -> Column:
    """Return whether a site accepts public drop-offs. Any value other than ``Yes``, including null, is false."""
    return col(DROP_OFF).eqNullSafe("Yes")


def gallons() -> Column:
    """Parse the gallons of used oil that a site collected last year as a number."""
    return amount(col(GALLONS))


def open_sites(sites: DataFrame) -> DataFrame:
    """Filter to open sites."""
    return sites.filter(is_open())


def located(sites: DataFrame) -> DataFrame:
    """Parse coordinates as numbers and drop sites without valid ones. Zero is a placeholder for "unknown"."""
    parsed_sites = sites.withColumns(
        {axis: decimal_number(col(axis)) for axis in ("latitude", "longitude")}
    )
    return parsed_sites.filter((col("latitude") != 0) & (col("longitude") != 0))


def with_reports(sites: DataFrame, summary_per_short_id: DataFrame) -> DataFrame:
    """Left join each site's reported tonnage and contact details on ``id_``, as a ``reported`` struct.

    Sites without a report are kept. Reports without a matching site are dropped; :func:`reconcile` lists them.
    """
    report_struct = struct(TONS_DIVERTED, TONS_RECYCLED, *CONTACT_COLUMNS).alias(
        "reported"
    )
    return salted_lookup(
        sites,
        summary_per_short_id.select("id_", report_struct),
        ["id_"],
        by="sheet_row",
    )


def with_reported_tons(enriched_sites: DataFrame) -> DataFrame:
    """Set both tonnage columns from the report, with no fallback to the worksheet because its value is stale."""
    return enriched_sites.withColumns(
        {column: col("reported")[column] for column in (TONS_DIVERTED, TONS_RECYCLED)}
    )


def overlay_contacts(enriched_sites: DataFrame) -> DataFrame:
    """Overwrite the worksheet's contact details with non-null reported values, including empty strings."""
    return enriched_sites.withColumns(
        {column: coalesce(f"reported.{column}", column) for column in CONTACT_COLUMNS}
    )


def overlay_changes(enriched_sites: DataFrame) -> DataFrame:
    """Return one row per cell that :func:`overlay_contacts` changes."""
    stack_args = (
        arg for name in CONTACT_COLUMNS for arg in (lit(name), name, f"reported.{name}")
    )
    stack_expr = stack(lit(len(CONTACT_COLUMNS)), *stack_args).alias(
        "column_name", "sheet_value", "report_value"
    )
    unpivoted = enriched_sites.select(*SITE_KEY, "id_", stack_expr)
    return unpivoted.filter(
        "report_value IS NOT NULL AND NOT report_value <=> sheet_value"
    )


def with_map_fields(sites: DataFrame, run_date: date) -> DataFrame:
    """Add the map's ``type_filter`` and ``last_updated`` columns, and parse the gallons of used oil as a number."""
    return sites.withColumns(
        {
            "type_filter": type_filter(col("facility_type")),
            GALLONS: gallons(),
            "last_updated": utc_midnight(lit(run_date)),
        }
    )


def reconcile(facility_sheet: DataFrame, submitted: DataFrame, year: int) -> DataFrame:
    """Count worksheet rows and reporting facilities per short id, and label any discrepancy in ``finding``.

    Reports need no deduplication, since every submitted report has a current version with the same facility and year.
    """
    sheet_counts = (
        facility_sheet.filter(col("id_").isNotNull())
        .groupBy("id_")
        .agg(count("*").alias("sheet_rows"), count_if(is_open()).alias("open_rows"))
    )
    facility_counts = (
        submitted.filter(col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(bool_or(col("data_year").eqNullSafe(year)).alias("reported"))
        .groupBy(short_id(col("facility_id")).alias("id_"))
        .agg(count("*").alias("facility_ids"), bool_or("reported").alias("reported"))
    )
    open_rows = col("open_rows")
    has_report = col("reported")
    finding = (
        when(col("facility_ids") > 1, "id_collision")
        .when(open_rows > 1, "listed_twice")
        .when(col("sheet_rows") == 0, "not_listed")
        .when(has_report & (open_rows == 0), "reports_but_not_open")
        .when(~has_report & (open_rows > 0), "open_without_report")
        .otherwise("ok")
    )
    joined = sheet_counts.join(facility_counts, "id_", "full")
    return joined.fillna(
        {"sheet_rows": 0, "open_rows": 0, "facility_ids": 0, "reported": False}
    ).withColumn("finding", finding)
