"""Intermediate tables of the publication and validation pipelines, for tracing a published value to its source.

Each job stops after one step and returns that step's output, alongside its input where useful.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get_json_object, posexplode

from weighbridge import fields
from weighbridge.functions import labels
from weighbridge.functions.arrays import name_at, packed
from weighbridge.functions.geometry import GEOGRAPHIC_SRID, UTM_SRID
from weighbridge.functions.measures import diverted_tons
from weighbridge.functions.numbers import finite_or_null, null_if_zero, zero_if_null
from weighbridge.functions.text import short_id, title_case
from weighbridge.functions.times import parse_instant
from weighbridge.operators import (
    changes,
    counties,
    facilities,
    ingest,
    layers,
    materials,
    registry,
    reports,
    spatial,
)
from weighbridge.operators.facilities import (
    CONTACT_COLUMNS,
    TONS_DIVERTED,
    TONS_RECYCLED,
)
from weighbridge.operators.registry import GALLONS, SITE_KEY
from weighbridge.operators.reports import REPORT_KEY
from weighbridge.plans.inputs import Inputs
from weighbridge.season import REPORTING_YEAR, RUN_DATE
from weighbridge.sources import feed


def conform_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export record, of any status, with conformed column names and types."""
    return reports.conform(Inputs(spark, data_dir).export)


def extract_facility_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted report's facility id, extracted from its nested facility record."""
    return Inputs(spark, data_dir).submitted.select("id", "facility_id")


def short_facility_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting facility's short id, the join key to the registry."""
    facility_ids_df = Inputs(spark, data_dir).submitted.select("facility_id").distinct()
    return facility_ids_df.withColumn("id_", short_id(col("facility_id")))


def parse_data_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct year string with its parsed year and its count of submitted reports."""
    return (
        Inputs(spark, data_dir)
        .submitted.groupBy("year_text", "data_year")
        .agg(count("*").alias("reports"))
    )


def parse_modified_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed last-modified timestamp of each feed record."""
    modified_text = get_json_object("record", "$.LastModifiedDate")
    records_df = feed.explode_page_records(Inputs(spark, data_dir).pages)
    return records_df.select(
        *ingest.RECORD_KEY,
        modified_text.alias("modified_text"),
        parse_instant(modified_text).alias("modified")
    )


def missing_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's recycled tons as read, as summed (null as zero) and as shown on the map (zero as null)."""
    tons = finite_or_null(col(fields.TONS_RECYCLED))
    tons_columns = {
        "tons_read": tons,
        "tons_summed": zero_if_null(tons),
        "tons_shown": null_if_zero(tons),
    }
    return (
        Inputs(spark, data_dir)
        .export.withColumns(tons_columns)
        .select("id", *tons_columns)
    )


def filter_classification(
    spark: SparkSession, data_dir: str, classification: str = "Recycling"
) -> DataFrame:
    """Return the current reports that fall under the given classification."""
    filtered_df = reports.filter_by_classification(
        Inputs(spark, data_dir).current, classification
    )
    return filtered_df.select("id", *REPORT_KEY, "classification")


def drop_null_year_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current reports that remain for validation after dropping closed facilities."""
    inputs = Inputs(spark, data_dir)
    return reports.drop_closed_facilities(inputs.current, inputs.submitted).select(
        "id", *REPORT_KEY
    )


def in_state_msw_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current report's contribution to the numerator and denominator of the recovery rate."""
    tons_df = materials.with_recovery_tons(Inputs(spark, data_dir).current)
    return tons_df.select("id", *REPORT_KEY, "tons_recycled", "tons_received")


def diversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current report's recycling rate with the diverted and landfilled tons used to compute it."""
    metrics_df = facilities.with_metrics(Inputs(spark, data_dir).current).withColumn(
        "msw_diverted", diverted_tons()
    )
    return metrics_df.select(
        "id", *REPORT_KEY, "msw_diverted", "msw_landfilled", "msw_recycling_rate"
    )


def join_metrics_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's metrics with the classification and percentages that validation also compares."""
    return changes.facility_figures(Inputs(spark, data_dir).current)


def _count_reports_by_column(current_df: DataFrame, columns: list[str]) -> DataFrame:
    values_df = current_df.select(posexplode(packed(columns)))
    counts_df = values_df.groupBy("pos").agg(count_if(col("col") != 0).alias("reports"))
    return counts_df.withColumn("column_name", name_at(columns, col("pos")))


def county_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each share column's display name and the number of current reports with a nonzero value."""
    current_df = Inputs(spark, data_dir).current
    display_name = name_at(counties.origin_names(current_df), col("pos")).alias("name")
    return _count_reports_by_column(
        current_df, fields.share_columns(current_df.columns)
    ).select("column_name", display_name, "reports")


def material_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material column's display label and the number of current reports with a nonzero value."""
    names = [
        fields.exported_name(label)
        for family in fields.MATERIAL_FAMILIES
        for label in family.labels
    ]
    label = labels.material_label(name_at(names, col("pos"))).alias("material")
    counts_df = _count_reports_by_column(
        Inputs(spark, data_dir).current, [name.lower() for name in names]
    )
    return counts_df.select("column_name", label, "reports")


def filter_in_state_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-state county summaries that are aggregated into the statewide metrics."""
    return counties.in_state(counties.summaries(Inputs(spark, data_dir).current))


def join_county_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county summary with the id and vertex count of its display boundary, if any."""
    inputs = Inputs(spark, data_dir)
    layer_df = layers.county_layer(
        counties.summaries(inputs.current), inputs.table("county_display_shapes")
    )
    return layer_df.select(
        "year_text",
        "name",
        "county_wide_msw_recycling_rate",
        "objectid",
        "vertex_count",
    )


def add_placeholder_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rates with a placeholder point geometry, as the map service would host them."""
    return layers.with_flat_point(
        layers.with_placeholder_geometry(
            materials.recovery_rates(Inputs(spark, data_dir).current)
        )
    )


def attach_latest_facility_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current report's facility name alongside the latest contact details, which are published instead."""
    current_df = facilities.stage_contact_details(Inputs(spark, data_dir).current)
    reported_names_df = current_df.dropna(subset=list(REPORT_KEY)).select(
        *REPORT_KEY,
        short_id(col("facility_id")).alias("id_"),
        col("facility_name").alias("reported_name")
    )
    return facilities.join_contacts(
        reported_names_df, facilities.get_latest_contacts(current_df)
    )


def filter_reporting_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the facility summaries for the map's reporting year. Contact details may come from any year."""
    return reports.filter_by_years(
        facilities.summaries(Inputs(spark, data_dir).current), year
    )


def normalize_registry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of both registry worksheets with normalized column names."""
    return Inputs(spark, data_dir).sites


def filter_open_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites with an open status."""
    return registry.open_sites(Inputs(spark, data_dir).sites).select(
        *SITE_KEY, "id_", "facility_name", "status"
    )


def filter_has_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open sites with coordinates that can be mapped."""
    return (
        Inputs(spark, data_dir)
        .located()
        .select(*SITE_KEY, "id_", "latitude", "longitude")
    )


def points_from_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point geometry of each mapped site."""
    return layers.with_flat_point(
        spatial.with_point(Inputs(spark, data_dir).located()).select(*SITE_KEY, "shape")
    )


def reproject_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTM coordinates and the round-tripped longitude and latitude of each site in the UTM zone."""
    utm_df = spatial.with_grid_position(Inputs(spark, data_dir).located()).filter(
        col("srid").isNotNull()
    )
    points_df = utm_df.selectExpr(
        *SITE_KEY, "easting", "northing", "easting AS longitude", "northing AS latitude"
    )
    return spatial.reproject_points(
        points_df, "longitude", "latitude", UTM_SRID, GEOGRAPHIC_SRID
    )


def title_case_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county boundary's title-cased display name and the number of sites assigned to that name."""
    inputs = Inputs(spark, data_dir)
    names_df = inputs.table("county_boundaries").select(
        "objectid", "name", title_case(col("name")).alias("county_name")
    )
    site_counts_df = (
        inputs.placed().groupBy("county_name").agg(count("*").alias("sites"))
    )
    return (
        names_df.join(site_counts_df, "county_name", "left")
        .fillna({"sites": 0})
        .select(*names_df.columns, "sites")
    )


def facility_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map filter category of each open site."""
    sites_df = registry.open_sites(Inputs(spark, data_dir).sites)
    return sites_df.select(
        *SITE_KEY,
        "facility_type",
        labels.type_filter(col("facility_type")).alias("type_filter")
    )


def _matched_sites(inputs: Inputs, year: int) -> DataFrame:
    return registry.with_reports(
        inputs.located(), facilities.summary_per_short_id(inputs.current, year)
    )


def join_registry_tonnage(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each mapped site with the tonnage from its matching report."""
    sites_df = registry.with_reported_tons(
        _matched_sites(Inputs(spark, data_dir), year)
    )
    return sites_df.select(*SITE_KEY, "id_", TONS_DIVERTED, TONS_RECYCLED)


def overlay_facility_attributes(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each mapped site's contact details, with report values overriding worksheet values."""
    sites_df = registry.overlay_contacts(_matched_sites(Inputs(spark, data_dir), year))
    return sites_df.select(*SITE_KEY, "id_", *CONTACT_COLUMNS)


def finalize_facility_types(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the fields of each mapped site that are published as numbers and timestamps rather than strings."""
    matched_df = _matched_sites(Inputs(spark, data_dir), year)
    sites_df = registry.with_map_fields(
        registry.with_reported_tons(matched_df), run_date
    )
    return sites_df.select(
        *SITE_KEY,
        "latitude",
        "longitude",
        TONS_DIVERTED,
        TONS_RECYCLED,
        GALLONS,
        "last_updated"
    )


def project_to_target_schema(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the facility map layer as it would be stored: only the published table's columns, in schema order."""
    inputs = Inputs(spark, data_dir)
    layer_df = layers.facility_layer(
        inputs.located(), inputs.county_index, inputs.current, year, run_date
    )
    return layers.with_flat_point(
        layers.align_to_layer_schema(layer_df, inputs.layer_fields, "facilities")
    )
