"""DuckDB reference SQL for :mod:`weighbridge.plans.publication`, using the default year and run date."""

from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    GALLONS,
    SITES_WITH_COUNTY,
    ratio,
)
from weighbridge.plans.projection_sql import DISPLAY_VERTICES
from weighbridge.plans.summaries_sql import (
    IN_STATE_MSW_FRACTION,
    CLASSIFICATION_MATCHES_FAMILY,
    STATEWIDE_METRICS,
    unpivot_materials,
    county_summaries,
    recovery_rates_sql,
    statewide_metrics_sql,
    tons_diverted,
    with_latest_info,
)
from weighbridge.season import REPORTING_YEAR, RUN_DATE

PLACEHOLDER_POINT = (
    "12495000::DOUBLE AS shape_x, 5188000::DOUBLE AS shape_y, 4326 AS shape_srid"
)


def site_matches_sql(current_sql: str) -> str:
    """Build a query that selects one facility summary per short id to show on the map."""
    return f"""
    FROM ({with_latest_info(tons_diverted(current_sql), current_sql)})
    WHERE data_year = {REPORTING_YEAR}
    QUALIFY row_number() OVER (PARTITION BY id_ ORDER BY facility_id, year_text, info_facility_id) = 1
    """


def _facility_layer_sql(current_sql: str) -> str:
    return f"""
    SELECT sheet, sheet_row, id_, coalesce(report.facility_name, site.facility_name) AS facility_name, facility_type,
        if(facility_type = 'Recycling Facility - MRF', 'Recycling Facility', facility_type) AS type_filter,
        class, status, county_name, address, coalesce(report.phone_no_, site.phone_no_) AS phone_no_,
        coalesce(report.website, site.website) AS website,
        coalesce(report.accept_material_dropped_off_by_, site.accept_material_dropped_off_by_)
            AS accept_material_dropped_off_by_,
        latitude, longitude, report.tons_of_material_diverted_from_, tons_recycled_at_recycle_fac,
        {GALLONS} AS gallons_of_used_oil_collected_f, TIMESTAMP '{RUN_DATE}' AS last_updated
    FROM ({SITES_WITH_COUNTY}) AS site LEFT JOIN ({site_matches_sql(current_sql)}) AS report USING (id_)
    """


def _county_layer_sql(current_sql: str) -> str:
    return f"""
    SELECT summary.*, objectid, extent.* EXCLUDE (objectid)
    FROM ({county_summaries(current_sql)}) AS summary
    LEFT JOIN county_display_shapes USING (name)
    LEFT JOIN (
        SELECT objectid, count(*)::INTEGER AS vertex_count, min(longitude) AS min_lon, min(latitude) AS min_lat,
            max(longitude) AS max_lon, max(latitude) AS max_lat
        FROM ({DISPLAY_VERTICES})
        GROUP BY objectid
    ) AS extent USING (objectid)
    """


def _material_layer_sql(current_sql: str, family: str) -> str:
    weight = f"if({CLASSIFICATION_MATCHES_FAMILY}, {IN_STATE_MSW_FRACTION}, 0)"
    return f"""
    SELECT year_text, data_year AS year_, material, sum({weight} * coalesce(tons, 0)) AS amount,
        {ratio("amount", f"sum({weight} * coalesce(stated, 0))")} AS percent_, {PLACEHOLDER_POINT}
    FROM ({unpivot_materials(current_sql)})
    WHERE year_text IS NOT NULL AND family = '{family}'
    GROUP BY 1, 2, 3
    """


def control_totals_sql(current_sql: str) -> str:
    """Build a query for the row count and control total of each table published from the given current reports."""
    tables = {
        "facilities": (
            _facility_layer_sql("FROM reports"),
            "tons_of_material_diverted_from_",
        ),
        "counties": (
            _county_layer_sql("FROM reports"),
            "county_wide_msw_diverted_total",
        ),
        "materials_recycled": (
            _material_layer_sql("FROM reports", "recycled"),
            "amount",
        ),
        "materials_composted": (
            _material_layer_sql("FROM reports", "composted"),
            "amount",
        ),
        "statewide": (
            statewide_metrics_sql("FROM reports"),
            "statewide_msw_diverted_total",
        ),
    }
    return f"WITH reports AS ({current_sql})" + "UNION ALL".join(f"""
        SELECT '{name}' AS table_name, count(*) AS rows_loaded, coalesce(sum({control_column}), 0) AS control_total
        FROM ({table_sql})
        """ for name, (table_sql, control_column) in tables.items())


PUBLISH_ALL = control_totals_sql(CURRENT_REPORTS)
LOAD_AUDIT = f"SELECT table_name, rows_loaded FROM ({PUBLISH_ALL})"
TRUNCATE_AND_LOAD = f"FROM ({PUBLISH_ALL}) WHERE table_name = 'facilities'"
FACILITY_MAP_LAYER = _facility_layer_sql(CURRENT_REPORTS)
COUNTY_MAP_LAYER = _county_layer_sql(CURRENT_REPORTS)
MATERIALS_RECYCLED = _material_layer_sql(CURRENT_REPORTS, "recycled")
MATERIALS_COMPOSTED = _material_layer_sql(CURRENT_REPORTS, "composted")

STATEWIDE_DASHBOARD = f"""
SELECT totals.*, annual_recycling_uncontaminated_rate, {PLACEHOLDER_POINT}
FROM ({STATEWIDE_METRICS}) AS totals JOIN ({recovery_rates_sql("data_year")}) USING (data_year)
"""
