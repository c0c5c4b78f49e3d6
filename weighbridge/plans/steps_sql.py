"""DuckDB SQL for the results of :mod:`weighbridge.plans.steps`, for the default arguments."""

from weighbridge.plans.feed_sql import MODIFIED
from weighbridge.plans.inputs_sql import (
    ALL_SITES,
    CONFORMED_RECORDS,
    CURRENT_REPORTS,
    FEED_RECORDS,
    LOCATED_SITES,
    OPEN_SITES,
    SITES_WITH_COUNTY,
    SHORT_ID,
    SUBMITTED_REPORTS,
    title_case,
)
from weighbridge.plans.publication_sql import (
    COUNTY_MAP_LAYER,
    FACILITY_MAP_LAYER,
    PLACEHOLDER_POINT,
)
from weighbridge.plans.sites_sql import SITES_WITH_UTM
from weighbridge.plans.summaries_sql import (
    COUNTY_SUMMARIES,
    FACILITY_SUMMARIES,
    RECOVERY_RATES,
    RECOVERY_TONS,
    unpivot_materials,
    unpivot_origins,
    with_msw_metrics,
    with_latest_info,
)
from weighbridge.plans.validation_sql import ACTIVE_REPORTS
from weighbridge.season import REPORTING_YEAR

_SITE_POINT = "longitude AS shape_x, latitude AS shape_y, 4326 AS shape_srid"

CONFORM_REPORT_COLUMNS = CONFORMED_RECORDS
EXTRACT_FACILITY_ID = f"SELECT id, facility_id FROM ({SUBMITTED_REPORTS})"
SHORT_FACILITY_ID = (
    f"SELECT DISTINCT facility_id, {SHORT_ID} AS id_ FROM ({SUBMITTED_REPORTS})"
)
PARSE_DATA_YEAR = f"SELECT year_text, data_year, count(*) AS reports FROM ({SUBMITTED_REPORTS}) GROUP BY ALL"
DROP_NULL_YEAR_FACILITIES = f"SELECT id, facility_id, year_text FROM ({ACTIVE_REPORTS})"

PARSE_MODIFIED_TIMESTAMP = f"""
SELECT page_id, record_no, record ->> 'LastModifiedDate' AS modified_text, {MODIFIED} AS modified FROM ({FEED_RECORDS})
"""

MISSING_VALUE_RULES = f"""
SELECT id, combined_total_of_material_recycled__c AS tons_read, coalesce(tons_read, 0) AS tons_summed,
    nullif(tons_read, 0) AS tons_shown
FROM ({CONFORMED_RECORDS})
"""

FILTER_CLASSIFICATION = f"""
SELECT id, facility_id, year_text, classification FROM ({CURRENT_REPORTS})
WHERE classification IN ('Recycling', 'Recycling Facility Non-Permitted')
"""

IN_STATE_MSW_TONNAGE = f"""
SELECT id, facility_id, year_text, recycled AS tons_recycled, received AS tons_received FROM ({RECOVERY_TONS})
"""

DIVERSION_RATE = f"""
SELECT id, facility_id, year_text, msw_recycled + msw_composted + msw_digested AS msw_diverted, msw_landfilled,
    msw_recycling_rate
FROM ({with_msw_metrics(CURRENT_REPORTS)})
"""

COUNTY_DISPLAY_NAME = f"""
SELECT share_column AS column_name, name, count(*) FILTER (share != 0) AS reports
FROM ({unpivot_origins(CURRENT_REPORTS)})
GROUP BY ALL
"""

MATERIAL_LABEL = f"""
SELECT material_column AS column_name, material, count(*) FILTER (tons != 0) AS reports
FROM ({unpivot_materials(CURRENT_REPORTS)})
GROUP BY ALL
"""

FILTER_IN_STATE_COUNTIES = (
    f"FROM ({COUNTY_SUMMARIES}) WHERE name NOT IN ('Out of State', 'Statewide')"
)
ADD_PLACEHOLDER_GEOMETRY = f"SELECT *, {PLACEHOLDER_POINT} FROM ({RECOVERY_RATES})"
FILTER_REPORTING_YEAR = (
    f"FROM ({FACILITY_SUMMARIES}) WHERE data_year = {REPORTING_YEAR}"
)

JOIN_COUNTY_GEOMETRY = f"""
SELECT year_text, name, county_wide_msw_recycling_rate, objectid, vertex_count FROM ({COUNTY_MAP_LAYER})
"""

ATTACH_LATEST_FACILITY_INFO = with_latest_info(
    f"""
    SELECT facility_id, year_text, {SHORT_ID} AS id_, facility_name AS reported_name
    FROM ({CURRENT_REPORTS})
    WHERE year_text IS NOT NULL
    """,
    CURRENT_REPORTS,
)

NORMALIZE_REGISTRY_COLUMNS = ALL_SITES
FILTER_OPEN_FACILITIES = (
    f"SELECT sheet, sheet_row, id_, facility_name, status FROM ({OPEN_SITES})"
)
FILTER_HAS_COORDINATES = (
    f"SELECT sheet, sheet_row, id_, latitude, longitude FROM ({LOCATED_SITES})"
)
POINTS_FROM_XY = f"SELECT sheet, sheet_row, {_SITE_POINT} FROM ({LOCATED_SITES})"
REPROJECT_GEOMETRIES = f"SELECT sheet, sheet_row, easting, northing, longitude, latitude FROM ({SITES_WITH_UTM})"

TITLE_CASE_COUNTY = f"""
SELECT objectid, name, county_name, count(sheet_row) AS sites
FROM (SELECT objectid, name, {title_case("name")} AS county_name FROM county_boundaries)
LEFT JOIN ({SITES_WITH_COUNTY}) USING (county_name)
GROUP BY ALL
"""

FACILITY_TYPE_FILTER = f"""
SELECT sheet, sheet_row, facility_type,
    if(facility_type = 'Recycling Facility - MRF', 'Recycling Facility', facility_type) AS type_filter
FROM ({OPEN_SITES})
"""

JOIN_REGISTRY_TONNAGE = (
    f"SELECT sheet, sheet_row, id_, COLUMNS('^tons_') FROM ({FACILITY_MAP_LAYER})"
)
PROJECT_TO_TARGET_SCHEMA = (
    f"SELECT * EXCLUDE (sheet, sheet_row), {_SITE_POINT} FROM ({FACILITY_MAP_LAYER})"
)

OVERLAY_FACILITY_ATTRIBUTES = f"""
SELECT sheet, sheet_row, id_, facility_name, phone_no_, website, accept_material_dropped_off_by_
FROM ({FACILITY_MAP_LAYER})
"""

FINALIZE_FACILITY_TYPES = f"""
SELECT sheet, sheet_row, latitude, longitude, COLUMNS('^tons_|^gallons_'), last_updated FROM ({FACILITY_MAP_LAYER})
"""
