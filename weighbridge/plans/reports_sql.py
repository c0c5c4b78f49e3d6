"""DuckDB SQL for the results of :mod:`weighbridge.plans.reports`."""

from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    NUMBER_COLUMNS,
    SHORT_ID,
    SUBMITTED_REPORTS,
)

SCAN_SUBMITTED_REPORTS = f"""
SELECT id, facility_id, year_text, data_year, modified, classification, facility_name,
    municipal_solid_waste__c AS percent_msw, list_count([*{NUMBER_COLUMNS}])::INTEGER AS numbers_filled
FROM ({SUBMITTED_REPORTS})
"""

DEDUP_LATEST_REPORT = f"""
SELECT id, facility_id, year_text, data_year, modified, classification, facility_name,
    count(*) OVER (PARTITION BY facility_id, year_text) AS rows_seen
FROM ({SUBMITTED_REPORTS})
QUALIFY row_number() OVER (PARTITION BY facility_id, year_text ORDER BY modified DESC NULLS FIRST, id DESC) = 1
"""

DUPLICATE_REPORT_AUDIT = f"""
SELECT facility_id, string_agg(year_text, ', ' ORDER BY year_text) AS years, sum(filed - 1)::BIGINT AS surplus_rows
FROM (SELECT facility_id, year_text, count(*) AS filed FROM ({SUBMITTED_REPORTS}) GROUP BY ALL)
WHERE filed > 1 AND facility_id IS NOT NULL AND year_text IS NOT NULL
GROUP BY facility_id
"""


def latest_facility_info_sql(current_reports: str) -> str:
    """Build SQL that selects each facility's latest contact details from the given current reports."""
    return f"""
    SELECT facility_id, {SHORT_ID} AS id_, id AS report_id, modified, facility_name, phone AS phone_no_, website,
        drop_off AS accept_material_dropped_off_by_
    FROM ({current_reports})
    WHERE facility_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY modified DESC NULLS LAST, id DESC) = 1
    """


LATEST_FACILITY_INFO = latest_facility_info_sql(CURRENT_REPORTS)
