"""DuckDB queries for the expected output of each streaming job after all input rows have been processed."""

from weighbridge.plans.feed_sql import SUBMITTED_RECORDS
from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    DATED_REPORTS,
    IS_DATED,
    PAGES,
    SUBMITTED_REPORTS,
)

_FILINGS = f"""
SELECT DISTINCT id, facility_id, classification, modified, combined_total_of_material_recycled__c AS tons
FROM ({SUBMITTED_REPORTS})
WHERE modified IS NOT NULL
"""

DAILY_LEDGER = f"""
SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS pages, count(*) - count(records) AS bad_pages,
    coalesce(sum(len(records)), 0)::BIGINT AS records, coalesce(sum(submitted), 0)::BIGINT AS submitted_records
FROM ({PAGES})
LEFT JOIN (SELECT page_id, count(*) AS submitted FROM ({SUBMITTED_RECORDS}) GROUP BY page_id) USING (page_id)
GROUP BY fetch_date
"""

JUMP_ALERTS = f"""
FROM (
    SELECT page_id, record_no, unnest(['recycled', 'landfilled']) AS measure, arrived.id, facility_id,
        baseline.data_year + 1 AS data_year, unnest([tons_recycled, tons_landfilled]) AS tons,
        unnest([combined_total_of_material_recycled__c, municipal_waste_in_state_in_tons__c]) AS baseline_tons
    FROM (FROM ({SUBMITTED_RECORDS}) WHERE {IS_DATED}) AS arrived JOIN ({DATED_REPORTS}) AS baseline USING (facility_id)
    WHERE try_cast(arrived.year_text AS INTEGER) = baseline.data_year + 1
)
WHERE tons > 0 AND baseline_tons > 0 AND (tons >= 4 * baseline_tons OR baseline_tons >= 4 * tons)
"""

LATEST_REPORTS = f"""
SELECT id, facility_id, year_text, modified, facility_name, combined_total_of_material_recycled__c AS tons_recycled
FROM ({CURRENT_REPORTS})
"""

WEEKLY_FILINGS = f"""
SELECT date_trunc('week', timezone('UTC', modified))::DATE AS week_start, classification, count(*) AS reports,
    coalesce(sum(tons), 0) AS tons_recycled, max(modified) AS last_modified
FROM ({_FILINGS})
GROUP BY ALL
"""

EDIT_SESSIONS = f"""
WITH marked AS (
    SELECT *, modified - lag(modified) OVER (PARTITION BY facility_id ORDER BY modified, id) AS pause
    FROM ({_FILINGS})
    WHERE facility_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY facility_id ORDER BY modified, id) AS run
    FROM marked
)
SELECT facility_id, min(modified) AS session_start, max(modified) AS session_end, count(*) AS reports,
    last(id ORDER BY modified, id) AS last_id
FROM numbered
GROUP BY facility_id, run
HAVING reports > 1
"""
