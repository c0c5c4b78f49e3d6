"""DuckDB reference SQL for :mod:`weighbridge.plans.lost_tonnage`, excluding the predicted links and shares."""

from weighbridge.plans.inputs_sql import DATED_REPORTS, SUBMITTED_REPORTS
from weighbridge.plans.summaries_sql import unpivot_origins

REPORTS_TO_LINK = f"""
WITH reports AS (
    SELECT DISTINCT id, facility_id,
        CASE WHEN coalesce(facility_id, '') = '' THEN 'orphan' WHEN id % 20 = 0 THEN 'test' ELSE 'known' END AS split
    FROM ({SUBMITTED_REPORTS})
)
SELECT id, split, known.facility_id AS expected_facility_id
FROM reports
LEFT JOIN (SELECT DISTINCT facility_id FROM reports WHERE split = 'known') AS known USING (facility_id)
WHERE split != 'known'
"""

SHARES_TO_ESTIMATE = f"""
SELECT id, facility_id, data_year, if(bool_and(reported_share = 0) OVER report, 'missing', 'test') AS split,
    name AS origin, reported_share
FROM (SELECT *, coalesce(share, 0) AS reported_share FROM ({unpivot_origins(DATED_REPORTS)}))
WINDOW report AS (PARTITION BY id)
QUALIFY split = 'missing'
    OR id % 5 = 0 AND min(reported_share) OVER report >= 0 AND sum(reported_share) OVER report BETWEEN 99.5 AND 100.5
"""
