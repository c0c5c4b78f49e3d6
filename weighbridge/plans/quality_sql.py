"""DuckDB SQL for the results of :mod:`weighbridge.plans.quality`, for the default year."""

from weighbridge import fields
from weighbridge.functions.measures import MEASURES
from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    DATED_REPORTS,
    HANDLED_TONS,
    NUMBER_COLUMNS,
    SHARE_COLUMNS,
    SUBMITTED_REPORTS,
    null_safe_sum,
)
from weighbridge.plans.summaries_sql import unpivot_materials, with_msw_metrics
from weighbridge.season import REPORTING_YEAR

_TONNAGES = ", ".join(fields.TONNAGE_COLUMNS)
_SHARE_TOTAL = f"coalesce(list_sum([*{SHARE_COLUMNS}]), 0)"

QUARANTINE_BAD_REPORTS = rf"""
SELECT DISTINCT id, facility_id, year_text,
    concat_ws(
        ',',
        if(facility_id IS NULL OR facility_id = '', 'no_facility', NULL),
        if(regexp_full_match(year_text, '\d{{4}}'), NULL, 'bad_year'),
        if(modified IS NULL, 'no_time', NULL),
        if(list_bool_or([p < 0 OR p > 100 FOR p IN percentages]), 'percent_range', NULL),
        if(least({_TONNAGES}) < 0, 'negative_tons', NULL),
        if(share_total < 99.5 OR share_total > 100.5, 'share_total', NULL)
    ) AS reasons
FROM (
    SELECT *, {_SHARE_TOTAL} AS share_total,
        [municipal_solid_waste__c, annual_recycling_contamination_rate__c, *{SHARE_COLUMNS}] AS percentages
    FROM ({SUBMITTED_REPORTS})
)
WHERE reasons != ''
"""

MATERIAL_TOTAL_RECONCILIATION = f"""
SELECT id AS report_id, facility_id, year_text, family, coalesce(max(stated), 0) AS stated_total,
    coalesce(sum(tons), 0) AS material_sum, stated_total - material_sum AS gap, count(tons)::INTEGER AS materials_given
FROM ({unpivot_materials(CURRENT_REPORTS)})
WHERE NOT is_total
GROUP BY id, facility_id, year_text, family
HAVING abs(gap) > 0.005
"""

ALLOCATION_BALANCE = f"""
SELECT data_year, measure, sum(t) AS reported_tons, sum(t * s / 100) AS allocated_tons,
    sum(t * greatest(100 - s, 0) / 100) AS lost_tons, sum(t * greatest(s - 100, 0) / 100) AS excess_tons,
    count(*) FILTER (t != 0 AND abs(s - 100) > 0.5) AS reports_off
FROM (SELECT data_year, {_SHARE_TOTAL} AS s, coalesce(COLUMNS('^msw_'), 0) FROM ({with_msw_metrics(DATED_REPORTS)}))
    UNPIVOT (t FOR measure IN ({", ".join(MEASURES)}))
GROUP BY ALL
"""

REPORT_COLUMN_PROFILE = f"""
WITH profile AS (
    SELECT data_year, column_name, count(*) AS reports, count(*) - count(v) AS "nulls",
        count(*) FILTER (v = 0) AS zeros, count(*) FILTER (v < 0) AS negatives, min(v) AS min_value,
        max(v) AS max_value, avg(v) AS mean_value, "nulls" / reports AS null_rate
    FROM ({DATED_REPORTS}) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({NUMBER_COLUMNS}))
    GROUP BY data_year, column_name
)
SELECT profile.*, earlier.null_rate AS previous_null_rate
FROM profile
LEFT JOIN profile AS earlier ON earlier.column_name = profile.column_name AND earlier.data_year = profile.data_year - 1
"""

CLOSED_FACILITY_AUDIT = f"""
WITH reports AS (SELECT *, {null_safe_sum(MEASURES)} AS tons FROM ({with_msw_metrics(CURRENT_REPORTS)}))
SELECT facility_id, notice.modified AS closed_at, count(other.id) AS reports_left_out,
    max(other.data_year) AS last_year,
    coalesce(sum(other.tons) FILTER (other.data_year = {REPORTING_YEAR}), 0) AS unchecked_tons
FROM reports AS notice LEFT JOIN (FROM reports WHERE year_text IS NOT NULL) AS other USING (facility_id)
WHERE notice.year_text IS NULL AND facility_id IS NOT NULL
GROUP BY facility_id, notice.modified
"""

REPORTING_GAPS = f"""
WITH filed AS (SELECT facility_id, data_year FROM ({DATED_REPORTS})),
missed AS (
    SELECT *, data_year - row_number() OVER (PARTITION BY facility_id ORDER BY data_year) AS run
    FROM (
        SELECT facility_id, unnest(generate_series(min(data_year), {REPORTING_YEAR}))::INTEGER AS data_year
        FROM filed GROUP BY facility_id
    ) ANTI JOIN filed USING (facility_id, data_year)
)
SELECT facility_id, min(data_year) AS gap_start, max(data_year) AS gap_end, count(*)::INTEGER AS years_missing,
    gap_end = {REPORTING_YEAR} AS still_open,
    coalesce(facility_id IN (SELECT facility_id FROM ({CURRENT_REPORTS}) WHERE year_text IS NULL), false)
        AS marked_closed
FROM missed
GROUP BY facility_id, run
"""

TONNAGE_JUMP_FLAGS = f"""
WITH figures AS (
    SELECT facility_id, data_year, column_name, tons
    FROM ({DATED_REPORTS}) UNPIVOT INCLUDE NULLS (tons FOR column_name IN ({", ".join(fields.HEADLINE_COLUMNS)}))
),
flagged AS (
    SELECT facility_id, later.data_year, column_name,
        CASE WHEN coalesce(later.tons, 0) = 0 THEN 'vanished'
            WHEN later.tons >= 4 * earlier.tons THEN 'jump'
            WHEN later.tons > 0 AND earlier.tons >= 4 * later.tons THEN 'drop' END AS flag,
        earlier.tons AS previous_tons, later.tons AS current_tons,
        CASE flag WHEN 'jump' THEN later.tons / earlier.tons WHEN 'drop' THEN earlier.tons / later.tons END AS ratio
    FROM figures AS later JOIN figures AS earlier USING (facility_id, column_name)
    WHERE earlier.data_year = later.data_year - 1 AND earlier.tons > 0
)
SELECT *, [f FOR f IN [10, 100, 1000, 2000] IF ratio BETWEEN 0.75 * f AND 1.25 * f][1] AS likely_factor
FROM flagged
WHERE flag IS NOT NULL
"""

COPIED_FORWARD_REPORTS = f"""
SELECT facility_id, min(data_year) AS source_year, max(data_year) AS last_year, (count(*) - 1)::INTEGER AS copies,
    max(handled) AS handled_tons
FROM (
    SELECT facility_id, data_year, {HANDLED_TONS} AS handled, [{_TONNAGES}] AS figures,
        data_year - row_number() OVER (PARTITION BY facility_id, figures ORDER BY data_year) AS run
    FROM ({DATED_REPORTS})
)
WHERE list_bool_or([tons != 0 FOR tons IN figures])
GROUP BY facility_id, figures, run
HAVING copies > 0
"""

PEER_OUTLIERS = f"""
WITH centred AS (
    SELECT facility_id, data_year, classification, {HANDLED_TONS} AS handled_tons, count(*) OVER alike AS peers,
        ln(handled_tons) - median(ln(handled_tons)) OVER alike AS deviation
    FROM ({DATED_REPORTS})
    WHERE handled_tons > 0 AND classification IS NOT NULL
    WINDOW alike AS (PARTITION BY data_year, classification)
)
SELECT * EXCLUDE (deviation),
    0.6745 * deviation / nullif(median(abs(deviation)) OVER (PARTITION BY data_year, classification), 0) AS score
FROM centred
WHERE peers >= 5
QUALIFY abs(score) > 3
"""
