"""DuckDB reference queries for :mod:`weighbridge.plans.history`."""

from weighbridge.plans.inputs_sql import (
    COUNTY_COLUMNS,
    DATED_REPORTS,
    IS_DATED,
    NUMBER_COLUMNS,
    SHARE_COLUMNS,
    SUBMITTED_REPORTS,
    null_safe_sum,
    origin_name,
)
from weighbridge.plans.summaries_sql import with_msw_metrics

_VERSIONS = f"""
SELECT DISTINCT ON (id) * FROM ({SUBMITTED_REPORTS})
WHERE facility_id IS NOT NULL AND year_text IS NOT NULL AND modified IS NOT NULL
"""

REPORT_VERSION_HISTORY = f"""
SELECT id, facility_id, year_text, row_number() OVER in_order AS version_no, modified AS valid_from,
    lead(modified) OVER in_order AS valid_to, valid_to IS NULL AS is_latest
FROM ({_VERSIONS})
WINDOW in_order AS (PARTITION BY facility_id, year_text ORDER BY modified, id)
"""

REPORT_AMENDMENTS = f"""
SELECT id, lag(id) OVER in_order AS previous_id, facility_id, year_text, column_name,
    lag(new_value) OVER in_order AS old_value, new_value
FROM ({_VERSIONS}) UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({NUMBER_COLUMNS}))
WINDOW in_order AS (PARTITION BY facility_id, year_text, column_name ORDER BY modified, id)
QUALIFY previous_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

FACILITY_IDENTITY_HISTORY = f"""
SELECT facility_id, (row_number() OVER (PARTITION BY facility_id ORDER BY min(data_year)))::INTEGER AS period_no,
    facility_name AS name, classification, min(data_year) AS first_year, max(data_year) AS last_year,
    count(*) AS reports
FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY data_year)
        - row_number() OVER (PARTITION BY facility_id, facility_name, classification ORDER BY data_year) AS run
    FROM ({DATED_REPORTS})
)
GROUP BY facility_id, facility_name, classification, run
"""

STATEWIDE_AS_OF_CHECKS = f"""
WITH checked AS (
    SELECT *, coalesce(list_sum([*{COUNTY_COLUMNS}]), 0) / 100 AS in_state,
        make_date(data_year + 1, unnest([4, 5, 5, 6]), unnest([1, 1, 20, 1])) AS check_date
    FROM ({with_msw_metrics(SUBMITTED_REPORTS)})
    WHERE {IS_DATED} AND modified IS NOT NULL
),
standing AS (
    FROM checked WHERE timezone('UTC', modified) < check_date
    QUALIFY row_number() OVER (PARTITION BY facility_id, check_date ORDER BY modified DESC, id DESC) = 1
)
SELECT data_year, check_date, count(id) AS facilities,
    coalesce(sum(in_state * {null_safe_sum(["msw_recycled", "msw_composted", "msw_digested"])}), 0) AS diverted_tons,
    coalesce(sum(in_state * msw_landfilled), 0) AS landfilled_tons,
    diverted_tons / nullif(diverted_tons + landfilled_tons, 0) * 100 AS recycling_rate
FROM (SELECT DISTINCT data_year, check_date FROM checked) LEFT JOIN standing USING (data_year, check_date)
GROUP BY data_year, check_date
"""

FILING_TIMELINESS = f"""
SELECT data_year, classification, count(*) AS facilities,
    count(*) FILTER (filed < make_date(data_year + 1, 4, 1)) AS by_april,
    count(*) FILTER (filed < make_date(data_year + 1, 5, 1)) AS by_may,
    count(*) FILTER (filed < make_date(data_year + 1, 6, 1)) AS by_june,
    count(*) FILTER (versions > 1) AS refiled, median(filed::DATE - make_date(data_year + 1, 1, 1)) AS median_days
FROM ({DATED_REPORTS})
JOIN (
    SELECT facility_id, year_text, timezone('UTC', min(modified)) AS filed, count(DISTINCT id) AS versions
    FROM ({SUBMITTED_REPORTS})
    GROUP BY facility_id, year_text
) USING (facility_id, year_text)
GROUP BY data_year, classification
"""

_BRIDGE = ", ".join(
    f"coalesce(sum({weight} * share / 100 * {measure}) FILTER ({predicate}), 0) AS {measure}_{step}"
    for measure in ("diverted", "landfilled")
    for step, weight, predicate in (
        ("released", "1", "id = released_id"),
        ("late", "1", "released_id IS NULL"),
        ("corrected", "if(id = now_id, 1, -1)", "released_id != now_id"),
        ("now", "1", "id = now_id"),
    )
)
AUDIT_RELEASED_YEARS = f"""
WITH released AS (
    SELECT facility_id, year_text, first(id ORDER BY modified DESC, id DESC) AS released_id
    FROM ({SUBMITTED_REPORTS})
    WHERE timezone('UTC', modified) < make_date(if({IS_DATED}, data_year + 1, NULL), 6, 1)
    GROUP BY ALL
),
versions AS (
    SELECT DISTINCT id, now_id, released_id, data_year, msw_landfilled AS landfilled, {SHARE_COLUMNS},
        {null_safe_sum(["msw_recycled", "msw_composted", "msw_digested"])} AS diverted
    FROM ({with_msw_metrics(SUBMITTED_REPORTS)})
    JOIN (SELECT facility_id, year_text, id AS now_id FROM ({DATED_REPORTS})) USING (facility_id, year_text)
    LEFT JOIN released USING (facility_id, year_text)
    WHERE data_year <= 2025 AND id IN (now_id, released_id)
)
SELECT data_year, {origin_name("field")} AS origin, {_BRIDGE},
    diverted_released / nullif(diverted_released + landfilled_released, 0) * 100 AS rate_released,
    diverted_now / nullif(diverted_now + landfilled_now, 0) * 100 AS rate_now
FROM versions UNPIVOT INCLUDE NULLS (share FOR field IN ({SHARE_COLUMNS}))
GROUP BY data_year, field
"""
