"""DuckDB reference queries for :mod:`weighbridge.plans.dashboards`, using the default year."""

from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    IS_DATED,
    SITES_WITH_COUNTY,
    SHORT_ID,
)
from weighbridge.plans.summaries_sql import ALLOCATE_TO_COUNTIES, COUNTY_SUMMARIES
from weighbridge.season import REPORTING_YEAR

_NOW, _BEFORE = REPORTING_YEAR, REPORTING_YEAR - 1
_ALLOCATED = f"SELECT *, name AS origin FROM ({ALLOCATE_TO_COUNTIES}) WHERE {IS_DATED}"
_SUMS = """
count(DISTINCT facility_id) AS facilities, coalesce(sum(msw_diverted), 0) AS diverted_tons,
coalesce(sum(msw_landfilled), 0) AS landfilled_tons
"""

COUNTY_WASTE_FLOWS = f"""
SELECT *, (diverted_tons + landfilled_tons)
    / nullif(sum(diverted_tons + landfilled_tons) OVER (PARTITION BY data_year, origin), 0) AS share_of_origin
FROM (
    SELECT data_year, origin, coalesce(county_name, 'Unknown') AS destination, {_SUMS}
    FROM ({_ALLOCATED})
    LEFT JOIN (
        FROM ({SITES_WITH_COUNTY}) WHERE sheet = 'facilities'
        QUALIFY row_number() OVER (PARTITION BY id_ ORDER BY sheet_row) = 1
    ) ON id_ = {SHORT_ID}
    GROUP BY 1, 2, 3
)
"""

TOP_FACILITIES_PER_COUNTY = f"""
SELECT data_year, origin, (row_number() OVER ranked)::INTEGER AS place, facility_id, msw_diverted AS diverted_tons,
    msw_diverted / sum(msw_diverted) OVER whole AS share_of_origin,
    sum(msw_diverted) OVER ranked / sum(msw_diverted) OVER whole AS cumulative_share
FROM ({_ALLOCATED})
WHERE msw_diverted > 0
WINDOW whole AS (PARTITION BY data_year, origin),
    ranked AS (PARTITION BY data_year, origin ORDER BY round(msw_diverted, 6) DESC, facility_id)
QUALIFY place <= 5
"""

COUNTY_CHANGE_DRIVERS = f"""
SELECT origin, measure,
    (row_number() OVER (PARTITION BY origin, measure ORDER BY round(abs(change), 6) DESC, facility_id))::INTEGER
        AS place,
    facility_id, tons_{_NOW}, tons_{_BEFORE}, change,
    abs(change) / sum(abs(change)) OVER (PARTITION BY origin, measure) AS share_of_movement
FROM (
    SELECT origin, measure, facility_id, sum(if(data_year = {_NOW}, tons, 0)) AS tons_{_NOW},
        sum(if(data_year = {_BEFORE}, tons, 0)) AS tons_{_BEFORE}, tons_{_NOW} - tons_{_BEFORE} AS change
    FROM ({_ALLOCATED}) UNPIVOT (tons FOR measure IN (msw_diverted, msw_landfilled))
    GROUP BY origin, measure, facility_id
)
QUALIFY place <= 5 AND round(abs(change), 6) > 0
"""

COUNTY_RATE_TRENDS = rf"""
WITH ranked AS (
    SELECT name, data_year, county_wide_msw_recycling_rate AS rate, county_wide_msw_diverted_total AS diverted,
        county_wide_msw_landfilled AS landfilled,
        (rank() OVER (PARTITION BY data_year ORDER BY round(rate, 6) DESC))::INTEGER AS rate_rank
    FROM ({COUNTY_SUMMARIES})
    WHERE regexp_full_match(year_text, '\d{{4}}') AND data_year <= {_NOW} AND name NOT IN ('Out of State', 'Statewide')
)
SELECT name, own.data_year, own.rate AS recycling_rate, own.rate_rank,
    max(recent.rate_rank) FILTER (recent.data_year = own.data_year - 1) AS previous_rank,
    sum(recent.diverted) / nullif(sum(recent.diverted + recent.landfilled), 0) * 100 AS rate_3y
FROM ranked AS own JOIN ranked AS recent USING (name)
WHERE recent.data_year BETWEEN own.data_year - 2 AND own.data_year
GROUP BY 1, 2, 3, 4
"""

DIVERSION_CUBE = f"""
SELECT grouping(data_year, classification, origin)::INTEGER AS rolled_up, data_year, classification, origin, {_SUMS},
    diverted_tons / nullif(diverted_tons + landfilled_tons, 0) * 100 AS recycling_rate
FROM ({_ALLOCATED}) JOIN (SELECT id AS report_id, classification FROM ({CURRENT_REPORTS})) USING (report_id)
GROUP BY CUBE (data_year, classification, origin)
HAVING facilities > 0
"""
