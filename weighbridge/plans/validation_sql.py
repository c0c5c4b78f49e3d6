"""DuckDB SQL equivalents of :mod:`weighbridge.plans.validation` for the default year.

The county columns of the facility comparison are derived from the export's schema. SQL cannot name columns that way,
so results that include them are expressed in long format, as ``*_BY_METRIC``, with lowercase metric names.
"""

from collections.abc import Iterable

from weighbridge.functions.measures import FACILITY_METRICS, REGION_METRICS
from weighbridge.plans.inputs_sql import CURRENT_REPORTS, DATED_REPORTS, ratio
from weighbridge.plans.summaries_sql import (
    STATEWIDE_METRICS,
    county_summaries,
    with_msw_metrics,
)
from weighbridge.season import REPORTING_YEAR

_NOW, _BEFORE = REPORTING_YEAR, REPORTING_YEAR - 1
_CHANGE_COLUMNS = f"""
nullif(current_value - previous_value, 'nan'::DOUBLE) AS diff, {ratio("diff", "previous_value")} * 100 AS pct_change
"""


def _year_over_year_sql(rows: str, join_key: str, metrics: Iterable[str]) -> str:
    columns = ", ".join(f"""
        {ratio(f"later.{m} - earlier.{m}", f"earlier.{m}")} * 100 AS {m}_pct_change, later.{m} AS {m}_{_NOW},
        earlier.{m} AS {m}_{_BEFORE}, nullif(later.{m} - earlier.{m}, 'nan'::DOUBLE) AS {m}_diff
        """ for m in metrics)
    return f"""
    WITH yearly AS ({rows})
    SELECT {join_key}, {columns}
    FROM (FROM yearly WHERE data_year = {_NOW}) AS later
    FULL JOIN (FROM yearly WHERE data_year = {_BEFORE}) AS earlier USING ({join_key})
    """


def _changes_by_metric_sql(rows: str) -> str:
    return f"""
    SELECT id, name, classification, regexp_replace(field, '^county_wide_|^statewide_|__c$', '') AS metric,
        max(figure) FILTER (data_year = {_NOW}) AS current_value,
        max(figure) FILTER (data_year = {_BEFORE}) AS previous_value, {_CHANGE_COLUMNS}
    FROM ({rows}) UNPIVOT INCLUDE NULLS (figure FOR field IN (COLUMNS('msw|_county')))
    WHERE data_year IN ({_NOW}, {_BEFORE})
    GROUP BY 1, 2, 3, 4
    """


ACTIVE_REPORTS = f"""
FROM ({CURRENT_REPORTS}) QUALIFY NOT bool_or(year_text IS NULL) OVER (PARTITION BY facility_id)
"""
_POOLED_COUNTIES = county_summaries(
    f"SELECT * REPLACE (data_year::VARCHAR AS year_text) FROM ({CURRENT_REPORTS})"
)
_FACILITY_ROWS = f"""
SELECT facility_id AS id, facility_name AS name, classification, data_year, municipal_solid_waste__c AS percent_msw,
    COLUMNS('^msw_|_county')
FROM ({with_msw_metrics(ACTIVE_REPORTS)}) AS report
QUALIFY row_number() OVER (
    PARTITION BY facility_id, facility_name, classification, data_year
    ORDER BY modified DESC NULLS FIRST, report.id DESC
) = 1
"""
_COUNTY_ROWS = f"""
SELECT NULL AS id, NULL AS classification,
    * REPLACE (if(name = 'Statewide', 'Statewide including out-of-state materials', name) AS name)
FROM ({_POOLED_COUNTIES})
"""
_STATE_ROWS = f"SELECT NULL AS id, 'Statewide' AS name, NULL AS classification, * FROM ({STATEWIDE_METRICS})"

YEAR_OVER_YEAR = _year_over_year_sql(
    with_msw_metrics(DATED_REPORTS), "facility_id", FACILITY_METRICS
)
COUNTY_YEAR_OVER_YEAR = _year_over_year_sql(
    _POOLED_COUNTIES, "name", (f"county_wide_{m}" for m in REGION_METRICS)
)
STATE_YEAR_OVER_YEAR = _year_over_year_sql(
    _STATE_ROWS, "name", (f"statewide_{m}" for m in REGION_METRICS)
)
FACILITY_CHANGES_BY_METRIC = _changes_by_metric_sql(_FACILITY_ROWS)
ALL_CHANGES_BY_METRIC = "UNION ALL".join(
    map(_changes_by_metric_sql, (_FACILITY_ROWS, _COUNTY_ROWS, _STATE_ROWS))
)

YEAR_OVER_YEAR_HISTORY = f"""
WITH figures AS (
    SELECT facility_id, data_year, metric, figure
    FROM ({with_msw_metrics(DATED_REPORTS)}) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS('^msw_')))
)
SELECT facility_id, data_year, metric, later.figure AS current_value, earlier.figure AS previous_value, {_CHANGE_COLUMNS}
FROM figures AS later
FULL JOIN (SELECT * REPLACE (data_year + 1 AS data_year) FROM figures) AS earlier USING (facility_id, data_year, metric)
WHERE data_year IN (SELECT data_year FROM figures INTERSECT SELECT data_year + 1 FROM figures)
"""
