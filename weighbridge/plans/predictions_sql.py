"""DuckDB reference SQL for the :mod:`weighbridge.plans.predictions` jobs that have an exact expected result."""

from weighbridge.functions.measures import MEASURES
from weighbridge.plans.inputs_sql import DATED_REPORTS
from weighbridge.plans.summaries_sql import with_msw_metrics
from weighbridge.season import REPORTING_YEAR

FORECAST_FACILITY_TONNAGE = f"""
SELECT facility_id, measure, count(*)::INTEGER AS years_used, arg_max(tons, data_year) AS last_tons,
    greatest(avg(tons) + regr_slope(tons, data_year) * ({REPORTING_YEAR + 1} - avg(data_year)), 0) AS forecast_tons
FROM ({with_msw_metrics(DATED_REPORTS)}) UNPIVOT (tons FOR measure IN ({", ".join(MEASURES)}))
WHERE data_year <= {REPORTING_YEAR}
GROUP BY facility_id, measure
HAVING years_used >= 3 AND max(data_year) = {REPORTING_YEAR} AND max(tons) > 0
"""
