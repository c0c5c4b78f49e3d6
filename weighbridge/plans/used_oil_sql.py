"""DuckDB SQL for the results of :mod:`weighbridge.plans.used_oil` that are uniquely determined."""

from weighbridge.plans.inputs_sql import GALLONS, SITES_WITH_COUNTY

USED_OIL_BY_COUNTY = f"""
SELECT *, gallons / nullif(sum(gallons) OVER (), 0) AS share_of_state
FROM (
    SELECT coalesce(county_name, 'Unknown') AS county_name, count(*) AS sites, count(collected) AS sites_reporting,
        count(*) FILTER (accept_material_dropped_off_by_ = 'Yes') AS public_sites,
        coalesce(sum(collected), 0) AS gallons, median(collected) AS median_gallons
    FROM (SELECT *, {GALLONS} AS collected FROM ({SITES_WITH_COUNTY}) WHERE sheet = 'used_oil')
    GROUP BY 1
)
"""
