"""DuckDB SQL for the results of :mod:`weighbridge.plans.sites`."""

from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    LOCATED_SITES,
    OPEN_SITES,
    SITES_WITH_COUNTY,
    SHORT_ID,
    number,
    within_county,
)
from weighbridge.plans.projection_sql import (
    DISPLAY_VERTICES,
    LOOKUP_VERTICES,
    project_to_utm,
)
from weighbridge.plans.publication_sql import FACILITY_MAP_LAYER, site_matches_sql
from weighbridge.season import REPORTING_YEAR

UNION_REGISTRIES = OPEN_SITES
ASSIGN_COUNTY = f"SELECT sheet, sheet_row, id_, latitude, longitude, county_name FROM ({SITES_WITH_COUNTY})"

SITE_COORDINATE_AUDIT = f"""
WITH sites AS (SELECT *, {number("latitude")} AS lat, {number("longitude")} AS lon FROM ({OPEN_SITES})),
found AS ({within_county("SELECT unnest([lon, lat, -lon]) AS x, unnest([lat, lon, lat]) AS y FROM sites")})
SELECT sheet, sheet_row, id_,
    CASE WHEN trim(coalesce(latitude, ''), ' ') = '' OR trim(coalesce(longitude, ''), ' ') = '' THEN 'missing'
        WHEN lat IS NULL OR lon IS NULL THEN 'unreadable'
        WHEN lat = 0 OR lon = 0 THEN 'zero'
        WHEN swapped.county_name IS NOT NULL THEN 'swapped'
        WHEN negated.county_name IS NOT NULL THEN 'sign'
        ELSE 'outside' END AS problem,
    CASE problem WHEN 'swapped' THEN lon WHEN 'sign' THEN lat END AS fixed_latitude,
    CASE problem WHEN 'swapped' THEN lat WHEN 'sign' THEN -lon END AS fixed_longitude,
    CASE problem WHEN 'swapped' THEN swapped.county_name WHEN 'sign' THEN negated.county_name END AS fixed_county
FROM sites
LEFT JOIN found AS typed ON typed.x = lon AND typed.y = lat
LEFT JOIN found AS swapped ON swapped.x = lat AND swapped.y = lon
LEFT JOIN found AS negated ON negated.x = -lon AND negated.y = lat
WHERE typed.county_name IS NULL OR lat = 0 OR lon = 0
"""

SITES_WITH_UTM = project_to_utm(
    f"FROM ({LOCATED_SITES}) WHERE longitude BETWEEN -114 AND -108 AND latitude BETWEEN 0 AND 84",
    "sheet, sheet_row",
)
REPROJECT_SITE_POINTS = f"""
SELECT sheet, sheet_row, site.latitude, site.longitude, easting, northing, if(easting IS NULL, NULL, 26912) AS srid
FROM ({LOCATED_SITES}) AS site LEFT JOIN ({SITES_WITH_UTM}) USING (sheet, sheet_row)
"""

REPROJECT_BOUNDARIES = f"""
SELECT 'lookup' AS layer, * FROM ({LOOKUP_VERTICES}) UNION ALL SELECT 'display', * FROM ({DISPLAY_VERTICES})
"""

CHECK_BOUNDARY_LAYERS = """
SELECT layer, objectid, name, shape.srid, coalesce(len(shape.rings), 0)::INTEGER AS ring_count,
    coalesce(len(flatten(shape.rings)), 0)::INTEGER AS vertex_count,
    coalesce(list_bool_and([
        coalesce(len(r) >= 4 AND r[1] = r[-1] AND list_count([p.x + p.y FOR p IN r]) = len(r), false)
        FOR r IN shape.rings
    ]), false) AS well_formed,
    if(well_formed, list_sum([
        list_sum([(r[i + 1].x - r[1].x) * (r[i].y - r[1].y) - (r[i].x - r[1].x) * (r[i + 1].y - r[1].y)
            FOR i IN range(1, len(r))]) / 2
        FOR r IN shape.rings
    ]), NULL) AS area
FROM (
    SELECT 'lookup' AS layer, objectid, name, shape FROM county_boundaries
    UNION ALL
    SELECT 'display', objectid, name, shape FROM county_display_shapes
)
"""

REGISTRY_OVERLAY_CHANGES = f"""
FROM (
    SELECT sheet, sheet_row, id_,
        unnest(['facility_name', 'phone_no_', 'website', 'accept_material_dropped_off_by_']) AS column_name,
        unnest([s.facility_name, s.phone_no_, s.website, s.accept_material_dropped_off_by_]) AS sheet_value,
        unnest([r.facility_name, r.phone_no_, r.website, r.accept_material_dropped_off_by_]) AS report_value
    FROM ({OPEN_SITES}) AS s JOIN ({site_matches_sql(CURRENT_REPORTS)}) AS r USING (id_)
)
WHERE report_value IS NOT NULL AND report_value IS DISTINCT FROM sheet_value
"""

REGISTRY_REPORT_RECONCILIATION = f"""
SELECT id_, count(sheet_row) AS sheet_rows, count(*) FILTER (status IN ('Open', 'OPEN')) AS open_rows,
    count(DISTINCT facility_id) AS facility_ids, count(*) FILTER (data_year = {REPORTING_YEAR}) > 0 AS reported,
    CASE WHEN facility_ids > 1 THEN 'id_collision'
        WHEN open_rows > 1 THEN 'listed_twice'
        WHEN sheet_rows = 0 THEN 'not_listed'
        WHEN reported AND open_rows = 0 THEN 'reports_but_not_open'
        WHEN open_rows > 0 AND NOT reported THEN 'open_without_report'
        ELSE 'ok' END AS finding
FROM (
    SELECT id_, sheet_row, status FROM facility_sheet
    UNION ALL BY NAME
    SELECT {SHORT_ID} AS id_, facility_id, data_year FROM ({CURRENT_REPORTS})
)
WHERE id_ IS NOT NULL
GROUP BY id_
"""

SITE_MAP_GRID = f"""
SELECT cells_per_degree, floor(longitude * cells_per_degree)::INTEGER AS cell_x,
    floor(latitude * cells_per_degree)::INTEGER AS cell_y, count(*) AS sites,
    count(*) FILTER (type_filter = 'Recycling Facility') AS recycling_sites,
    count(*) FILTER (sheet = 'used_oil') AS used_oil_sites, avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude, sum(tons_of_material_diverted_from_) AS tons_diverted
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM ({FACILITY_MAP_LAYER}) WHERE county_name IS NOT NULL)
GROUP BY ALL
"""
