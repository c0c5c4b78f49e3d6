"""DuckDB reference SQL for :mod:`weighbridge.plans.linking`. Compares all pairs, so it is meant for small tables."""

from weighbridge.plans.inputs_sql import DATED_REPORTS, LOCATED_SITES
from weighbridge.plans.publication_sql import FACILITY_MAP_LAYER
from weighbridge.plans.reports_sql import LATEST_FACILITY_INFO

_NAME_KEY = "nullif(lower(regexp_replace(facility_name, '[^A-Za-z0-9]', '', 'g')), '')"
_HAVERSINE_DISTANCE_KM = """
2 * 6371.0088 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
)))
"""


def _normalize_phone(phone: str) -> str:
    return f"nullif(regexp_extract(regexp_replace({phone}, '[^0-9]', '', 'g'), '^[0-9]{{10}}$'), '')"


def _connected_components_sql(members_sql: str, edge_condition: str = "true") -> str:
    """Build a query that labels each ``node`` with its component's minimum node and size, linking on ``link_key``."""
    return f"""
    WITH RECURSIVE members AS (SELECT DISTINCT * FROM ({members_sql})),
    links AS (SELECT a.node, b.node AS neighbour FROM members AS a JOIN members AS b USING (link_key) WHERE {edge_condition}),
    reached AS (
        SELECT DISTINCT node, node AS source FROM members
        UNION
        SELECT neighbour, source FROM reached JOIN links USING (node) WHERE source < neighbour
    )
    SELECT node, min(source) AS leader, count(*) OVER (PARTITION BY leader) AS size FROM reached GROUP BY node
    """


_FACILITY_KEYS = f"""
SELECT facility_id AS node,
    unnest([{_normalize_phone("phone")}, if(contains(website, '.'), lower(trim(website, ' ')), NULL)]) AS link_key
FROM ({DATED_REPORTS})
"""
_SITE_KEYS = f"""
SELECT {{sheet: sheet, sheet_row: sheet_row}} AS node, latitude, longitude,
    unnest(['phone ' || {_normalize_phone("phone_no_")}, {_NAME_KEY}]) AS link_key
FROM ({LOCATED_SITES})
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
"""

OPERATOR_GROUPS = f"SELECT node AS facility_id, leader AS group_id, size AS group_size FROM ({_connected_components_sql(_FACILITY_KEYS)})"

DUPLICATE_SITE_CLUSTERS = f"""
SELECT node.sheet, node.sheet_row, leader.sheet AS cluster_sheet, leader.sheet_row AS cluster_row, size AS cluster_size
FROM ({_connected_components_sql(_SITE_KEYS, f"{_HAVERSINE_DISTANCE_KM} <= 0.25")})
"""

MATCH_UNLISTED_FACILITIES = f"""
WITH info AS ({LATEST_FACILITY_INFO})
SELECT facility_id, first(sheet_row ORDER BY edits, sheet_row) AS sheet_row, min(edits)::INTEGER AS distance,
    count(*) AS candidates
FROM (
    SELECT facility_id, sheet_row, levenshtein(sought, listed) AS edits
    FROM (SELECT facility_id, {_NAME_KEY} AS sought FROM info ANTI JOIN facility_sheet USING (id_))
    JOIN (SELECT sheet_row, {_NAME_KEY} AS listed FROM facility_sheet ANTI JOIN info USING (id_))
        ON abs(len(sought) - len(listed)) <= 2
)
WHERE edits <= 2
GROUP BY facility_id
"""

NEAREST_DROP_OFF_SITE = f"""
WITH sites AS (FROM ({FACILITY_MAP_LAYER}) WHERE county_name IS NOT NULL AND type_filter IS NOT NULL)
SELECT a.sheet, a.sheet_row, type_filter, b.sheet AS nearest_sheet, b.sheet_row AS nearest_sheet_row,
    if(b.sheet IS NULL, NULL, {_HAVERSINE_DISTANCE_KM}) AS distance_km
FROM (FROM sites WHERE accept_material_dropped_off_by_ IS DISTINCT FROM 'Yes') AS a
LEFT JOIN (FROM sites WHERE accept_material_dropped_off_by_ = 'Yes') AS b USING (type_filter)
QUALIFY row_number() OVER (PARTITION BY a.sheet, a.sheet_row ORDER BY distance_km, b.sheet, b.sheet_row) = 1
"""
