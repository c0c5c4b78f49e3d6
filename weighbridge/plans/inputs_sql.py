"""DuckDB SQL for the input views that the other queries build on."""

from collections.abc import Iterable

from weighbridge import fields

NUMBER_COLUMNS = "COLUMNS('^(total_|combined_total_|municipal_|annual_recycling_|out_of_state)|_county')"
SHARE_COLUMNS = "COLUMNS('_county|^out_of_state')"
COUNTY_COLUMNS = "COLUMNS('_county')"


def ratio(numerator: str, divisor: str) -> str:
    """Build a division expression where x/0 is infinity with the sign of x and undefined results are null."""
    quotient = f"if(({divisor}) = 0, ({numerator}) * 'inf'::DOUBLE, ({numerator}) / ({divisor}))"
    return f"nullif({quotient}, 'nan'::DOUBLE)"


def null_safe_sum(columns: Iterable[str]) -> str:
    """Build a row-wise sum of the given columns, treating nulls as zero."""
    return "(" + " + ".join(f"coalesce({column}, 0)" for column in columns) + ")"


def number(cell: str) -> str:
    """Build an expression that parses a worksheet cell as a finite decimal number, or null if invalid."""
    is_decimal = rf"regexp_full_match(trim({cell}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"if({is_decimal} AND isfinite(try_cast({cell} AS DOUBLE)), try_cast({cell} AS DOUBLE), NULL)"


def title_case(text: str) -> str:
    """Build an expression that title-cases text, treating any non-letter as a word boundary."""
    tokens = rf"regexp_extract_all({text}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def origin_name(column: str) -> str:
    """Build an expression that converts a share column's name to its display name."""
    county = title_case(f"replace(replace({column}, '__c', ''), '_', ' ')")
    return f"if({column} = 'out_of_state__c', 'Out of State', {county})"


def conform_sql(export: str) -> str:
    """Build a query that maps an export to the library's column names and replaces non-finite numbers with null."""
    return rf"""
    SELECT id, facility__r.solid_waste_facility_id_number__c AS facility_id, calendar_year__c AS year_text,
        status__c AS status, recordtype.name AS record_type, classifications__c AS classification,
        facility_name__c AS facility_name, facility_phone_number__c AS phone, facility_website__c AS website,
        are_materials_accepted_for_drop_off__c AS drop_off, lastmodifieddate AS modified,
        if(isfinite({NUMBER_COLUMNS}), {NUMBER_COLUMNS}, NULL),
        CASE WHEN regexp_full_match(calendar_year__c, '[[:space:]]*[+-]?\d{{1,9}}[[:space:]]*')
                THEN regexp_extract(calendar_year__c, '[+-]?\d+')::INTEGER
            WHEN calendar_year__c IS NOT NULL THEN -1 END AS data_year
    FROM {export}
    """


def submitted(export: str) -> str:
    """Build a query for the submitted annual reports in an export."""
    return f"""
    SELECT * EXCLUDE (status, record_type) FROM ({conform_sql(export)})
    WHERE status = 'Submitted' AND record_type = 'Annual Report'
    """


def current(export: str) -> str:
    """Build a query for the latest submitted report per facility and ``year_text`` in an export."""
    return f"""
    FROM ({submitted(export)})
    QUALIFY row_number() OVER (PARTITION BY facility_id, year_text ORDER BY modified DESC NULLS FIRST, id DESC) = 1
    """


def within_county(points_sql: str) -> str:
    """Build a query for the ``county_name`` of each distinct ``(x, y)`` inside a county, by brute-force ray casting."""
    return f"""
    SELECT x, y, {title_case("first(name ORDER BY objectid)")} AS county_name
    FROM (
        SELECT x, y, objectid, name
        FROM (SELECT DISTINCT x, y FROM ({points_sql}))
        JOIN (
            SELECT objectid, name, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
            FROM (
                SELECT objectid, name, unnest([[p FOR p IN r IF p.x + p.y IS NOT NULL] FOR r IN shape.rings]) AS ring
                FROM county_boundaries
            )
        ) ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
        GROUP BY ALL
        HAVING count(*) FILTER ((a.y > y) != (b.y > y) AND x < a.x + (y - a.y) / (b.y - a.y) * (b.x - a.x)) % 2 = 1
            AND NOT bool_or(
                (b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x) AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
            )
    )
    GROUP BY x, y
    """


IS_DATED = r"facility_id IS NOT NULL AND regexp_full_match(year_text, '\d{4}')"
SHORT_ID = "ltrim(facility_id[4:], '0')"
HANDLED_TONS = null_safe_sum(fields.HEADLINE_COLUMNS)
GALLONS = number("replace(gallons_of_used_oil_collected_f, ',', '')")

CONFORMED_RECORDS = conform_sql("annual_reports")
SUBMITTED_REPORTS = submitted("annual_reports")
CURRENT_REPORTS = current("annual_reports")
DATED_REPORTS = f"FROM ({CURRENT_REPORTS}) WHERE {IS_DATED}"

ALL_SITES = """
SELECT sheet, sheet_row, id_, facility_name, status, class, facility_type, address, city, phone_no_, website,
    accept_material_dropped_off_by_the_public AS accept_material_dropped_off_by_, latitude, longitude_ AS longitude,
    tons_of_material_diverted_from_landfills_last_year AS tons_of_material_diverted_from_,
    gallons_of_used_oil_collected_for_recycling_last_year AS gallons_of_used_oil_collected_f
FROM (
    SELECT 'facilities' AS sheet, * FROM facility_sheet
    UNION ALL BY NAME
    SELECT 'used_oil' AS sheet, type AS class, * FROM used_oil_sheet
)
"""
OPEN_SITES = f"FROM ({ALL_SITES}) WHERE status IN ('Open', 'OPEN')"
LOCATED_SITES = f"""
FROM (SELECT * REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude) FROM ({OPEN_SITES}))
WHERE latitude != 0 AND longitude != 0
"""
SITES_WITH_COUNTY = f"""
WITH located AS ({LOCATED_SITES})
SELECT located.*, county_name
FROM located
LEFT JOIN ({within_county("SELECT longitude AS x, latitude AS y FROM located")}) ON x = longitude AND y = latitude
"""

PAGES = """
SELECT page_id, fetched_at,
    CASE WHEN http_status = 200 AND json_valid(body) THEN
        if(json_type(body, '$.records') = 'ARRAY', json_extract(body, '$.records[*]'), NULL)
    END AS records
FROM (SELECT DISTINCT * FROM report_pages)
"""
FEED_RECORDS = f"""
SELECT page_id, fetched_at, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record
FROM ({PAGES})
"""
