"""DuckDB reference queries for the first run of each job in :mod:`weighbridge.plans.feed`."""

from weighbridge import fields
from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    FEED_RECORDS,
    IS_DATED,
    NUMBER_COLUMNS,
    null_safe_sum,
    conform_sql,
    current,
)
from weighbridge.plans.summaries_sql import (
    COUNTY_SUMMARIES,
    IN_STATE_MSW_FRACTION,
    CLASSIFICATION_MATCHES_FAMILY,
    county_summaries,
    with_msw_metrics,
)

MODIFIED = "try_strptime(record ->> 'LastModifiedDate', '%Y-%m-%dT%H:%M:%S.%g%z')"

_ENTRIES = f"""
SELECT page_id, record_no, fetched_at, field_name, record ->> field_name AS content
FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM ({FEED_RECORDS}))
"""

SUBMITTED_RECORDS = f"""
SELECT page_id, record_no, fetched_at, try_cast(record ->> 'Id' AS BIGINT) AS id,
    record ->> '$.Facility__r.Solid_Waste_Facility_ID_Number__c' AS facility_id,
    record ->> 'Calendar_Year__c' AS year_text, record ->> 'Facility_Name__c' AS facility_name, {MODIFIED} AS modified,
    try_cast(record ->> 'Municipal_Solid_Waste__c' AS DOUBLE) AS percent_msw,
    try_cast(record ->> 'Combined_Total_of_Material_Recycled__c' AS DOUBLE) AS tons_recycled,
    try_cast(record ->> 'Municipal_Waste_In_State_in_Tons__c' AS DOUBLE) AS tons_landfilled,
    coalesce(list_sum([
        try_cast(json_extract_string(record, field) AS DOUBLE)
        FOR field IN json_keys(record) IF contains(field, '_County') OR field = 'Out_of_State__c'
    ]), 0) AS share_total
FROM ({FEED_RECORDS})
WHERE (record ->> 'Status__c') = 'Submitted' AND (record ->> '$.RecordType.Name') = 'Annual Report'
"""

INGEST_REPORT_PAGES = (
    f"SELECT * EXCLUDE (fetched_at, tons_landfilled) FROM ({SUBMITTED_RECORDS})"
)

REPORT_FIELD_CENSUS = f"""
SELECT field_name, count(*) AS records, count(content) AS filled, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, lower(field_name) IN (SELECT column_name FROM (DESCRIBE annual_reports)) AS known,
    CASE WHEN contains(field_name, '_County') OR field_name = 'Out_of_State__c'
        THEN replace(replace(field_name, '__c', ''), '_', ' ') END AS origin
FROM ({_ENTRIES})
GROUP BY field_name
"""

LABEL_FEED_MATERIALS = f"""
SELECT field_name,
    CASE words WHEN 'Paper' THEN 'Paper and Paperboard'
        WHEN 'BFS' THEN 'Biosolids, Food Processing Residuals, and Sewage Sludge'
        ELSE words END AS material,
    tons
FROM (
    SELECT field_name, coalesce(sum(try_cast(content AS DOUBLE)), 0) AS tons,
        (coalesce(nullif(regexp_extract(field_name, 'Total_(.+)_(recei|recycled)', 1), ''), field_name))
            .regexp_replace('_Materials$', '').replace('__c', '').replace('_', ' ')
            .replace(' CM', ' Compostable Material')
            .replace('SW Stream', 'Other Solid Waste Stream Materials')
            .replace('ICD', 'Industrial, Construction, and Demolition Materials') AS words
    FROM ({_ENTRIES})
    WHERE contains(field_name, 'Total_')
    GROUP BY field_name
)
"""

_TEXT_COLUMNS = "COLUMNS('^(status|calendar_year|classifications|facility_[a-z].*|are_materials.*)__c$')"
# The LEFT JOIN ... ON false never matches. It only exposes the export's column names for looking up change values.
_MERGE = f"""
target AS (SELECT DISTINCT ON (id) * FROM annual_reports),
latest AS (
    SELECT (record ->> 'Id')::BIGINT AS id, {MODIFIED} AS changed_at, record,
        map([lower(k) FOR k IN json_keys(record)], json_extract_string(record, '$.*')) AS cells
    FROM ({FEED_RECORDS})
    WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, page_id DESC, record_no DESC) = 1
),
judged AS (
    SELECT latest.*,
        CASE WHEN target.id IS NULL THEN 'inserted'
            WHEN lastmodifieddate IS NULL OR changed_at > lastmodifieddate THEN 'updated'
            ELSE 'stale' END AS action
    FROM latest LEFT JOIN target USING (id)
),
accepted AS (
    SELECT judged.id, changed_at AS lastmodifieddate, {{name: record ->> '$.RecordType.Name'}} AS recordtype,
        {{solid_waste_facility_id_number__c: record ->> '$.Facility__r.Solid_Waste_Facility_ID_Number__c'}}
            AS facility__r,
        cells[alias({_TEXT_COLUMNS})], try_cast(cells[alias({NUMBER_COLUMNS})] AS DOUBLE)
    FROM judged LEFT JOIN target ON false
    WHERE action != 'stale'
),
merged AS (FROM target ANTI JOIN accepted USING (id) UNION ALL BY NAME FROM accepted)
"""

UPSERT_REPORT_CHANGES = f"""
WITH {_MERGE}
SELECT id, coalesce(action, 'untouched') AS action, status, facility_id, year_text, modified,
    combined_total_of_material_recycled__c AS tons_recycled
FROM ({conform_sql("merged")}) LEFT JOIN judged USING (id)
"""

ADOPT_NEW_REPORT_FIELDS = f"""
WITH {_MERGE},
new_fields AS (
    SELECT DISTINCT field_name,
        CASE WHEN contains(field_name, '_county') THEN 'county'
            WHEN contains(field_name, 'total_') AND contains(field_name, '_recycled') THEN 'recycled'
            WHEN contains(field_name, 'total_') AND contains(field_name, '_recei') THEN 'composted' END AS kind
    FROM (
        SELECT lower(unnest(json_keys(record))) AS field_name FROM ({FEED_RECORDS})
        WHERE (record ->> 'Id') IS NOT NULL AND {MODIFIED} IS NOT NULL
    )
    WHERE kind IS NOT NULL AND field_name NOT IN (SELECT column_name FROM (DESCRIBE annual_reports))
),
figures AS (
    SELECT id, lower(name) AS field_name, try_cast(record ->> name AS DOUBLE) AS figure
    FROM (SELECT id, record, unnest(json_keys(record)) AS name FROM judged WHERE action != 'stale')
    WHERE json_type(record -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(figure)
)
SELECT field_name, family AS kind, year_text, count(figure) AS reports_filled,
    coalesce(sum(
        CASE WHEN family = 'county' THEN figure / 100 * {null_safe_sum(["msw_recycled", "msw_composted", "msw_digested"])}
            WHEN {CLASSIFICATION_MATCHES_FAMILY} THEN figure * {IN_STATE_MSW_FRACTION} END
    ), 0) AS tons,
    if(family = 'county', coalesce(sum(figure / 100 * msw_landfilled), 0), NULL) AS landfilled_tons
FROM ({with_msw_metrics(current("merged"))})
JOIN (SELECT field_name, kind AS family FROM new_fields) ON year_text IS NOT NULL
LEFT JOIN figures USING (id, field_name)
GROUP BY field_name, family, year_text
"""

REFRESH_COUNTY_SUMMARIES = f"""
WITH {_MERGE},
touched AS (
    SELECT calendar_year__c FROM accepted UNION SELECT calendar_year__c FROM target SEMI JOIN accepted USING (id)
)
SELECT year_text, name, coalesce(year_text IN (FROM touched), false) AS rewritten,
    b.county_wide_msw_diverted_total AS diverted_before, a.county_wide_msw_diverted_total AS diverted_after,
    b.county_wide_msw_landfilled AS landfilled_before, a.county_wide_msw_landfilled AS landfilled_after,
    b.county_wide_msw_recycling_rate AS rate_before, a.county_wide_msw_recycling_rate AS rate_after
FROM ({COUNTY_SUMMARIES}) AS b FULL JOIN ({county_summaries(current("merged"))}) AS a USING (year_text, name)
"""

_TONS = f"SELECT facility_id, data_year, id, {null_safe_sum(fields.DIVERSION_COLUMNS)} AS tons"
SYNC_FACILITY_TONNAGE = f"""
WITH {_MERGE}
SELECT facility_id, data_year,
    CASE WHEN b.id IS NULL THEN 'insert' WHEN a.id IS NULL THEN 'delete' ELSE 'update' END AS change,
    b.id AS old_report_id, a.id AS new_report_id, b.tons AS old_tons, a.tons AS new_tons
FROM ({_TONS} FROM ({CURRENT_REPORTS}) WHERE {IS_DATED}) AS b
FULL JOIN ({_TONS} FROM ({current("merged")}) WHERE {IS_DATED}) AS a USING (facility_id, data_year)
WHERE b.id IS DISTINCT FROM a.id OR abs(a.tons - b.tons) > 0.005
"""
