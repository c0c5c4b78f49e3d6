"""DuckDB SQL for the results of :mod:`weighbridge.plans.summaries`."""

from weighbridge import fields
from weighbridge.plans.inputs_sql import (
    CURRENT_REPORTS,
    DATED_REPORTS,
    SHARE_COLUMNS,
    SHORT_ID,
    null_safe_sum,
    origin_name,
    ratio,
)
from weighbridge.plans.reports_sql import latest_facility_info_sql

# Dashboard labels in report form order, with each family's total first.
_MATERIAL_LABELS = {
    fields.RECYCLED: (
        "Combined Total of Material Recycled",
        "Paper and Paperboard",
        "Plastic",
        "Glass",
        "Metal",
        "Rubber",
        "Leather",
        "Textile",
        "Wood",
        "Tires",
        "Electronics",
        "Industrial, Construction, and Demolition Materials",
        "Other Solid Waste Stream Materials",
    ),
    fields.COMPOSTED: (
        "Total Material Received Compost",
        "Paper and Paperboard",
        "Plastic",
        "Rubber",
        "Leather",
        "Textile",
        "Wood",
        "Yard Trimmings",
        "Food",
        "Agricultural Organics",
        "Biosolids, Food Processing Residuals, and Sewage Sludge",
        "Drywall",
        "Other Compostable Material",
    ),
}
_MATERIAL_STRUCTS = ", ".join(
    f"{{family: '{family.name}', material: '{label}', material_column: '{column}', tons: {column}, "
    f"stated: {family.total_column}, is_total: {column == family.total_column}}}"
    for family, labels in _MATERIAL_LABELS.items()
    for label, column in zip(
        labels, (family.total_column, *family.material_columns), strict=True
    )
)
CLASSIFICATION_MATCHES_FAMILY = """
CASE family WHEN 'recycled' THEN classification IN ('Recycling', 'Recycling Facility Non-Permitted')
    ELSE classification = 'Composts' END
"""
IN_STATE_MSW_FRACTION = "(100 - coalesce(out_of_state__c, 0)) / 100 * coalesce(municipal_solid_waste__c, 0) / 100"


def unpivot_materials(reports: str) -> str:
    """Build SQL that unpivots each report to one row per material column, including the reported totals."""
    return (
        f"SELECT *, unnest([{_MATERIAL_STRUCTS}], recursive := true) FROM ({reports})"
    )


def unpivot_origins(reports: str) -> str:
    """Build SQL that unpivots each report to one row per share column, with the origin's ``name`` and ``share``."""
    return f"""
    WITH shares AS (FROM ({reports}) UNPIVOT INCLUDE NULLS (share FOR share_column IN ({SHARE_COLUMNS})))
    FROM shares
    JOIN (SELECT share_column, {origin_name("share_column")} AS name FROM shares GROUP BY 1) USING (share_column)
    """


def with_msw_metrics(reports: str) -> str:
    """Build SQL that adds the four municipal solid waste (MSW) measures and the recycling rate to each report."""
    diverted = "msw_recycled + msw_composted + msw_digested"
    return f"""
    SELECT *, municipal_solid_waste__c / 100 * combined_total_of_material_recycled__c AS msw_recycled,
        municipal_solid_waste__c / 100 * total_materials_sent_to_composting__c AS msw_composted,
        municipal_solid_waste__c / 100 * total_material_managed_by_adc__c AS msw_digested,
        municipal_waste_in_state_in_tons__c AS msw_landfilled,
        {ratio(diverted, f"{diverted} + msw_landfilled")} * 100 AS msw_recycling_rate
    FROM ({reports})
    """


def tons_diverted(current_reports: str) -> str:
    """Build SQL for the tons diverted per facility and year, excluding reports without a facility name."""
    return f"""
    SELECT facility_id, year_text, data_year, {SHORT_ID} AS id_,
        nullif({null_safe_sum(fields.DIVERSION_COLUMNS)}, 0) AS tons_of_material_diverted_from_,
        nullif(combined_total_of_material_recycled__c, 0) AS tons_recycled_at_recycle_fac
    FROM ({current_reports})
    WHERE facility_id IS NOT NULL AND year_text IS NOT NULL AND facility_name IS NOT NULL
    """


def with_latest_info(query: str, current_reports: str) -> str:
    """Build SQL that joins each row of ``query`` to the latest contact details of every facility with its short id."""
    return f"""
    SELECT own.*, info.facility_id AS info_facility_id, facility_name, phone_no_, website,
        accept_material_dropped_off_by_
    FROM ({query}) AS own JOIN ({latest_facility_info_sql(current_reports)}) AS info USING (id_)
    """


def county_summaries(current_reports: str) -> str:
    """Build SQL that aggregates the given current reports by year and county, with a statewide rollup."""
    diverted = "county_wide_msw_diverted_total"
    return f"""
    SELECT year_text, data_year, coalesce(name, 'Statewide') AS name,
        coalesce(sum(share / 100 * msw_recycled), 0) AS county_wide_msw_recycled,
        coalesce(sum(share / 100 * msw_composted), 0) AS county_wide_msw_composted,
        coalesce(sum(share / 100 * msw_digested), 0) AS county_wide_msw_digested,
        coalesce(sum(share / 100 * msw_landfilled), 0) AS county_wide_msw_landfilled,
        county_wide_msw_recycled + county_wide_msw_composted + county_wide_msw_digested AS {diverted},
        coalesce({ratio(diverted, f"{diverted} + county_wide_msw_landfilled")}, 0) * 100
            AS county_wide_msw_recycling_rate
    FROM ({unpivot_origins(with_msw_metrics(current_reports))})
    WHERE year_text IS NOT NULL
    GROUP BY year_text, data_year, ROLLUP (name)
    """


def statewide_metrics_sql(current_reports: str) -> str:
    """Build SQL that aggregates the given current reports into yearly in-state totals."""
    diverted = "statewide_msw_diverted_total"
    return f"""
    SELECT data_year, sum(county_wide_msw_recycled) AS statewide_msw_recycled,
        sum(county_wide_msw_composted) AS statewide_msw_composted,
        sum(county_wide_msw_digested) AS statewide_msw_digested,
        sum(county_wide_msw_landfilled) AS statewide_msw_landfilled,
        sum(county_wide_msw_diverted_total) AS {diverted},
        {ratio(diverted, f"{diverted} + statewide_msw_landfilled")} * 100 AS statewide_msw_recycling_rate
    FROM ({county_summaries(current_reports)})
    WHERE name NOT IN ('Out of State', 'Statewide')
    GROUP BY data_year
    """


RECOVERY_TONS = f"""
SELECT *, combined_total_of_material_recycled__c * (100 - out_of_state__c) / 100 * municipal_solid_waste__c / 100
        AS recycled,
    {ratio("recycled", "(100 - annual_recycling_contamination_rate__c) / 100")} AS received
FROM ({CURRENT_REPORTS})
"""


def recovery_rates_sql(group_keys: str) -> str:
    """Build SQL for the uncontaminated share of recycling in the current reports, grouped by ``group_keys``."""
    return f"""
    SELECT {group_keys}, coalesce(sum(recycled), 0) AS tons_recycled,
        nullif(coalesce(sum(received), 0), 'nan'::DOUBLE) AS tons_received,
        tons_recycled / nullif(tons_received, 0) * 100 AS annual_recycling_uncontaminated_rate
    FROM ({RECOVERY_TONS})
    WHERE year_text IS NOT NULL
    GROUP BY {group_keys}
    """


FACILITY_METRICS = f"""
SELECT id AS report_id, facility_id AS id, facility_name AS name, year_text, data_year, COLUMNS('^msw_')
FROM ({with_msw_metrics(CURRENT_REPORTS)})
WHERE year_text IS NOT NULL
"""

FACILITY_TONS_DIVERTED = tons_diverted(CURRENT_REPORTS)
FACILITY_SUMMARIES = with_latest_info(FACILITY_TONS_DIVERTED, CURRENT_REPORTS)
COUNTY_SUMMARIES = county_summaries(CURRENT_REPORTS)
STATEWIDE_METRICS = statewide_metrics_sql(CURRENT_REPORTS)
RECOVERY_RATES = recovery_rates_sql("year_text, data_year")

ALLOCATE_TO_COUNTIES = f"""
SELECT *, {null_safe_sum(["msw_recycled", "msw_composted", "msw_digested"])} AS msw_diverted
FROM (
    SELECT id AS report_id, facility_id, year_text, data_year, name, share, share / 100 * COLUMNS('^msw_.*ed$')
    FROM ({unpivot_origins(with_msw_metrics(CURRENT_REPORTS))})
    WHERE year_text IS NOT NULL AND share != 0
)
"""

MATERIAL_RATES = f"""
SELECT year_text, data_year,
    if(classification = 'Recycling Facility Non-Permitted', 'Recycling', classification) AS classification,
    family, material, sum({IN_STATE_MSW_FRACTION} * coalesce(tons, 0)) AS amount,
    {ratio("amount", f"sum({IN_STATE_MSW_FRACTION} * coalesce(stated, 0))")} AS percent
FROM ({unpivot_materials(CURRENT_REPORTS)})
WHERE year_text IS NOT NULL AND classification IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

COUNTY_MATERIAL_TONNAGE = f"""
SELECT data_year, name AS county, family, material, count(*) AS facilities,
    sum(share / 100 * coalesce(municipal_solid_waste__c, 0) / 100 * tons) AS amount
FROM ({unpivot_materials(f"FROM ({unpivot_origins(DATED_REPORTS)}) WHERE share != 0 AND name != 'Out of State'")})
WHERE {CLASSIFICATION_MATCHES_FAMILY} AND NOT is_total AND tons != 0
GROUP BY ALL
"""
