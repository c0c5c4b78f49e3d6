"""Check each intermediate table of the publication against hand-computed rows for a small dataset."""

import pytest
from pytest import approx

from tests.builders import (
    GALLONS_COLUMN,
    parse_utc_timestamp,
    make_page,
    report,
    rows,
    make_site,
    write_tables,
)
from weighbridge.plans import steps


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    values = {
        "tons": (40, 10, 10, 10),
        "msw": 50,
        "ash": 75,
        "out_of_state": 25,
        "contamination": 25,
        "glass": 3,
    }
    return write_tables(
        tmp_path_factory.mktemp("steps"),
        annual_reports=[
            report("SW001", id=1, name="Old", **values),
            report(
                "SW001",
                "tbd",
                "2026-03-01",
                id=2,
                name="New",
                recycled=0,
                classification="Composts",
            ),
            report(
                "SW002",
                None,
                id=3,
                recycled=float("nan"),
                classification="Recycling Facility Non-Permitted",
            ),
            report("SW003", id=4, status="Draft"),
        ],
        report_pages=[make_page(1, report(), {"lastmodifieddate": "soon"})],
        facility_sheet=[
            make_site(
                2,
                "1",
                facility_name="Sheet",
                phone_no_="sheet",
                facility_type="Recycling Facility - MRF",
            ),
            make_site(3, "2", at=(0, 40)),
            make_site(4, "3", status="Closed"),
        ],
        used_oil_sheet=[make_site(5, "U1", at=(-111, 45), **{GALLONS_COLUMN: "1,200"})],
    )


# (step, columns to compare, expected rows). Rows whose last selected column is null or zero are excluded.
EXPECTED = [
    (
        steps.conform_report_columns,
        "id status",
        [(1, "Submitted"), (2, "Submitted"), (3, "Submitted"), (4, "Draft")],
    ),
    (
        steps.extract_facility_id,
        "id facility_id",
        [(1, "SW001"), (2, "SW001"), (3, "SW002")],
    ),
    (steps.short_facility_id, "facility_id id_", [("SW001", "1"), ("SW002", "2")]),
    (
        steps.parse_data_year,
        "year_text data_year reports",
        [(None, None, 1), ("2025", 2025, 1), ("tbd", -1, 1)],
    ),
    (
        steps.parse_modified_timestamp,
        "modified record_no",
        [(None, 2), (parse_utc_timestamp("2026-02-01"), 1)],
    ),
    (
        steps.missing_value_rules,
        "tons_read tons_summed tons_shown id",
        [(None, 0, None, 3), (None, 0, None, 4), (0, 0, None, 2), (40, 40, 40, 1)],
    ),
    (steps.filter_classification, "id", [(1,), (3,)]),
    (steps.drop_null_year_facilities, "id", [(1,), (2,)]),
    (steps.in_state_msw_tonnage, "id tons_recycled tons_received", [(1, 15, 20)]),
    (
        steps.diversion_rate,
        "id msw_diverted msw_landfilled msw_recycling_rate",
        [(1, 30, 10, 75)],
    ),
    (
        steps.county_display_name,
        "name reports",
        [("Ash County", 1), ("Out of State", 1)],
    ),
    (
        steps.material_label,
        "material reports",
        [("Combined Total of Material Recycled", 1), ("Glass", 1)],
    ),
    (
        steps.filter_in_state_counties,
        "name county_wide_msw_recycled",
        [("Ash County", 15)],
    ),
    (
        steps.join_county_geometry,
        "year_text name vertex_count",
        [("2025", "Ash County", 5), ("tbd", "Ash County", 5)],
    ),
    (
        steps.add_placeholder_geometry,
        "shape_x shape_y shape_srid",
        [(12_495_000, 5_188_000, 4326)] * 2,
    ),
    (
        steps.attach_latest_facility_info,
        "reported_name facility_name",
        [("New", "New"), ("Old", "New")],
    ),
    (
        steps.filter_reporting_year,
        "facility_name tons_of_material_diverted_from_ data_year",
        [("New", 60, 2025)],
    ),
    (steps.filter_open_facilities, "sheet_row", [(2,), (3,), (5,)]),
    (steps.filter_has_coordinates, "sheet_row", [(2,), (5,)]),
    (
        steps.points_from_xy,
        "shape_x shape_y shape_srid",
        [(-111.5, 40.5, 4326), (-111, 45, 4326)],
    ),
    (
        steps.reproject_geometries,
        "longitude latitude",
        [approx((-111.5, 40.5)), approx((-111, 45))],
    ),
    (steps.title_case_county, "sites county_name", [(0, "Big Elm"), (1, "Ash")]),
    (steps.facility_type_filter, "sheet_row type_filter", [(2, "Recycling Facility")]),
    (
        steps.join_registry_tonnage,
        "tons_recycled_at_recycle_fac id_",
        [(None, "U1"), (40, "1")],
    ),
    (steps.overlay_facility_attributes, "facility_name phone_no_", [("New", "sheet")]),
    (
        steps.finalize_facility_types,
        "last_updated gallons_of_used_oil_collected_f",
        [(parse_utc_timestamp("2026-07-01"), 1200)],
    ),
    (steps.project_to_target_schema, "county_name id_", [(None, "U1"), ("Ash", "1")]),
]


@pytest.mark.parametrize(
    ("step", "columns", "expected"),
    EXPECTED,
    ids=[step.__name__ for step, *_ in EXPECTED],
)
def test_step_returns_expected_rows(spark, folder, step, columns, expected):
    assert [
        row for row in rows(step(spark, folder), *columns.split()) if row[-1]
    ] == expected
