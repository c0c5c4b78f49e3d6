"""Test the dashboard tables against hand-calculated expected values."""

from math import inf
from random import Random

from pytest import approx

from tests.builders import (
    DROP_OFF_COLUMN,
    GALLONS_COLUMN,
    make_box_ring,
    make_boundary,
    report,
    rows,
    make_site,
)
from tests.comparison import assert_same_rows, run_sql
from weighbridge.plans import (
    dashboards,
    dashboards_sql,
    publication,
    summaries,
    used_oil,
)

ASH = "Ash County"
ELM = "Big Elm County"
OUTSIDE = "Out of State"


def test_county_map_layer_left_joins_shapes_on_exact_name(spark, data):
    shapes = [
        make_boundary(
            1, ASH, make_box_ring(-112, 40, -111, 41), make_box_ring(-110, 42, -109, 43)
        ),
        make_boundary(2, ASH),
        make_boundary(3, ELM.upper(), make_box_ring(0, 0, 1, 1)),
    ]
    data_dir = data(
        annual_reports=[report(recycled=6, ash=50)], county_display_shapes=shapes
    )
    unmatched_tons = {ELM: 0, OUTSIDE: 0, "Statewide": 3, "Yew County": 0}
    columns = [
        "name",
        "objectid",
        "county_wide_msw_recycled",
        "vertex_count",
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
    ]
    assert rows(publication.county_map_layer(spark, data_dir), *columns) == [
        (ASH, 1, 3, 10, -112, 40, -109, 43),
        (ASH, 2, 3, *[None] * 5),
        *((name, None, tons, *[None] * 5) for name, tons in unmatched_tons.items()),
    ]


def test_allocation_uses_reported_shares_and_preserves_nulls(spark, data):
    reports = [
        report(tons=(40, None, 8, 20), msw=50, ash=150, elm=0, out_of_state=25),
        report(year=None, ash=100),
    ]
    allocated_df = summaries.allocate_to_counties(spark, data(annual_reports=reports))
    assert [row[4:] for row in rows(allocated_df)] == [
        (ASH, 150, 30, None, 6, 30, 36),
        (OUTSIDE, 25, 5, None, 1, 5, 6),
    ]


def test_material_rates_combine_recycling_classes_and_divide_by_reported_total(
    spark, data
):
    reports = [
        report("A", recycled=100, glass=40, msw=50, out_of_state=50),
        report(
            "B",
            recycled=75,
            glass=10,
            classification="Recycling Facility Non-Permitted",
        ),
        report("C", glass=-3, classification="Class 1"),
        report("D", glass=9, classification=None),
    ]
    rates_df = summaries.material_rates(spark, data(annual_reports=reports))
    assert rates_df.count() == 2 * 26
    assert rows(
        rates_df.filter("material IN ('Glass', 'Metal')"),
        "classification",
        "material",
        "amount",
        "percent",
    ) == [
        ("Class 1", "Glass", -3, -inf),
        ("Class 1", "Metal", 0, None),
        ("Recycling", "Glass", 20, 0.2),
        ("Recycling", "Metal", 0, 0),
    ]


def test_county_materials_count_only_qualifying_reports(spark, data):
    reports = [
        report("A", glass=40, paper=0, msw=50, ash=50, out_of_state=50),
        report("B", glass=99, msw=None, ash=100),
        report(
            "C", glass=7, total_food_received_c__c=8, elm=25, classification="Composts"
        ),
        report("D", " 2025", glass=1, ash=100),
    ]
    assert rows(
        summaries.county_material_tonnage(spark, data(annual_reports=reports))
    ) == [
        (2025, ASH, "recycled", "Glass", 2, 10),
        (2025, ELM, "composted", "Food", 1, 2),
    ]


def test_waste_flow_destination_uses_first_listed_site_or_defaults_to_unknown(
    spark, data
):
    data_dir = data(
        annual_reports=[
            report("SW01", recycled=20, landfilled=40, ash=50, elm=50),
            report("SW02", recycled=10, ash=100),
            report("SW03", out_of_state=100),
        ],
        facility_sheet=[make_site(3, "1"), make_site(2, "1", at=(-110.5, 40.5))],
        used_oil_sheet=[make_site(2, "2")],
    )
    assert rows(dashboards.county_waste_flows(spark, data_dir)) == [
        (2025, ASH, "Big Elm", 1, 10, 20, 0.75),
        (2025, ASH, "Unknown", 1, 10, 0, 0.25),
        (2025, ELM, "Big Elm", 1, 10, 20, 1),
        (2025, OUTSIDE, "Unknown", 1, 0, 0, None),
    ]


def test_top_facilities_tie_at_six_decimals_and_share_total_includes_lower_ranks(
    spark, data
):
    tons_by_facility = {
        "A": 10,
        "B": 10 + 1e-8,
        "C": 40,
        "D": 20,
        "E": 15,
        "F": 5,
        "G": -50,
    }
    data_dir = data(
        annual_reports=[
            report(facility_id, recycled=tons, ash=100)
            for facility_id, tons in tons_by_facility.items()
        ]
    )
    top_facilities = rows(
        dashboards.top_facilities_per_county(spark, data_dir),
        "place",
        "facility_id",
        "cumulative_share",
    )
    assert top_facilities == [
        (rank, facility_id, approx(share))
        for rank, facility_id, share in zip(
            range(1, 6), "CDEAB", (0.4, 0.6, 0.75, 0.85, 0.95)
        )
    ]


def test_change_drivers_include_added_and_removed_facilities(spark, data):
    tonnages = [
        ("new", "2025", 30),
        ("gone", "2024", 30),
        ("grown", "2024", 5),
        ("grown", "2025", 45),
    ]
    tonnages += [("steady", "2024", 9), ("steady", "2025", 9 + 1e-8)]
    data_dir = data(
        annual_reports=[
            report(facility_id, year, landfilled=tons, ash=100)
            for facility_id, year, tons in tonnages
        ]
    )
    assert rows(dashboards.county_change_drivers(spark, data_dir)) == [
        (ASH, "msw_landfilled", 1, "grown", 45, 5, 40, approx(0.4)),
        (ASH, "msw_landfilled", 2, "gone", 0, 30, -30, approx(0.3)),
        (ASH, "msw_landfilled", 3, "new", 30, 0, 30, approx(0.3)),
    ]


def test_rate_trends_weight_by_tonnage_and_respect_year_gaps(spark, data):
    tons_by_year = {"2022": (1, 9), "2024": (60, 30), "2025": (0, 10), "2026": (5, 5)}
    reports = [
        report(year=year, recycled=recycled, landfilled=landfilled, ash=100)
        for year, (recycled, landfilled) in tons_by_year.items()
    ]
    assert rows(
        dashboards.county_rate_trends(spark, data(annual_reports=reports)).filter(
            "name < 'C'"
        )
    ) == [
        (ASH, 2022, 10, 1, None, 10),
        (ASH, 2024, approx(200 / 3), 1, None, 61),
        (ASH, 2025, 0, 1, 1, 60),
        (ELM, 2022, 0, 2, None, None),
        (ELM, 2024, 0, 2, None, None),
        (ELM, 2025, 0, 1, 2, None),
    ]


def test_cube_distinguishes_null_classification_from_subtotal(spark, data):
    reports = [
        report("A", recycled=10, ash=50, elm=50, classification=None),
        report("A", "2024", landfilled=30, ash=100),
        report("B", out_of_state=100),
    ]
    cube_df = dashboards.diversion_cube(spark, data(annual_reports=reports))
    assert rows(cube_df.filter("rolled_up >= 5")) == [
        (5, None, None, None, 1, 10, 0, 100),
        (5, None, "Recycling", None, 2, 0, 30, 0),
        (6, None, None, ASH, 1, 5, 30, approx(100 / 7)),
        (6, None, None, ELM, 1, 5, 0, 100),
        (6, None, None, OUTSIDE, 1, 0, 0, None),
        (7, None, None, None, 2, 10, 30, 25),
    ]


def test_cube_counts_distinct_facilities_across_refilings_classes_and_origins(
    spark, data
):
    choice = Random(3).choice
    reports = [
        report(
            choice([None, "", *(f"SW{n}" for n in range(40))]),
            choice(
                ["2021", "2022", "2023", "2024", "2025", " 2025", "0025", "25", None]
            ),
            tons=[choice([None, 0, -8, 40]) for _ in range(4)],
            classification=choice([None, "", "Recycling", "recycling", "Composts"]),
            **{
                origin: choice([None, 0, 25, 50])
                for origin in ("ash", "elm", "out_of_state")
            },
        )
        for _ in range(500)
    ]
    data_dir = data(annual_reports=reports + reports[::7])
    expected = run_sql(dashboards_sql.DIVERSION_CUBE, data_dir)
    assert_same_rows(dashboards.diversion_cube(spark, data_dir).toArrow(), expected)


def test_used_oil_median_interpolates_for_even_count(spark, data):
    sites = [
        make_site(row_number, **{GALLONS_COLUMN: gallons})
        for row_number, gallons in enumerate(["0", " 1,000", "10", "30", "lots"])
    ]
    data_dir = data(
        used_oil_sheet=[*sites, make_site(9, at=(9, 9), **{DROP_OFF_COLUMN: "Yes"})]
    )
    assert rows(used_oil.used_oil_by_county(spark, data_dir)) == [
        ("Ash", 5, 4, 0, 1040, 20, 1),
        ("Unknown", 1, 0, 1, 0, None, 0),
    ]
