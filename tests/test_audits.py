"""Test the report, registry and feed audits against hand-calculated expected values."""

from math import inf

from pytest import approx

from tests.builders import parse_utc_timestamp, make_page, report, rows, make_site
from weighbridge import fields
from weighbridge.plans import feed, history, publication, quality, validation
from weighbridge.sources.store import Store


def test_year_over_year_matches_renamed_facilities_and_ignores_older_years(spark, data):
    tonnages = [
        ("A", "2021", 9),
        ("A", "2024", 0),
        ("A", "2025", 5),
        ("B", "2024", 8),
        ("C", "2024", 8),
        ("C", "2025", 6),
    ]
    data_dir = data(
        annual_reports=[
            report(facility_id, year, recycled=tons, name=year)
            for facility_id, year, tons in tonnages
        ]
    )
    expected = [("A", 5, 0, 5, inf), ("B", None, 8, None, None), ("C", 6, 8, -2, -25)]
    history_df = validation.year_over_year_history(spark, data_dir).filter(
        "metric = 'msw_recycled'"
    )
    assert rows(history_df) == [
        (facility_id, 2025, "msw_recycled", *values)
        for facility_id, *values in expected
    ]
    columns = (
        f"msw_recycled_{suffix}" for suffix in ("2025", "2024", "diff", "pct_change")
    )
    assert (
        rows(validation.year_over_year(spark, data_dir), "facility_id", *columns)
        == expected
    )


def test_new_feed_fields_are_detected_and_labelled(spark, data):
    first_page = make_page(1, {"total_bfs_received__c": 2})
    extended_record = {
        "total_bfs_received__c": None,
        "new_county__c": 5,
        "total_cork_materials_recycled__c": 3,
    }
    second_page = make_page(2, extended_record, fetched="2026-08-01")
    data_dir = data(report_pages=[first_page, first_page, second_page])
    july = parse_utc_timestamp("2026-07-01")
    august = parse_utc_timestamp("2026-08-01")
    assert rows(feed.report_field_census(spark, data_dir)) == [
        ("New_County__c", 1, 1, august, august, False, "New County"),
        ("Total_BFS_received__c", 2, 1, july, august, True, None),
        ("Total_Cork_Materials_Recycled__c", 1, 1, august, august, False, None),
    ]
    assert rows(feed.label_feed_materials(spark, data_dir), "material", "tons") == [
        ("Biosolids, Food Processing Residuals, and Sewage Sludge", 2),
        ("Total Cork Materials Recycled", 3),
    ]


def test_identity_periods_span_missing_years_and_restart_when_name_reverts(spark, data):
    names_by_year = {
        "2019": "Old",
        "2021": "Old",
        "2022": None,
        "2023": None,
        "2024": "Old",
    }
    data_dir = data(
        annual_reports=[
            report(year=year, name=name) for year, name in names_by_year.items()
        ]
    )
    periods_df = history.facility_identity_history(spark, data_dir).drop(
        "facility_id", "classification"
    )
    assert rows(periods_df) == [
        (1, "Old", 2019, 2021, 2),
        (2, None, 2022, 2023, 2),
        (3, "Old", 2024, 2024, 1),
    ]


def test_timeliness_uses_earliest_filing(spark, data):
    reports = [
        report("A", modified="2026-01-11", classification="Composts"),
        report("A", modified="2026-07-01"),
        *[report("B", modified="2026-04-01")] * 2,
        report("C", modified=None, classification=None),
    ]
    assert rows(history.filing_timeliness(spark, data(annual_reports=reports))) == [
        (2025, None, 1, 0, 0, 0, 0, None),
        (2025, "Recycling", 2, 1, 2, 2, 1, 50),
    ]


def test_material_reconciliation_flags_mismatches_beyond_rounding_tolerance(
    spark, data
):
    reports = [
        report("A", recycled=10.004, paper=10),
        report(None, None, recycled=10, paper=7, glass=0, total_food_received_c__c=2),
    ]
    assert rows(
        quality.material_total_reconciliation(spark, data(annual_reports=reports)).drop(
            "report_id"
        )
    ) == [
        (None, None, "composted", 0, 2, -2, 1),
        (None, None, "recycled", 10, 7, 3, 2),
    ]


def test_allocation_balance_reports_under_and_over_allocated_tons(spark, data):
    reports = [
        report("A", landfilled=100, ash=50, out_of_state=25),
        report("B", landfilled=10, ash=150),
        report("C", landfilled=200, ash=99.5),
        report("D", ash=1),
    ]
    balance_df = quality.allocation_balance(spark, data(annual_reports=reports)).filter(
        "measure > 'msw_e'"
    )
    assert rows(balance_df) == [
        (2025, "msw_landfilled", 310, approx(289), 26, 5, 2),
        (2025, "msw_recycled", 0, 0, 0, 0, 0),
    ]


def test_column_profile_compares_only_consecutive_years(spark, data):
    reports = [
        report(facility_id, recycled=tons)
        for facility_id, tons in zip("ABCD", (0, -3, 9, inf))
    ]
    data_dir = data(
        annual_reports=[*reports, report(year="2024"), report(year="2022", recycled=1)]
    )
    profile_df = quality.report_column_profile(spark, data_dir).filter(
        f"column_name = '{fields.TONS_RECYCLED}'"
    )
    assert rows(profile_df.drop("column_name")) == [
        (2022, 1, 0, 0, 0, 1, 1, 1, 0, None),
        (2024, 1, 1, 0, 0, None, None, None, 1, None),
        (2025, 4, 1, 1, 1, -3, 9, 2, 0.25, 1),
    ]


def test_closed_facility_audit_reports_unvalidated_tonnage(spark, data):
    reports = [report(facility_id, None) for facility_id in "AB"] + [report("C", "")]
    reports += [
        report("A", year, tons=(10, None, 2, 4), msw=50)
        for year in ("2024", "2025", " 2025")
    ]
    closed_at = parse_utc_timestamp("2026-02-01")
    assert rows(quality.closed_facility_audit(spark, data(annual_reports=reports))) == [
        ("A", closed_at, 3, 2025, 20),
        ("B", closed_at, 0, None, 0),
    ]


def test_load_audit_counts_rows_and_reload_overwrites_table(spark, data, output):
    data_dir = data(
        annual_reports=[report(recycled=4), report(year=" 2025")],
        facility_sheet=[make_site(2, "9"), make_site(3)],
    )
    assert dict(rows(publication.load_audit(spark, data_dir))) == {
        "facilities": 2,
        "counties": 10,
        "materials_recycled": 26,
        "materials_composted": 26,
        "statewide": 1,
    }
    publication.truncate_and_load(spark, data_dir, output)
    updated_data_dir = data(
        annual_reports=[report(recycled=4)], facility_sheet=[make_site(5, "1")]
    )
    assert rows(publication.truncate_and_load(spark, updated_data_dir, output)) == [
        ("facilities", 1, 4)
    ]
    assert rows(Store(spark, output).table("facilities").read(), "id_") == [("1",)]
