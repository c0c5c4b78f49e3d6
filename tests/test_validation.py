import csv
from datetime import date
from math import inf
from pathlib import Path

import pytest
from pytest import approx

from tests.builders import report, rows
from weighbridge.functions.measures import MEASURES
from weighbridge.plans import steps, validation
from weighbridge.sources.store import Store

PERCENT_CHANGES = [f"{measure}_pct_change" for measure in MEASURES]
TWO_YEAR_REPORTS = [
    report("SW01", "2022", tons=(10, 0, 10, 80), msw=10, ash=80),
    report("SW01", "2023", tons=(5, 0, 0, 90), ash=40),
    report("SW03", "2022", tons=(20, 50, 0, 30), elm=100),
    report("SW03", "2023", tons=(10, 60, 0, 90), elm=100),
]


def test_facility_year_over_year_includes_percentage_columns(spark, data):
    changes_df = validation.facility_year_over_year(
        spark, data(annual_reports=TWO_YEAR_REPORTS), 2023
    )
    assert rows(
        changes_df,
        "id",
        *PERCENT_CHANGES,
        "percent_msw_pct_change",
        "Ash_County_pct_change",
    ) == [
        ("SW01", 400, None, -100, 12.5, 900, -50),
        ("SW03", -50, 20, None, 200, 0, None),
    ]
    assert changes_df.columns[3:7] == [
        f"msw_recycled_{suffix}" for suffix in ("pct_change", 2023, 2022, "diff")
    ]


def test_metrics_are_joined_to_reported_percentages(spark, data):
    joined_df = steps.join_metrics_to_reports(
        spark, data(annual_reports=TWO_YEAR_REPORTS[:1])
    )
    assert rows(
        joined_df, "id", "msw_recycled", "classification", "percent_msw", "Ash_County"
    ) == [("SW01", 1, "Recycling", 10, 80)]


def test_county_and_state_year_over_year_compare_totals(spark, data):
    data_dir = data(annual_reports=TWO_YEAR_REPORTS)
    elm_df = validation.county_year_over_year(spark, data_dir, 2023).filter(
        "name = 'Big Elm County'"
    )
    assert rows(elm_df, *(f"county_wide_{column}" for column in PERCENT_CHANGES)) == [
        (-50, 20, None, 200)
    ]
    state_df = validation.state_year_over_year(spark, data_dir, 2023)
    assert rows(
        state_df,
        "name",
        "statewide_msw_diverted_total_2022",
        "statewide_msw_diverted_total_2023",
    ) == [("Statewide", approx(71.6), 72)]


def test_pct_change_from_zero_is_infinite_and_renamed_facility_gets_separate_row(
    spark, data
):
    records = [
        report("A", "2024", recycled=0),
        report("A", "2025", recycled=5),
        report("B", "2024", recycled=1, name="Before"),
        report("B", "2025", recycled=2, name="Later"),
    ]
    changes_df = validation.facility_year_over_year(spark, data(annual_reports=records))
    assert rows(
        changes_df,
        "name",
        "msw_recycled_2024",
        "msw_recycled_2025",
        "msw_recycled_pct_change",
    ) == [
        ("Before", 1, None, None),
        ("Facility A", 0, 5, inf),
        ("Later", None, 2, None),
    ]


@pytest.mark.parametrize(
    "job", [validation.county_year_over_year, validation.state_year_over_year]
)
@pytest.mark.parametrize(
    ("filed", "missing"), [("2025", 2024), ("2024", 2025), ("2020", 2025)]
)
def test_error_reports_latest_missing_year(spark, data, job, filed, missing):
    with pytest.raises(ValueError, match=str(missing)):
        job(spark, data(annual_reports=[report(year=filed)]))


def test_closed_facilities_are_excluded_but_count_toward_statewide_totals(spark, data):
    out_of_state_report = report("X", "2023", landfilled=7, out_of_state=100)
    data_dir = data(
        annual_reports=[*TWO_YEAR_REPORTS, report("SW03", None), out_of_state_report]
    )
    result_df = validation.validation_report(spark, data_dir, date(2024, 4, 1))
    landfilled = dict(rows(result_df, "name", "msw_landfilled_2023"))
    assert "Facility SW03" not in landfilled
    assert (
        landfilled["Statewide"],
        landfilled["Statewide including out-of-state materials"],
    ) == (126, 133)
    assert result_df.columns[:4] == [
        "id",
        "name",
        "classification",
        "msw_recycling_rate_pct_change",
    ]
    assert result_df.columns[-1] == "msw_diverted_total_diff"


def test_validation_report_is_exported_as_standard_csv(spark, data, output):
    name = ' The "Pit",\nInc. '
    data_dir = data(
        annual_reports=[
            report(year="2024", name=name, recycled=0),
            report(name=name, recycled=5),
        ]
    )
    exported_df = validation.export_validation_csv(
        spark, data_dir, output, date(2026, 5, 1)
    )
    assert rows(exported_df) == rows(
        validation.validation_report(spark, data_dir, date(2026, 5, 1))
    )
    csv_rows = []
    for path in Path(output).glob("validation_2026-05-01/*/*.csv"):
        with path.open(newline="") as file:
            csv_rows += csv.DictReader(file)
    [facility] = (row for row in csv_rows if row["id"])
    assert facility["name"] == name
    assert (facility["msw_recycled_pct_change"], facility["msw_digested_diff"]) == (
        "Infinity",
        "",
    )
    assert rows(
        Store(spark, output).table("validation_summaries").read(), "rows_loaded"
    ) == [(len(csv_rows),)]
