from datetime import date

from pytest import approx

from tests.builders import parse_utc_timestamp, report, rows
from weighbridge.plans import history, quality
from weighbridge.sources.store import Store


def test_reports_are_split_into_clean_and_quarantined_with_all_reasons(
    spark, data, output
):
    valid = report(id=1, ash=99.5)
    invalid = report(
        "", "25", None, id=2, msw=101, recycled=-1, comments__c="see attachment"
    )
    export = [
        valid,
        valid,
        invalid,
        invalid,
        report(id=3, ash=50, elm=50.75),
        report(id=4, status="Draft"),
    ]
    assert rows(
        quality.quarantine_bad_reports(spark, data(annual_reports=export), output),
        "id",
        "reasons",
    ) == [
        (2, "no_facility,bad_year,no_time,percent_range,negative_tons,share_total"),
        (3, "share_total"),
    ]
    store = Store(spark, output)
    assert rows(store.table("clean_reports").read(), "id") == [(1,)]
    assert rows(store.table("quarantined_reports").read(), "id", "comments__c") == [
        (2, "see attachment"),
        (3, None),
    ]
    assert dict(rows(store.table("fault_counts").read()))["share_total"] == 2


def make_yearly_reports(tons_by_year: dict[str, float]) -> list[dict]:
    return [report(year=year, recycled=tons) for year, tons in tons_by_year.items()]


def test_tonnage_jumps_compare_only_consecutive_years(spark, data):
    tons_by_year = {
        "2018": 10,
        "2019": 19_000,
        "2020": 4750,
        "2021": 1200,
        "2022": 0,
        "2023": 5,
        "2025": 5000,
    }
    flags_df = quality.tonnage_jump_flags(
        spark, data(annual_reports=make_yearly_reports(tons_by_year))
    )
    assert rows(flags_df, "data_year", "flag", "ratio", "likely_factor") == [
        (2019, "jump", 1900, 2000),
        (2020, "drop", 4, None),
        (2022, "vanished", None, None),
    ]


def test_missing_year_or_empty_report_ends_copied_forward_streak(spark, data):
    tons_by_year = {
        "2016": 5,
        "2017": 5,
        "2018": 5,
        "2020": 5,
        "2021": 5,
        "2022": 0,
        "2023": 0,
    }
    streaks_df = quality.copied_forward_reports(
        spark, data(annual_reports=make_yearly_reports(tons_by_year))
    )
    assert rows(streaks_df) == [("SW01", 2016, 2018, 2, 5), ("SW01", 2020, 2021, 1, 5)]


def test_gaps_extend_through_reporting_year(spark, data):
    export = [
        report(year=year) for year in ("2018", " 2019", "2021", "2022", "2052", None)
    ]
    assert rows(quality.reporting_gaps(spark, data(annual_reports=export))) == [
        ("SW01", 2019, 2020, 2, False, True),
        ("SW01", 2023, 2025, 3, True, True),
    ]


def test_outliers_require_five_peers_with_nonzero_dispersion(spark, data):
    groups = {
        "Varied": [1, 2, 4, 8, 2**20],
        "Few": [1, 2, 4, 2**20],
        "Alike": [4, 4, 4, 4, 2**20],
    }
    export = [
        report(f"{c}{n}", classification=c, recycled=t)
        for c in groups
        for n, t in enumerate(groups[c])
    ]
    assert rows(
        quality.peer_outliers(spark, data(annual_reports=export)),
        "facility_id",
        "peers",
        "score",
    ) == [("Varied4", 5, approx(0.6745 * 18))]


REPORT_VERSIONS = [
    report(modified="2026-03-31T23:59:59", id=7, recycled=10, ash=100),
    report(modified="2026-05-01", id=3, recycled=10, ash=100, paper=0),
    report(modified="2026-05-01", id=5, recycled=30, ash=100, paper=0),
]


def test_version_validity_intervals_are_contiguous(spark, data):
    data_dir = data(
        annual_reports=[*REPORT_VERSIONS, REPORT_VERSIONS[0], report(modified=None)]
    )
    assert rows(
        history.report_version_history(spark, data_dir),
        "version_no",
        "id",
        "valid_to",
        "is_latest",
    ) == [
        (1, 7, parse_utc_timestamp("2026-05-01"), False),
        (2, 3, parse_utc_timestamp("2026-05-01"), False),
        (3, 5, None, True),
    ]
    assert rows(
        history.report_amendments(spark, data_dir).drop("facility_id", "year_text")
    ) == [
        (3, 7, "total_paper_materials_recycled__c", None, 0),
        (5, 3, "combined_total_of_material_recycled__c", 10, 30),
    ]


def test_as_of_totals_include_only_reports_filed_before_check_date(spark, data):
    checks_df = history.statewide_as_of_checks(
        spark, data(annual_reports=REPORT_VERSIONS)
    )
    assert rows(checks_df, "check_date", "diverted_tons") == [
        (date(2026, 4, 1), 10),
        (date(2026, 5, 1), 10),
        (date(2026, 5, 20), 30),
        (date(2026, 6, 1), 30),
    ]
