from math import inf, nan

import pytest
from pyspark.sql.functions import lit

from tests.builders import parse_utc_timestamp, report, rows
from weighbridge.operators import reports
from weighbridge.plans import reports as jobs
from weighbridge.plans import steps
from weighbridge.plans.inputs import Inputs
from weighbridge.sources.store import Store


def test_only_submitted_annual_reports_are_stored(spark, data, output):
    export = [
        report(id=1, recycled=nan, landfilled=inf, ash=100),
        report(id=2, status="submitted"),
        report(id=3, record_type="Application"),
        report(id=4, record_type=None),
    ]
    summary_df = jobs.scan_submitted_reports(spark, data(annual_reports=export), output)
    assert rows(summary_df, "id", "numbers_filled") == [(1, 2)]
    stored_df = Store(spark, output).table("submitted_reports").read()
    assert rows(stored_df, "facility_id", "ash_county__c") == [("SW01", 100)]


def test_error_lists_all_missing_columns(spark, data):
    export_df = Inputs(spark, data()).export.drop(
        "total_material_managed_by_adc__c", "facility_website__c"
    )
    with pytest.raises(
        reports.MissingColumnsError, match="Total Material managed by AD/C"
    ) as exc_info:
        reports.conform(export_df)
    assert sorted(exc_info.value.missing) == [
        "facility_website__c",
        "total_material_managed_by_adc__c",
    ]


def test_submitted_reports_tolerates_schema_drift(spark, data):
    export_df = Inputs(spark, data(annual_reports=[report(recycled=5)])).export.drop(
        "id"
    )
    drifted_df = export_df.withColumns(
        {
            "lastmodifieddate": lit("2024-03-01T10:00:00.000+0000"),
            "calendar_year__c": lit(2023),
            "municipal_solid_waste__c": lit("half"),
            "new_county__c": lit("25"),
        }
    )
    conformed_df = reports.submitted_reports(
        drifted_df.toDF(*(column.title() for column in drifted_df.columns))
    )
    assert rows(
        conformed_df,
        "year_text",
        "modified",
        "municipal_solid_waste__c",
        "new_county__c",
    ) == [("2023", parse_utc_timestamp("2024-03-01T10:00"), None, 25)]


def test_dedup_keeps_latest_version_even_if_modified_after_report_year(spark, data):
    data_dir = data(
        annual_reports=[
            report("1", "2022", "2022-01-01", id=1),
            report("2", "2022", "2022-01-02", id=2),
            report("1", "2022", "2023-01-03", id=3),
            report("2", "2023", "2023-12-02", id=4),
        ]
    )
    assert rows(jobs.dedup_latest_report(spark, data_dir), "id", "rows_seen") == [
        (2, 1),
        (3, 2),
        (4, 1),
    ]
    assert rows(jobs.duplicate_report_audit(spark, data_dir)) == [("1", "2022", 1)]


def test_dedup_prefers_null_timestamp_then_highest_id_and_groups_null_keys(spark, data):
    export = [
        report("A", modified=None, id=1),
        report("A", id=2),
        report("B", id=3),
        report("B", id=4),
        report(None, None, id=5),
        report(None, None, id=6),
    ]
    inputs = Inputs(spark, data(annual_reports=export))
    assert rows(inputs.current, "id") == [(1,), (4,), (6,)]
    assert rows(reports.current_reports(inputs.current), "id") == [(1,), (4,), (6,)]


def test_duplicated_years_are_listed_in_order(spark, data):
    export = [
        report(year=year)
        for year in ("2023", "2022", "2023", "2022", "2022", "2021", None, None)
    ]
    assert rows(jobs.duplicate_report_audit(spark, data(annual_reports=export))) == [
        ("SW01", "2022, 2023", 3)
    ]


def test_facility_info_takes_all_fields_from_last_modified_report(spark, data):
    export = [
        report("SW0123", "2022", "2024-10-01", name="New", drop_off="Yes"),
        report(
            "SW0123",
            "2023",
            "2024-01-01",
            name="Old",
            drop_off="No",
            website="old.example",
        ),
        report("SW0123", "2024", None, name="Timeless"),
    ]
    info_df = jobs.latest_facility_info(spark, data(annual_reports=export))
    assert rows(
        info_df, "id_", "facility_name", "website", "accept_material_dropped_off_by_"
    ) == [("123", "New", None, "Yes")]


def test_null_year_drops_all_reports_for_facility(spark, data):
    years = {"SW01": ["2022", "2023", "2024"], "SW03": ["2022", "2023", None]}
    data_dir = data(
        annual_reports=[
            report(facility, year) for facility in years for year in years[facility]
        ]
    )
    assert (
        rows(steps.drop_null_year_facilities(spark, data_dir), "facility_id")
        == [("SW01",)] * 3
    )
