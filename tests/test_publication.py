from base64 import b64encode
from datetime import date
from pathlib import Path

import pytest
from pytest import approx

from tests.builders import (
    PUBLISHED_FIELDS,
    parse_utc_timestamp,
    report,
    rows,
    make_site,
    write_tables,
)
from weighbridge import fields
from weighbridge.operators.reports import MissingColumnsError
from weighbridge.plans import dispatch, publication
from weighbridge.plans.inputs import Inputs
from weighbridge.plans.publication import Publication
from weighbridge.sources.store import Store

RUN_DATE = date(2026, 7, 1)
SITES = [make_site(2, "1"), make_site(3, "2")]


def test_publish_all_overwrites_five_tables_with_published_schema(spark, data, output):
    previous_export = [report("SW02", "2024", recycled=99, ash=100)]
    publication.publish_all(
        spark,
        data(annual_reports=previous_export, facility_sheet=[make_site(9, "9")]),
        output,
    )
    export = [report(recycled=5, ash=100), report(recycled=8, paper=2, ash=100)]
    totals_df = publication.publish_all(
        spark, data(annual_reports=export, facility_sheet=SITES), output
    )

    assert rows(totals_df) == [
        ("counties", 5, 16),
        ("facilities", 2, 8),
        ("materials_composted", 13, 0),
        ("materials_recycled", 13, 10),
        ("statewide", 1, 8),
    ]
    store = Store(spark, output)
    for name, field_names in PUBLISHED_FIELDS.items():
        assert store.table(name).read().columns == [
            f for f in field_names if f not in ("objectid", "opening_hours")
        ]
    assert (
        rows(store.table("facilities").read(), "shape.x", "shape.y", "shape.srid")
        == [(-111.5, 40.5, 4326)] * 2
    )
    ash_shape_df = (
        store.table("counties").read().filter("name = 'Ash County'").select("shape.*")
    )
    assert rows(ash_shape_df.selectExpr("srid", "size(rings[0])", "rings[0][2].x")) == [
        (4326, 5, approx(-111))
    ]
    assert rows(store.table("duplicate_reports").read()) == [("SW01", "2025", 1)]
    runs_df = (
        store.table("run_summaries")
        .read()
        .filter("table_name = 'facilities' AND ended_at > started_at")
    )
    assert rows(runs_df, "rows_loaded") == [(1,), (2,)]


def test_missing_columns_fail_run_before_any_write(spark, data, output):
    inputs = Inputs(spark, data())
    inputs.export = inputs.export.drop("total_bfs_received__c")
    with pytest.raises(MissingColumnsError):
        Publication.begin(inputs, Store(spark, output), 2025, RUN_DATE)
    assert not Path(output).exists()


def test_interrupted_run_resumes_from_snapshot_without_repeating_loads(
    spark, data, output
):
    def interrupt_after_counties(table_name: str, _row_count: int) -> None:
        if table_name == "counties":
            raise InterruptedError

    data_dir = data(annual_reports=[report(recycled=8, ash=100)], facility_sheet=SITES)
    store = Store(spark, output)
    with pytest.raises(InterruptedError):
        Publication.begin(Inputs(spark, data_dir), store, 2025, RUN_DATE).complete(
            interrupt_after_counties
        )
    committed_dirs = store.table("facilities").folders()
    staged_files = set(Path(output, "statewide").rglob("*.parquet"))
    assert staged_files and not store.table("statewide").exists()

    write_tables(Path(data_dir), annual_reports=[report(recycled=1000, ash=100)])
    assert rows(
        publication.resume(spark, output),
        "table_name",
        "control_total",
        "loaded_after_restart",
    ) == [
        ("counties", 16, False),
        ("facilities", 8, False),
        ("materials_composted", 0, True),
        ("materials_recycled", 8, True),
        ("statewide", 8, True),
    ]
    assert store.table("facilities").folders() == committed_dirs
    assert set(Path(output, "statewide").rglob("*.parquet")) == staged_files
    assert (
        rows(publication.resume(spark, output), "loaded_after_restart")
        == [(False,)] * 5
    )
    assert store.table("run_summaries").read().count() == 5


def test_resumed_run_does_not_read_source_files(spark, data, output):
    data_dir = data(
        annual_reports=[report(recycled=8, ash=100)],
        facility_sheet=SITES,
        used_oil_sheet=[make_site(2, "U1")],
    )
    store = Store(spark, output)
    baseline_store = Store(spark)
    publication.publish_all(spark, data_dir, baseline_store.folder)
    Publication.begin(Inputs(spark, data_dir), store, 2025, RUN_DATE)
    for file in Path(data_dir).iterdir():
        file.write_text("made unreadable for the test")
    publication.resume(spark, output)
    for name in PUBLISHED_FIELDS:
        resumed_df, expected_df = (
            s.table(name).read().selectExpr("to_json(struct(*))")
            for s in (store, baseline_store)
        )
        assert rows(resumed_df) == rows(expected_df)


def test_tables_share_one_materials_scan_and_one_layer_fields_scan(
    spark, data, output, executed
):
    def count_reads(table: str) -> int:
        return sum(
            any(f"/{table}.parquet/" in file for file in df.inputFiles())
            for df in executed
        )

    data_dir = data(annual_reports=[report(recycled=8, ash=100)], facility_sheet=SITES)
    run = Publication.begin(
        Inputs(spark, data_dir), Store(spark, output), 2025, RUN_DATE
    )
    run.complete()
    assert (count_reads("current_reports"), count_reads("layer_fields")) == (4, 1)


def test_material_tables_count_only_eligible_facilities_and_include_all_years(
    spark, data, output
):
    tonnages = {
        "recycled": 8,
        "paper": 2,
        fields.COMPOSTED.total_column: 20,
        fields.COMPOSTED.material_columns[0]: 15,
    }
    export = [
        *[report(None, **tonnages)] * 2,
        report("A", classification="Composts", msw=50, **tonnages),
        report("B", "2024", classification=None, **tonnages),
        report("C", "2023", msw=None, **tonnages),
        report("D", None, **tonnages),
    ]
    publication.publish_all(spark, data(annual_reports=export), output)
    expected = {
        "materials_recycled": [(2, 0.25), (8, 1)],
        "materials_composted": [(7.5, 0.75), (10, 1)],
    }
    for name, expected_rows in expected.items():
        df = Store(spark, output).table(name).read()
        assert rows(df.groupBy("year_").count()) == [(2023, 13), (2024, 13), (2025, 13)]
        assert rows(df.filter("amount != 0"), "year_", "amount", "percent_") == [
            (2025, *row) for row in expected_rows
        ]


def test_empty_layer_fields_raises_error_naming_first_table(spark, data, output):
    with pytest.raises(ValueError, match="facilities has none of the fields"):
        publication.publish_all(spark, data(layer_fields=[]), output)


def test_loads_before_a_failure_are_committed(spark, data, output):
    layer_fields = [
        {"field_id": n, "layer_name": name, "field_name": "shape"}
        for n, name in enumerate(PUBLISHED_FIELDS)
    ]
    with pytest.raises(ValueError, match="materials_composted"):
        publication.publish_all(
            spark, data(layer_fields=layer_fields[:3] + layer_fields[4:]), output
        )
    assert Publication.reopen(Store(spark, output)).pending() == [
        "materials_composted",
        "statewide",
    ]


def test_resume_raises_without_previous_run(spark, output):
    with pytest.raises(FileNotFoundError):
        publication.resume(spark, output)


def test_non_null_report_details_override_sheet_values(spark, data):
    sheet_values = {
        "facility_name": "Sheet",
        "phone_no_": "sheet phone",
        "website": "sheet.example",
    }
    stale_tonnage = {"tons_of_material_diverted_from_landfills_last_year": "99"}
    data_dir = data(
        annual_reports=[
            report("SW01", name="Report", phone="", website=None, recycled=3),
            report("SW02", "2024"),
        ],
        facility_sheet=[
            make_site(row, id_, **sheet_values, **stale_tonnage)
            for row, id_ in enumerate("12")
        ],
    )
    layer_df = publication.facility_map_layer(
        spark, data_dir, run_date=date(2026, 1, 2)
    )
    assert rows(
        layer_df,
        "id_",
        *sheet_values,
        "tons_of_material_diverted_from_",
        "county_name",
        "last_updated",
    ) == [
        (
            "1",
            "Report",
            "",
            "sheet.example",
            3,
            "Ash",
            parse_utc_timestamp("2026-01-02"),
        ),
        (
            "2",
            "Sheet",
            "sheet phone",
            "sheet.example",
            None,
            "Ash",
            parse_utc_timestamp("2026-01-02"),
        ),
    ]


def make_message(message_id: int, publish_time: str, command: bytes) -> dict:
    return {
        "message_id": message_id,
        "publish_time": parse_utc_timestamp(publish_time),
        "message_data": b64encode(command).decode(),
    }


def test_dispatch_runs_each_backlogged_job_once_and_is_idempotent(spark, data, output):
    messages = [
        make_message(1, "2026-03-02", b"facility updates"),
        *[make_message(2, "2026-03-09T23:59", b"facility updates")] * 2,
        make_message(3, "2026-04-01", b"validate"),
        make_message(4, "2026-04-02", b"Validate"),
    ]
    data_dir = data(
        annual_reports=[report(year="2024"), report()],
        facility_sheet=SITES,
        trigger_messages=messages,
    )
    for _ in range(2):
        assert rows(
            dispatch.dispatch_triggers(spark, data_dir, output).filter("started"),
            "message_id",
        ) == [(2,), (3,)]
    store = Store(spark, output)
    assert (
        rows(store.table("facilities").read(), "last_updated")
        == [(parse_utc_timestamp("2026-03-09"),)] * 2
    )
    assert store.table("run_summaries").read().count() == 5
    assert rows(store.table("validation_summaries").read(), "table_name") == [
        ("validation_2026-04-01",)
    ]


def test_validation_failure_does_not_block_publication(spark, data, output):
    messages = [
        make_message(1, "2026-04-01", b"validate"),
        make_message(2, "2026-04-06", b"facility updates"),
    ]
    with pytest.raises(ValueError, match="2024"):
        dispatch.dispatch_triggers(
            spark, data(annual_reports=[report()], trigger_messages=messages), output
        )
    assert Publication.reopen(Store(spark, output)).pending() == []


def test_unknown_commands_start_no_jobs(spark, data, output):
    result_df = dispatch.dispatch_triggers(
        spark, data(trigger_messages=[make_message(1, "2026-03-02", b"ping")]), output
    )
    assert rows(result_df, "command", "job", "started") == [("ping", None, False)]
    assert not Path(output).exists()
