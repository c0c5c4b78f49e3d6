import json
from pathlib import Path

import pytest

from tests.builders import (
    make_feed_record,
    parse_utc_timestamp,
    make_page,
    report,
    rows,
)
from weighbridge import fields
from weighbridge.operators.new_fields import MAX_NEW_FIELDS
from weighbridge.plans import feed, summaries
from weighbridge.plans.inputs import Inputs
from weighbridge.plans.replica import NewPages, ReportReplica
from weighbridge.sources.feed import PAGE_SCHEMA, parse_pages
from weighbridge.sources.store import Store, Table
from weighbridge.streaming.job import read_parquet_stream
from weighbridge.streaming.pages import PageIngest

# The malformed pages in these tests are synthetic.
TRUNCATED_PAGE = make_page(9, report(id=99)) | {
    "body": '{"records": [{"Id": 99}, {"Id"'
}


def test_incremental_ingest_appends_only_new_pages(spark, data, output):
    first_page = make_page(
        1,
        report(id=1, status="Draft"),
        report(id=2, ash=60, new_county__c=40, paper=3, msw="half"),
    )
    feed.ingest_report_pages(
        spark, data(report_pages=[first_page, first_page, TRUNCATED_PAGE]), output
    )
    updated_data_dir = data(
        report_pages=[
            first_page,
            TRUNCATED_PAGE,
            make_page(2, report(id=3)),
            make_page(3, report(id=4), status=503),
        ]
    )
    ingested_df = feed.ingest_report_pages(spark, updated_data_dir, output)

    assert rows(
        ingested_df, "page_id", "record_no", "id", "percent_msw", "share_total"
    ) == [
        (1, 2, 2, None, 100),
        (2, 1, 3, 100, 0),
    ]
    store = Store(spark, output)
    stored_row = store.table("feed_reports").read().filter("id = 2").first()
    assert (stored_row.shares, stored_row.total_paper_materials_recycled__c) == (
        {"Ash_County__c": 60, "New_County__c": 40},
        3,
    )
    bad_pages_df = store.table("bad_pages").read()
    assert rows(bad_pages_df, "page_id", "fault") == [
        (3, "http_error"),
        (9, "invalid_json"),
    ]
    assert rows(bad_pages_df.filter("page_id = 9"), "body") == [
        (TRUNCATED_PAGE["body"],)
    ]


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_ingest_parses_only_well_formed_json_objects_and_numbers(
    spark, data, output, tmp_path, streamed
):
    record = make_feed_record(
        report(
            id=1, name='a: "b", ["c"]', recycled="12d", msw=" 7.5", ash="50f", elm=25
        )
    )
    valid_body = json.dumps(
        {"records": [json.dumps(record), 5, None, [record], record]}, indent=1
    )
    malformed_bodies = [
        valid_body + ',"x":1',
        valid_body + ',"complete":true}<html>',
        valid_body + ",{}",
        valid_body + ',{"seal":""}]',
        "",
    ]
    bodies = [valid_body, *malformed_bodies, f"[{valid_body}]", '{"records": "[]"}']
    data_dir = data(
        report_pages=[make_page(n) | {"body": body} for n, body in enumerate(bodies)]
    )
    store = Store(spark, output)
    if streamed:
        Inputs(spark, data_dir).table("report_pages").write.parquet(
            inbox := str(tmp_path / "inbox")
        )
        PageIngest(store).start(
            read_parquet_stream(spark, inbox, PAGE_SCHEMA)
        ).awaitTermination()
    else:
        feed.ingest_report_pages(spark, data_dir, output)
    columns = [
        "page_id",
        "record_no",
        "facility_name",
        fields.TONS_RECYCLED,
        fields.PERCENT_MSW,
        "share_total",
    ]
    assert rows(store.table("feed_reports").read(), *columns) == [
        (0, 5, 'a: "b", ["c"]', None, 7.5, 25)
    ]
    expected_errors = ["invalid_json"] * 5 + ["no_records_array"] * 2
    assert rows(store.table("bad_pages").read(), "page_id", "fault") == list(
        enumerate(expected_errors, 1)
    )


def test_upsert_replaces_whole_rows_only_when_newer_and_is_idempotent(
    spark, data, output
):
    reports = [report(id=n, recycled=1, comments__c="kept") for n in (1, 2, 4, 4)] + [
        report(id=3, modified=None)
    ]
    pages = [
        make_page(
            1,
            report(id=1, modified="2026-07-01", recycled=2),
            report(id=2, recycled=2),
            report(id=3, recycled=2),
        ),
        make_page(
            2,
            report(id=1, modified="2026-07-01", recycled=3),
            report(id=1, modified="2026-07-01"),
            report(id=5),
        ),
        make_page(3, report(id=None), report(id=4, modified=None)),
        TRUNCATED_PAGE,
    ]
    data_dir = data(annual_reports=reports, report_pages=pages)
    store = Store(spark, output)
    result_df = feed.upsert_report_changes(spark, data_dir, output)
    assert rows(result_df, "id", "action", "tons_recycled") == [
        (1, "updated", None),
        (2, "stale", 1),
        (3, "updated", 2),
        (4, "untouched", 1),
        (5, "inserted", None),
    ]
    partition_dirs = store.table("report_records").folders()
    assert rows(feed.upsert_report_changes(spark, data_dir, output)) == rows(result_df)
    assert store.table("report_records").folders() == partition_dirs
    merged_df = store.table("report_records").read().filter("id <= 2")
    assert rows(merged_df, "id", "lastmodifieddate", "comments__c") == [
        (1, parse_utc_timestamp("2026-07-01"), None),
        (2, parse_utc_timestamp("2026-02-01"), "kept"),
    ]
    assert rows(store.table("bad_records").read(), "page_id", "record_no") == [
        (3, 1),
        (3, 2),
    ]
    assert rows(store.table("bad_pages").read(), "page_id") == [(9,)]


EXPORTED_REPORTS = [
    report("A", "2022", id=1, recycled=1, ash=100),
    report("A", "2023", id=2, recycled=2, ash=100),
    report("A", "2024", "2025-01-01", id=3, recycled=4, ash=100),
    report("A", "2024", id=4, recycled=8, elm=100),
]
YEAR_CHANGED_REPORT = report("A", "2025", "2026-07-01", id=2, recycled=2, ash=100)
WITHDRAWN_REPORT = report("A", "2024", "2026-07-01", id=4, status="Withdrawn")


def test_refresh_rewrites_only_affected_years_and_matches_full_recompute(
    spark, data, output
):
    data_dir = data(
        annual_reports=EXPORTED_REPORTS,
        report_pages=[make_page(1, YEAR_CHANGED_REPORT, WITHDRAWN_REPORT)],
    )
    result_df = feed.refresh_county_summaries(spark, data_dir, output)
    assert rows(
        result_df.filter("name = 'Statewide'"),
        "year_text",
        "rewritten",
        "diverted_before",
        "diverted_after",
    ) == [
        ("2022", False, 1, 1),
        ("2023", True, 2, None),
        ("2024", True, 8, 4),
        ("2025", True, None, 2),
    ]
    table = Store(spark, output).table("county_summaries")
    recomputed_df = summaries.county_summaries(
        spark,
        data(
            annual_reports=[
                EXPORTED_REPORTS[0],
                YEAR_CHANGED_REPORT,
                EXPORTED_REPORTS[2],
            ]
        ),
    )
    assert rows(table.read().drop("part")) == rows(recomputed_df)
    write_dirs = {
        year: Path(partition_dir).parent
        for year, partition_dir in table.folders().items()
    }
    assert (
        write_dirs.keys() == {2022, 2024, 2025}
        and write_dirs[2022] != write_dirs[2024] == write_dirs[2025]
    )


def test_facility_tonnage_sync_is_idempotent(spark, data, output):
    data_dir = data(
        annual_reports=EXPORTED_REPORTS,
        report_pages=[make_page(1, YEAR_CHANGED_REPORT, WITHDRAWN_REPORT)],
    )
    store = Store(spark, output)
    assert rows(feed.sync_facility_tonnage(spark, data_dir, output)) == [
        ("A", 2023, "delete", 2, None, 2, None),
        ("A", 2024, "update", 4, 3, 8, 4),
        ("A", 2025, "insert", None, 2, None, 2),
    ]
    assert rows(feed.sync_facility_tonnage(spark, data_dir, output)) == []
    assert rows(store.table("facility_tonnage").read(), "data_year", "tons") == [
        (2022, 1),
        (2024, 4),
        (2025, 2),
    ]
    assert store.table("facility_tonnage_changes").read().count() == 3


def test_changing_report_year_twice_leaves_no_stale_rows(spark, data, output):
    pages = [
        make_page(1, YEAR_CHANGED_REPORT),
        make_page(2, report("A", "2021", "2026-08-01", id=2, recycled=2, ash=100)),
    ]
    for available_pages in (pages[:1], pages):
        data_dir = data(annual_reports=EXPORTED_REPORTS, report_pages=available_pages)
        feed.refresh_county_summaries(spark, data_dir, output)
        feed.sync_facility_tonnage(spark, data_dir, output)
    for table_name in ("county_summaries", "facility_tonnage"):
        assert set(
            rows(Store(spark, output).table(table_name).read(), "data_year")
        ) == {(2021,), (2022,), (2024,)}


def test_refresh_keeps_updates_from_removed_pages_and_rewrites_only_affected_year(
    spark, data, output
):
    def sync_and_refresh(*pages: dict) -> list[tuple]:
        data_dir = data(annual_reports=EXPORTED_REPORTS, report_pages=list(pages))
        feed.sync_facility_tonnage(spark, data_dir, output)
        result_df = feed.refresh_county_summaries(spark, data_dir, output).filter(
            "name = 'Statewide' AND year_text > '2022'"
        )
        return rows(
            result_df, "year_text", "rewritten", "diverted_before", "diverted_after"
        )

    first_page = make_page(
        1, report("A", "2023", "2026-07-01", id=2, recycled=10, ash=100)
    )
    second_page = make_page(
        2, report("A", "2024", "2026-07-02", id=4, recycled=20, ash=100)
    )
    assert sync_and_refresh(first_page) == [
        ("2023", True, 2, 10),
        ("2024", False, 8, 8),
    ]
    assert sync_and_refresh(first_page) == [
        ("2023", False, 2, 10),
        ("2024", False, 8, 8),
    ]
    assert sync_and_refresh(second_page) == [
        ("2023", False, 2, 10),
        ("2024", True, 8, 20),
    ]
    assert rows(Store(spark, output).table("facility_tonnage").read(), "tons") == [
        (1,),
        (10,),
        (20,),
    ]


def test_replica_prunes_year_partitions_and_breaks_ties_by_page_id_across_runs(
    spark, data, output
):
    def apply_change(page_id: int, tons: int):
        page = make_page(
            page_id, report("A", "2023", "2026-07-01", id=2, recycled=tons)
        )
        inputs = Inputs(
            spark, data(annual_reports=EXPORTED_REPORTS, report_pages=[page])
        )
        replica = ReportReplica(
            inputs, Store(spark, output), [fields.TONS_RECYCLED], buckets=1
        )
        replica.commit()
        return replica.current_among(spark.sql("SELECT 2023 AS data_year"))

    snapshots = [apply_change(5, 50), apply_change(6, 60), apply_change(4, 40)]
    assert [rows(df, fields.TONS_RECYCLED) for df in snapshots] == [
        [(50,)],
        [(60,)],
        [(60,)],
    ]
    assert {
        Path(file).parent.name
        for file in snapshots[0].inputFiles()
        if "/records/" in file
    } == {"_part=2023"}


def test_incremental_upsert_parses_only_new_pages_and_rewrites_only_affected_partitions(
    spark, data, output, monkeypatch
):
    def parse_pages_spy(pages_df):
        parsed_page_ids.extend(rows(pages_df, "page_id"))
        return parse_pages(pages_df)

    new_reports = [
        report("A", "2021", "2026-07-01", id=9, recycled=tons) for tons in (1, 2)
    ]
    first_page = make_page(1, new_reports[0], WITHDRAWN_REPORT, EXPORTED_REPORTS[0])
    table = Store(spark, output).table("report_records")
    parsed_page_ids = []
    feed.upsert_report_changes(
        spark,
        data(annual_reports=EXPORTED_REPORTS, report_pages=[first_page]),
        output,
        buckets=1,
    )
    previous_dirs = table.folders()
    monkeypatch.setattr("weighbridge.sources.feed.parse_pages", parse_pages_spy)
    data_dir = data(
        annual_reports=EXPORTED_REPORTS,
        report_pages=[first_page, make_page(2, YEAR_CHANGED_REPORT, new_reports[1])],
    )
    assert rows(
        feed.upsert_report_changes(spark, data_dir, output),
        "id",
        "action",
        "year_text",
        "tons_recycled",
    ) == [
        (1, "stale", "2022", 1),
        (2, "updated", "2025", 2),
        (3, "untouched", "2024", 4),
        (4, "updated", "2024", None),
        (9, "inserted", "2021", 2),
    ]
    assert parsed_page_ids == [(2,)] and 2023 not in table.folders()
    assert [
        year
        for year, partition_dir in sorted(table.folders().items())
        if partition_dir == previous_dirs.get(year)
    ] == [2022, 2024]


@pytest.mark.parametrize(
    "unfinished, year", [("report_records", "2023"), ("merged_pages", "2025")]
)
def test_interrupted_upsert_leaves_table_consistent_and_completes_on_retry(
    spark, data, output, monkeypatch, unfinished, year
):
    def commit_or_crash(table: Table, state: dict) -> int:
        if table.path.endswith(unfinished) and store.table("stale_changes").exists():
            raise InterruptedError("crash")
        return original_commit(table, state)

    data_dir = data(
        annual_reports=EXPORTED_REPORTS[:2],
        report_pages=[
            make_page(1, YEAR_CHANGED_REPORT),
            make_page(2, EXPORTED_REPORTS[0]),
            TRUNCATED_PAGE,
        ],
    )
    store = Store(spark, output)
    original_commit = Table._commit
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", commit_or_crash)
        feed.upsert_report_changes(spark, data_dir, output)
    assert rows(store.table("report_records").read(), "id", "calendar_year__c") == [
        (1, "2022"),
        (2, year),
    ]
    assert rows(
        feed.upsert_report_changes(spark, data_dir, output), "id", "action"
    ) == [(1, "stale"), (2, "updated")]
    assert [
        rows(store.table(table_name).read(), "page_id")
        for table_name in ("stale_changes", "bad_pages")
    ] == [[(2,)], [(9,)]]


def test_schema_evolution_is_idempotent_and_backfills_only_from_applied_changes(
    spark, data, output
):
    foam_col = "total_foam_recycled__c"
    kelp_col = "total_kelp_received__c"
    special_chars_col = "total_a.`b`_recycled"
    update_fields = {"modified": "2026-07-01", "msw": 50, "out_of_state": 20}
    reports = [
        report("A", id=1, comments__c="kept"),
        report("B", id=2),
        report("E", "2024", id=5),
    ]
    changes = [
        report("A", id=1, **{kelp_col: 9, foam_col: 9, "remarks__c": 1}),
        report(
            "B",
            id=2,
            tons=[40, 8, None, 10],
            ash=55,
            new_county__c=25,
            **update_fields,
            **{foam_col: 10, special_chars_col: 5},
        ),
        report(
            "C",
            id=3,
            classification="Composts",
            landfilled=7,
            new_county__c=0,
            **update_fields,
            **{foam_col: 3},
        ),
        report("D", id=4, landfilled=7, new_county__c="50", **update_fields),
        report("F", id=None, ghost_county__c=1),
    ]
    data_dir = data(annual_reports=reports, report_pages=[make_page(1, *changes)])
    store = Store(spark, output)
    new_field_stats = rows(feed.adopt_new_report_fields(spark, data_dir, output))
    assert new_field_stats[1::2] == [
        ("new_county__c", "county", "2025", 2, 6, 2.5),
        (special_chars_col, "recycled", "2025", 1, 2, None),
        (foam_col, "recycled", "2025", 2, 4, None),
        (kelp_col, "composted", "2025", 0, 0, None),
    ]
    assert [row[2:] for row in new_field_stats[::2]] == [
        ("2024", 0, 0, 0),
        *[("2024", 0, 0, None)] * 3,
    ]
    table = store.table("report_records")
    summaries_df = store.table("widened_county_summaries").read()
    assert rows(table.read().filter("id <= 2"), "id", "comments__c", foam_col) == [
        (1, "kept", None),
        (2, None, 10),
    ]
    landfilled_by_county = dict(
        rows(
            summaries_df.filter("year_text = '2025'"),
            "name",
            "county_wide_msw_landfilled",
        )
    )
    assert (landfilled_by_county["New County"], landfilled_by_county["Statewide"]) == (
        2.5,
        pytest.approx(10 + 2 * 7 * 0.2),
    )

    columns = table.read().columns
    partition_dirs = table.folders()
    assert (
        rows(feed.adopt_new_report_fields(spark, data_dir, output)) == new_field_stats
    )
    assert (table.read().columns, table.folders()) == (columns, partition_dirs)


def test_schema_evolution_backfills_from_pages_upserted_between_runs(
    spark, data, output
):
    foam_col = "total_foam_recycled__c"
    county_col = "new_county__c"
    first_page = make_page(
        1, *(report(id=id_, modified="2026-07-01", **{foam_col: id_}) for id_ in (1, 2))
    )
    feed.adopt_new_report_fields(
        spark, data(annual_reports=EXPORTED_REPORTS, report_pages=[first_page]), output
    )
    updated_data_dir = data(
        annual_reports=EXPORTED_REPORTS,
        report_pages=[
            make_page(2, report(id=2, modified="2026-07-02", **{county_col: 5}))
        ],
    )
    feed.upsert_report_changes(spark, updated_data_dir, output)
    assert set(
        rows(
            feed.adopt_new_report_fields(spark, updated_data_dir, output), "field_name"
        )
    ) == {(foam_col,), (county_col,)}
    stored_df = Store(spark, output).table("report_records").read()
    assert rows(stored_df.filter("id <= 3"), "id", foam_col, county_col) == [
        (1, 1, None),
        (2, None, 5),
        (3, None, None),
    ]


def test_schema_evolution_parses_feed_once_and_rewrites_reports_once(
    spark, data, output, executed
):
    foam_col = "total_foam_recycled__c"
    duplicated_page = make_page(
        1,
        report(None, None, "2026-07-01", id=1, **{foam_col: 3}),
        report(id=None, **{foam_col: 4}),
        report(id=5),
    )
    data_dir = data(
        annual_reports=[*EXPORTED_REPORTS, EXPORTED_REPORTS[0]],
        report_pages=[duplicated_page, duplicated_page, make_page(2), TRUNCATED_PAGE],
    )
    feed.adopt_new_report_fields(spark, data_dir, output)

    assert (
        sum(any("report_pages" in file for file in df.inputFiles()) for df in executed)
        == 1
    )
    table = Store(spark, output).table("report_records")
    assert len(list(Path(table.path, "_commits").glob("*.json"))) == 2
    assert rows(table.read(), "id", foam_col) == [
        (1, 3),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_rows_from_interrupted_upsert_are_backfilled_unless_superseded(
    spark, data, output, monkeypatch
):
    foam_col = "total_foam_recycled__c"
    county_col = "new_county__c"
    first_page = make_page(
        1,
        *(
            report(id=id_, modified="2026-07-01", **{foam_col: id_})
            for id_ in (1, 2, 3)
        ),
    )
    with monkeypatch.context() as patch:
        patch.setattr(NewPages, "commit", lambda _: None)
        feed.upsert_report_changes(
            spark,
            data(annual_reports=EXPORTED_REPORTS, report_pages=[first_page]),
            output,
        )
    second_page = make_page(
        2,
        report("B", "2021", "2026-07-02", id=2, **{county_col: 5}),
        report(id=3, **{foam_col: 9}),
    )
    feed.adopt_new_report_fields(
        spark,
        data(annual_reports=EXPORTED_REPORTS, report_pages=[first_page, second_page]),
        output,
    )
    stored_df = Store(spark, output).table("report_records").read()
    assert rows(stored_df, "id", foam_col, county_col) == [
        (1, 1, None),
        (2, None, 5),
        (3, 3, None),
        (4, None, None),
    ]
    assert stored_df.columns[-2:] == [county_col, foam_col]


def test_exceeding_max_new_fields_raises_but_still_merges_feed(spark, data, output):
    new_fields = {f"n{n}_county__c": 1 for n in range(MAX_NEW_FIELDS + 1)}
    data_dir = data(
        annual_reports=EXPORTED_REPORTS[:1],
        report_pages=[make_page(1, report(id=5, **new_fields))],
    )
    store = Store(spark, output)
    with pytest.raises(ValueError, match="new counties and materials"):
        feed.adopt_new_report_fields(spark, data_dir, output)
    stored_df = store.table("report_records").read()
    assert (
        rows(stored_df, "id") == [(1,), (5,)]
        and not new_fields.keys() & stored_df.columns
    )
    assert (
        store.table("merged_pages").exists()
        and not store.table("adopted_pages").exists()
    )


def test_schema_evolution_returns_empty_result_without_new_fields(spark, data):
    assert feed.adopt_new_report_fields(
        spark, data(annual_reports=EXPORTED_REPORTS)
    ).isEmpty()
