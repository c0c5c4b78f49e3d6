import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, raise_error, zeroifnull

from tests.builders import (
    COUNTIES,
    SCHEMAS,
    make_feed_record,
    make_dataframe,
    parse_utc_timestamp,
    report,
    rows,
)
from weighbridge import fields
from weighbridge.operators.reports import MissingColumnsError
from weighbridge.plans import publication, reports, steps, summaries
from weighbridge.sources import store as stores
from weighbridge.sources import workspace
from weighbridge.sources.export import build_export_schema, read_export
from weighbridge.sources.store import Store


def test_reads_csv_worksheets_with_raw_headers(spark, tmp_path):
    drop_off_header = '"Accept Material\n Dropped \n Off by the Public"'
    (tmp_path / "facility_sheet.csv").write_text(
        f'SHEET ROW,ID#,,Phone No.,{drop_off_header},Longitude ,Class,\n2,007,note," ""a""\\,\nb ",Yes,-111,,x\n'
    )
    (tmp_path / "used_oil_sheet.csv").write_text(
        "SHEET ROW,ID#,Type\n2,U1,Garagé\n", encoding="utf-8"
    )
    sheets_df = steps.normalize_registry_columns(spark, str(tmp_path))
    assert sheets_df.columns[2:] == [
        "id_",
        "phone_no_",
        "accept_material_dropped_off_by_",
        "longitude",
        "class",
    ]
    assert rows(sheets_df) == [
        ("facilities", 2, "007", ' "a"\\,\nb ', "Yes", "-111", None),
        ("used_oil", 2, "U1", None, None, None, "Garagé"),
    ]


def test_reads_json_export_with_inferred_or_explicit_schema(spark, tmp_path):
    path = tmp_path / "annual_reports.json"
    records = [
        report(id=1, ash=40),
        dict.fromkeys(build_export_schema([]).names) | report(id=2, msw="half"),
    ]
    path.write_text(
        "\n\n".join(json.dumps(make_feed_record(record)) for record in records)
    )
    overview_df = reports.scan_submitted_reports(spark, str(tmp_path))
    assert rows(overview_df, "id", "facility_id", "modified", "numbers_filled") == [
        (1, "SW01", parse_utc_timestamp("2026-02-01"), 2),
        (2, "SW01", parse_utc_timestamp("2026-02-01"), 0),
    ]
    typed_df = read_export(spark, str(path), "json", build_export_schema(COUNTIES))
    assert typed_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in build_export_schema(COUNTIES)
    ]


def test_json_export_missing_required_columns_fails_before_publishing(
    spark, tmp_path, output
):
    missing = ["lastmodifieddate", *fields.TONNAGE_COLUMNS]
    full_record = dict.fromkeys(build_export_schema([]).names) | report()
    record = {name: value for name, value in full_record.items() if name not in missing}
    path = tmp_path / "annual_reports.json"
    path.write_text(
        json.dumps(make_feed_record(record | {"facility__r": {"other": 1}}))
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        publication.publish_all(spark, str(tmp_path), output)
    assert sorted(exc_info.value.missing) == sorted(
        [*missing, "facility__r.solid_waste_facility_id_number__c"]
    )
    assert not Path(output).exists()
    with pytest.raises(MissingColumnsError):
        read_export(spark, str(path), "json", build_export_schema(COUNTIES))


def test_schema_merge_keeps_county_column_added_in_later_file(spark, tmp_path):
    export_dir = tmp_path / "annual_reports.parquet"
    export_dir.mkdir()
    first, second = (
        pa.Table.from_pylist([record], SCHEMAS["annual_reports"])
        for record in (report("A", landfilled=10, ash=100), report("B", landfilled=7))
    )
    pq.write_table(first, export_dir / "1.parquet")
    pq.write_table(
        second.append_column("new_county__c", pa.array([100.0])),
        export_dir / "2.parquet",
    )
    landfilled = dict(
        rows(
            summaries.county_summaries(spark, str(tmp_path)),
            "name",
            "county_wide_msw_landfilled",
        )
    )
    assert (landfilled["New County"], landfilled["Statewide"]) == (7, 17)


def test_read_export_fails_on_malformed_record(spark, tmp_path):
    # The record is intentionally truncated.
    (tmp_path / "export.json").write_text('{"Id": 1, "Status__c": "Subm')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_export(spark, str(tmp_path), "json", build_export_schema([])).collect()


@pytest.fixture
def table(spark, output):
    return Store(spark, output).table("things")


@pytest.fixture
def things(spark):
    return lambda *values: make_dataframe(spark, "key string, value int", values)


def test_failed_write_preserves_existing_data(table, things):
    table.replace(things(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", raise_error("lost").cast("int")))
    assert rows(table.read()) == [("a", 1)]


def test_replacing_table_from_itself_preserves_previous_snapshot(table, things):
    table.replace(things(("a", 1)))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.union(snapshot_df)) == 2
    assert (snapshot_df.count(), table.read().count()) == (1, 2)


def test_writes_with_same_tag_are_idempotent(table, things):
    for tag in ("one", "one", "two", "two"):
        table.append(things((tag, 1)), tag)
    assert rows(table.read()) == [("one", 1), ("two", 1)] and len(table.folders()) == 1
    assert [
        table.replace(things(*[("a", 1)] * count), "three") for count in (1, 2)
    ] == [1, 1]


def test_append_compacts_only_small_partitions(spark, table, things, monkeypatch):
    monkeypatch.setattr(stores, "FULL_PART_BYTES", 50_000)
    table.append(
        spark.range(2000).selectExpr("sha2(string(id), 256) AS key", "0 AS value")
    )
    large_partition_dir = table.folders()[0]
    for value in range(1, 4):
        table.append(things(("small", value)))
        assert len(table.folders()) == 2 and table.folders()[0] == large_partition_dir
    assert rows(table.read().groupBy("value").count()) == [
        (0, 2000),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_partitions_are_overwritten_and_read_independently(spark, table):
    for values in ([], [(1, "a"), (1, "b"), (2, "c")], [(1, "d"), (3, "e")]):
        table.replace_parts(make_dataframe(spark, "part int, value string", values))
    assert rows(table.read()) == [(1, "d"), (2, "c"), (3, "e")]
    assert rows(table.read([2, 9])) == [(2, "c")] and rows(table.read([])) == []


def test_upsert_replaces_and_deletes_by_key_and_rewrites_only_affected_partitions(
    spark, table, things
):
    def make_batch(*values):
        return things(*values).withColumn("part", zeroifnull(length("key")))

    table.upsert(
        make_batch(
            ("aa", 1), ("b", 1), ("b", 2), ("c", 1), ("d", 1), ("far", 1), (None, 1)
        ),
        ["key"],
    )
    unaffected_path = table.folders()[3]
    table.upsert(
        make_batch(("b", 3), (None, 3)), ["key"], delete=make_batch(("c", 0), ("aa", 0))
    )
    table.upsert(make_batch(("c", 4), ("b", 4), ("b", 5)), ["key"])
    paths = table.folders()
    table.upsert(make_batch(), ["key"])
    assert (
        table.folders() == paths
        and paths.keys() == {0, 1, 3}
        and paths[3] == unaffected_path
    )
    expected = [(None, 3), ("b", 4), ("b", 5), ("c", 4), ("d", 1), ("far", 1)]
    assert (
        rows(table.read(), "key", "value")
        == rows(spark.read.parquet(*paths.values()), "key", "value")
        == expected
    )


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        workspace.get_checkpoint_dir(
            fake_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(fake_cluster_session({}))


def test_staging_writes_files_to_checkpoint_dir(spark):
    staged_df, count = workspace.stage_with_count(spark.range(5))
    assert count == staged_df.count() == 5
    assert all(
        Path(workspace.get_checkpoint_dir(spark)).name in file
        for file in staged_df.inputFiles()
    )
