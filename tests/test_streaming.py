from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from tests.builders import SCHEMAS, parse_utc_timestamp, report, rows
from tests.comparison import assert_same_rows, run_sql
from weighbridge import fields
from weighbridge.plans.inputs import Inputs
from weighbridge.plans.summaries_sql import COUNTY_SUMMARIES
from weighbridge.sources.store import Store, Table
from weighbridge.streaming import results_sql
from weighbridge.streaming.activity import EditSessions, WeeklyFilings
from weighbridge.streaming.job import deduplicate_stream, read_parquet_stream
from weighbridge.streaming.pages import JumpAlerts, PageIngest
from weighbridge.streaming.reports import CountySummaries, LatestReports


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Provide a helper that writes an input file, runs a new job instance from its checkpoint and returns the job."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(make_job, batch: pa.Table):
        pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        job = make_job(Store(spark, output))
        job.start(
            read_parquet_stream(spark, str(input_dir), from_arrow_schema(batch.schema))
        ).awaitTermination()
        return job

    return run


def export(*reports: dict) -> pa.Table:
    return pa.Table.from_pylist(list(reports), SCHEMAS["annual_reports"])


def fail_before_commit(make_job):
    """Wrap a job factory so that the job fails after writing a micro-batch but before Spark commits it."""

    def make_failing_job(store: Store):
        job = make_job(store)
        original_apply = job.apply

        def apply_and_crash(batch_df, tag):
            original_apply(batch_df, tag)
            raise InterruptedError("crash")

        job.apply = apply_and_crash
        return job

    return make_failing_job


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (PageIngest, "report_pages", results_sql.DAILY_LEDGER),
        (JumpAlerts, "report_pages", results_sql.JUMP_ALERTS),
        (LatestReports, "annual_reports", results_sql.LATEST_REPORTS),
        (CountySummaries, "annual_reports", COUNTY_SUMMARIES),
        (WeeklyFilings, "annual_reports", results_sql.WEEKLY_FILINGS),
        (EditSessions, "annual_reports", results_sql.EDIT_SESSIONS),
    ],
    ids=["pages", "alerts", "latest", "counties", "weeks", "sessions"],
)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, messy_data, deliver, job_type, table, sql
):
    make_job = (
        partial(job_type, dated=Inputs(spark, messy_data).dated)
        if job_type is JumpAlerts
        else job_type
    )
    source_table = pq.read_table(f"{messy_data}/{table}.parquet")
    row_order = Random(9).sample(range(source_table.num_rows), source_table.num_rows)
    first, second, third = (
        source_table.take(row_order[start::3] + row_order[:5]) for start in range(3)
    )

    deliver(make_job, first)
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(fail_before_commit(make_job), second)
    job = deliver(make_job, third)

    expected = run_sql(sql, messy_data)
    result_df = (
        job.result()
        .withColumnRenamed(fields.TONS_RECYCLED, "tons_recycled")
        .select(*expected.column_names)
    )
    assert expected.num_rows > 0
    assert_same_rows(result_df.toArrow(), expected)
    if job_type is PageIngest:
        assert job.store.table("feed_reports").read().count() == sum(
            expected["submitted_records"].to_pylist()
        )
        assert job.store.table("bad_pages").read().count() == sum(
            expected["bad_pages"].to_pylist()
        )


def test_correction_exactly_retracts_previous_contribution(deliver):
    def ingest(*reports: dict) -> dict[str, float]:
        return dict(
            rows(
                deliver(CountySummaries, export(*reports)).result(),
                "name",
                "county_wide_msw_landfilled",
            )
        )

    wrong_tons = {"A": 0.1, "B": 1e9 / 3, "C": 1e300, "D": 7e200}
    assert (
        ingest(
            *(report(f, landfilled=tons, ash=100) for f, tons in wrong_tons.items())
        )["Ash County"]
        == 1e300
    )
    corrected = ingest(
        *(
            report(f, modified="2026-03-01", landfilled=0.25, elm=100)
            for f in wrong_tons
        )
    )
    assert (
        corrected["Ash County"],
        corrected["Big Elm County"],
        corrected["Statewide"],
    ) == (0, 1, 1)
    assert (
        ingest(report("A", modified="2020-01-01", landfilled=5, ash=100)) == corrected
    )


def test_correcting_extreme_outlier_preserves_other_facilities_tonnage(deliver):
    deliver(
        CountySummaries,
        export(
            report("A", landfilled=1e30, ash=100), report("B", landfilled=2e12, ash=100)
        ),
    )
    job = deliver(
        CountySummaries,
        export(report("A", modified="2026-03-01", landfilled=5, ash=100)),
    )
    assert rows(
        job.result().where("name = 'Ash County'"), "county_wide_msw_landfilled"
    ) == [(2_000_000_000_005,)]


def test_single_row_batch_reads_and_rewrites_only_its_partition(deliver, monkeypatch):
    def spy_read(table: Table, parts=None):
        files.update((stored_df := original_read(table, parts)).inputFiles())
        return stored_df

    full_batch = export(
        *(
            report(str(n), year, landfilled=1, ash=100)
            for n in range(30)
            for year in ("2024", "2025")
        )
    )
    current_table = deliver(CountySummaries, full_batch).store.table("current_reports")
    old_paths, original_read, files = current_table.folders(), Table.read, set()
    monkeypatch.setattr(Table, "read", spy_read)
    correction = export(report("7", "2024", "2026-03-01", landfilled=3, ash=100))
    job = deliver(partial(CountySummaries, buckets=99), correction)
    [changed] = [
        partition
        for partition, path in current_table.folders().items()
        if path != old_paths[partition]
    ]
    files = {file for file in files if "/current_reports/" in file}
    assert (
        len(old_paths) == 8
        and files
        and all(f"_part={changed}/" in file for file in files)
    )
    assert rows(
        job.result().where("name = 'Statewide'"), "county_wide_msw_landfilled"
    ) == [(30,), (32,)]


def test_batch_is_staged_at_most_once_and_deduplicated_once(deliver, executed):
    def count_windows_per_action(*reports: dict) -> list[int]:
        executed.clear()
        deliver(LatestReports, export(*reports))
        return [
            str(df._jdf.queryExecution().optimizedPlan()).count("Window [")
            for df in executed
        ]

    assert count_windows_per_action(report("A"), report("A")) == [1]
    assert count_windows_per_action(report("A"), report("A"), report("B")) == [0, 1]


def test_latest_reports_handles_null_keys_duplicates_and_draft_only_batches(deliver):
    def ingest(*reports: dict) -> list[tuple]:
        return rows(
            deliver(LatestReports, export(*reports)).result(),
            "id",
            "facility_id",
            "year_text",
        )

    draft = report(status="Draft")
    null_key = report(None, None, id=1)
    null_time = report("A", modified=None, id=2)
    assert ingest(draft) == []
    assert ingest(null_key, null_key, null_time, report("A", id=3)) == [
        (1, None, None),
        (2, "A", "2025"),
    ]
    assert ingest(draft) == [(1, None, None), (2, "A", "2025")]
    updates = [
        report(None, None, id=4),
        report("A", modified="2027-01-01", id=5),
        null_key,
        null_time,
    ]
    assert ingest(*updates) == [(2, "A", "2025"), (4, None, None)]


def test_deduplication_uses_rocksdb_state_store(spark, deliver, output):
    deliver(WeeklyFilings, export(report()))
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "_checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "unfinished", ["totals", "county_summaries", "current_reports"]
)
def test_crash_between_table_commits_does_not_double_count(
    deliver, monkeypatch, unfinished
):
    def commit_or_crash(table: Table, *args):
        if table.path.endswith(unfinished):
            raise InterruptedError("crash")
        return original_commit(table, *args)

    original_commit = Table._commit
    deliver(CountySummaries, export(report(landfilled=1, ash=100)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Table, "_commit", commit_or_crash)
        deliver(CountySummaries, export(report(landfilled=2, elm=100)))
    summaries_df = (
        deliver(CountySummaries, export())
        .result()
        .where("county_wide_msw_landfilled != 0")
    )
    assert rows(summaries_df, "name", "county_wide_msw_landfilled") == [
        ("Big Elm County", 2),
        ("Statewide", 2),
    ]


def test_county_column_can_be_added_between_runs(deliver):
    deliver(CountySummaries, export(report(landfilled=8, ash=100)))
    correction = export(report(landfilled=8, ash=75)).append_column(
        "new_county__c", pa.array([25.0])
    )
    landfilled = dict(
        rows(
            deliver(CountySummaries, correction).result(),
            "name",
            "county_wide_msw_landfilled",
        )
    )
    assert (landfilled["Ash County"], landfilled["New County"]) == (6, 2)


def test_late_report_merges_two_sessions(deliver):
    def sessionize(**times: str) -> list[tuple]:
        batch = export(
            *(
                report(modified=f"2026-03-01T{time}", id=ord(name))
                for name, time in times.items()
            )
        )
        return rows(
            deliver(EditSessions, batch).result(), "session_start", "reports", "last_id"
        )

    start = parse_utc_timestamp("2026-03-01T08:00")
    assert sessionize(a="08:00", b="08:30", c="09:30", d="09:30", e="10:00:01") == [
        (start, 2, ord("b")),
        (parse_utc_timestamp("2026-03-01T09:30"), 2, ord("d")),
    ]
    assert sessionize(z="09:00") == [(start, 5, ord("d"))]


def test_session_spans_partitions_and_batch_accesses_only_its_partition(
    deliver, monkeypatch
):
    def batch(*times: str) -> pa.Table:
        return export(*(report(modified=time) for time in times))

    def spy_read(table: Table, parts=None):
        files.update((stored_df := original_read(table, parts)).inputFiles())
        return stored_df

    # A new time partition starts on 2026-02-12.
    job = deliver(
        EditSessions,
        batch(
            "2025-01-01T08:00",
            "2026-02-11T23:00",
            "2026-02-11T23:30",
            "2026-02-12T00:30",
        ),
    )
    assert rows(job.result(), "session_end", "reports") == [
        (parse_utc_timestamp("2026-02-11T23:30"), 2)
    ]
    sessions_table = job.store.table("edit_sessions")
    old_paths = sessions_table.folders()
    original_read = Table.read
    files = set()
    monkeypatch.setattr(Table, "read", spy_read)
    job = deliver(EditSessions, batch("2026-02-12T00:00"))
    [changed] = [
        partition
        for partition, path in sessions_table.folders().items()
        if path != old_paths[partition]
    ]
    assert (
        len(old_paths) == 3
        and files
        and all(f"_part={changed}/" in file for file in files)
    )
    assert rows(job.result(), "session_start", "session_end", "reports") == [
        (
            parse_utc_timestamp("2026-02-11T23:00"),
            parse_utc_timestamp("2026-02-12T00:30"),
            4,
        )
    ]


def test_heavily_duplicated_keys_are_reduced_before_shuffle(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    ids = [*[7, None] * 100_000, *range(100)]
    input_dir.mkdir()
    for name, new_ids in [("first", []), ("second", [100])]:
        pq.write_table(pa.table({"id": ids + new_ids}), input_dir / f"{name}.parquet")
        writer = deduplicate_stream(
            read_parquet_stream(spark, str(input_dir), "id bigint"), "id"
        ).writeStream.trigger(availableNow=True)
        query = writer.start(output, checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        [state] = query.lastProgress.stateOperators
        assert state.numRowsUpdated + state.customMetrics[
            "numDroppedDuplicateRows"
        ] in range(101, 200)
    output_ids = [row.id for row in spark.read.parquet(output).collect()]
    assert len(output_ids) == 102 and set(output_ids) == {None, *range(101)}
