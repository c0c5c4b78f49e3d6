import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    SCHEMAS,
    parse_utc_timestamp,
    make_page,
    report,
    rows,
    make_site,
)
from weighbridge import cli
from weighbridge.sources.store import Store


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    """Give the CLI its own Spark session so its config does not leak into the shared test session."""
    monkeypatch.setattr(cli, "build_session", spark.newSession)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        {"publish_all", "export_validation_csv", "dispatch_triggers"}
        <= listed_jobs.keys()
        == cli.jobs().keys()
    )


def test_run_passes_supported_options_to_job(spark, data, output, tmp_path):
    data_dir = data(
        annual_reports=[report(year="2023", recycled=4)],
        facility_sheet=[make_site(1, "1")],
    )
    result_path = tmp_path / "result"
    options = f"--data {data_dir} --output {output} --year 2023 --run-date 2024-05-20 --result {result_path}"
    cli.main(["run", "facility_map_layer", *options.split()])
    for layer_df in (
        Store(spark, output).table("facilities").read(),
        spark.read.parquet(str(result_path)),
    ):
        assert rows(layer_df, "tons_recycled_at_recycle_fac", "last_updated") == [
            (4, parse_utc_timestamp("2024-05-20"))
        ]


def test_write_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "publish_all", "--data", "anywhere"])
    assert "needs --output" in capsys.readouterr().err


def test_stream_processes_available_data_and_terminates(data, output, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        pa.Table.from_pylist([make_page(1, report())], SCHEMAS["report_pages"]),
        inbox / "first.parquet",
    )
    cli.main(
        [
            "stream",
            "page_ingest",
            "--inbox",
            str(inbox),
            "--data",
            data(),
            "--output",
            output,
        ]
    )
    assert "2026-07-01" in capsys.readouterr().out
