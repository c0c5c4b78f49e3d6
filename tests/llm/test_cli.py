import pytest

from weighbridge.llm.__main__ import main


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_components" in capsys.readouterr().out


def test_job_writes_parquet_output(spark, data_root, output, monkeypatch):
    monkeypatch.setattr("weighbridge.llm.__main__.build_session", lambda: spark)
    main(["license_labels", "--data", str(data_root / "sf0.001"), "--result", output])
    assert spark.read.parquet(output).count() == 200
