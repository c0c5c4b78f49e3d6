import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests import builders, messy
from weighbridge.operators import skew
from weighbridge.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "3",
        # The tests write thousands of tiny tables, and Hadoop starts a process for every checksum and marker file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # AQE would otherwise coalesce tiny tables into one partition and hide bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a large UTC offset so that jobs that depend on the session time zone fail.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample data at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with the default broadcast joins, and with the shuffle joins used for large tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)


@pytest.fixture
def executed(spark, monkeypatch) -> list[DataFrame]:
    """Record the DataFrames that are written, checkpointed or collected during a test."""
    executed_dfs = []

    def record_calls(action):
        def wrapper(self, *args, **kwargs):
            executed_dfs.append(self._df if isinstance(self, DataFrameWriter) else self)
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("save", "parquet"),
        type(spark.range(0)): ("checkpoint", "collect", "toArrow"),
    }
    for cls, method_names in actions.items():
        for name in method_names:
            monkeypatch.setattr(cls, name, record_calls(getattr(cls, name)))
    return executed_dfs


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return messy.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that writes input tables with the given rows to a new data directory."""
    return lambda **tables: builders.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
