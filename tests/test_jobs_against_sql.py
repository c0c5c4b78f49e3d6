"""Check that each job with reference SQL returns the same rows as DuckDB, on both sample and messy data."""

from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, run_sql
from weighbridge.cli import jobs
from weighbridge.plans import validation, validation_sql


def _jobs_with_reference_sql():
    for name, job in jobs().items():
        module_name = f"{job.__module__}_sql"
        if find_spec(module_name) and (
            sql := getattr(import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_data) -> str:
    return str(data_root / "sf0.001") if request.param == "sample" else messy_data


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(("job", "sql"), list(_jobs_with_reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    result_df = job(spark, data_dir)
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_df.toArrow(), expected)
    assert_scalable_plan(result_df)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (validation.facility_year_over_year, validation_sql.FACILITY_CHANGES_BY_METRIC),
        (validation.validation_report, validation_sql.ALL_CHANGES_BY_METRIC),
    ],
    ids=["facilities", "all levels"],
)
def test_unpivoted_comparison_matches_reference_sql(spark, data_dir, job, sql):
    wide_df = job(spark, data_dir)
    metrics = [
        column.removesuffix("_diff")
        for column in wide_df.columns
        if column.endswith("_diff")
    ]
    stack_args = ", ".join(
        f"'{m.lower()}', {m}_2025, {m}_2024, {m}_diff, {m}_pct_change" for m in metrics
    )
    aliases = "metric, current_value, previous_value, diff, pct_change"
    long_df = wide_df.selectExpr(
        "id",
        "name",
        "classification",
        f"stack({len(metrics)}, {stack_args}) AS ({aliases})",
    )
    has_value = "coalesce(current_value, previous_value) IS NOT NULL"
    assert_same_rows(
        long_df.filter(has_value).toArrow(),
        run_sql(f"FROM ({sql}) WHERE {has_value}", data_dir),
    )
    assert_scalable_plan(wide_df)
