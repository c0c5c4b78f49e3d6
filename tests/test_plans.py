"""Physical plan checks that catch performance regressions which would go unnoticed on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.builders import report, rows
from weighbridge.operators import facilities
from weighbridge.plans import dashboards, publication, summaries, validation
from weighbridge.sources.workspace import stage


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return session


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def count_aggregate_output_rows(node) -> int:
    """Sum the output rows of all aggregate nodes. The plan must already have run with adaptive execution disabled."""
    node_rows = (
        node.metrics().apply("numOutputRows").value()
        if "Aggregate" in node.nodeName()
        else 0
    )
    return node_rows + sum(
        count_aggregate_output_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


def test_versions_are_partially_deduplicated_before_single_shuffle(session, messy_data):
    plan = get_executed_plan(summaries.facility_metrics(session, messy_data))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_job_prunes_columns_and_pushes_down_filters(session, messy_data):
    plan = get_executed_plan(validation.year_over_year(session, messy_data))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "EqualTo(status__c,Submitted)" in pushed_filters
        and "StringContains(calendar_year__c,2024)" in pushed_filters
    )
    assert (
        "_county" not in read_schema
        and "comments" not in read_schema
        and "paper" not in read_schema
    )


def test_cube_counts_distinct_facilities_without_shuffling_exploded_rows(
    session, messy_data
):
    plan_after_explode, _ = get_executed_plan(
        dashboards.diversion_cube(session, messy_data)
    ).split("Generate explode(")
    assert count_shuffles(plan_after_explode) == 1


def test_cube_aggregate_row_count_does_not_grow_with_facility_count(session, data):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    aggregate_row_counts = []
    for num_facilities in (50, 500):
        export = [
            report(f"SW{n}", year, ash=50, elm=50)
            for n in range(num_facilities)
            for year in ("2024", "2025")
        ]
        cube_df = dashboards.diversion_cube(session, data(annual_reports=export))
        assert {row.facilities for row in cube_df.collect()} == {num_facilities}
        aggregate_row_counts.append(
            count_aggregate_output_rows(cube_df._jdf.queryExecution().executedPlan())
        )
    assert aggregate_row_counts[0] == aggregate_row_counts[1] > 0


def test_cube_sorts_allocated_rows_once(session, messy_data):
    plan_after_allocation, _ = get_executed_plan(
        dashboards.diversion_cube(session, messy_data)
    ).split("Generate posexplode(")
    assert plan_after_allocation.count("Sort [") == 1


def test_jobs_leave_session_config_unchanged(session, messy_data):
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    summaries.county_summaries(session, messy_data)
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("job", [publication.load_audit, summaries.facility_summaries])
def test_export_is_scanned_once(session, messy_data, monkeypatch, job):
    def record_plan_and_stage(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return stage(df)

    plans = []
    for module in (publication, facilities):
        monkeypatch.setattr(module, "stage", record_plan_and_stage)
    plans.append(get_executed_plan(job(session, messy_data)))
    assert "".join(plans).count("annual_reports.parquet") == 1


def test_short_id_join_fanout_is_spread_across_partitions_for_small_input(
    session, data
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    pairs_df = summaries.facility_summaries(
        session, data(annual_reports=[report(f"{n:03}7") for n in range(200)])
    )
    partition_sizes = [
        size for _, size in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200 * 200 and len(partition_sizes) == 3
