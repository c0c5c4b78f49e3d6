import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.builders import parse_utc_timestamp, report, rows
from weighbridge.plans import history
from weighbridge.sources.store import Store


def test_changes_since_release_are_attributed_to_late_reports_and_corrections(
    spark, data, output
):
    export = [
        *[report("steady", id=1, recycled=10, landfilled=30, ash=100)] * 2,
        report("moved", modified="2026-01-01", id=2, recycled=999, ash=100),
        report("moved", modified="2026-05-31T23:59", id=3, recycled=20, ash=100),
        report("moved", modified="2026-06-01", id=4, recycled=8, ash=50, elm=50),
        report("late", modified=None, id=5, landfilled=12, ash=100),
        report("future", "2026", id=6, recycled=1, ash=100),
    ]
    assert rows(
        history.audit_released_years(spark, data(annual_reports=export), output)
    ) == [
        (2025, "Ash County", 30, 0, -16, 14, 30, 12, 0, 42, 50, 25),
        (2025, "Big Elm County", 0, 0, 4, 4, 0, 0, 0, 0, None, 100),
        *(
            (2025, origin, *[0] * 8, None, None)
            for origin in ("Out of State", "Yew County")
        ),
    ]
    assert rows(Store(spark, output).table("changes_since_release").read()) == [
        ("late", 2025, "late", None, 5, 0, 12),
        ("moved", 2025, "correction", 3, 4, -12, 0),
    ]


def test_outstanding_estimate_weights_typical_tonnage_by_cohort_filing_probability(
    spark, data
):
    def make_on_time_report(facility: str, year: int, tons: float) -> dict:
        return report(
            facility, str(year), f"{year + 1}-02-01", landfilled=tons, ash=100
        )

    export = [
        *(
            make_on_time_report("awaited", year, tons)
            for year, tons in ((2022, 80), (2023, 9000), (2024, 90))
        ),
        report("awaited", modified="2026-04-01", landfilled=70, ash=100),
        make_on_time_report("once late", 2023, 5),
        report("once late", "2024", "2025-05-01", landfilled=6, ash=100),
        make_on_time_report("once late", 2025, 5),
    ]
    result_df = history.estimate_outstanding_tonnage(
        spark, data(annual_reports=export)
    ).where("origin = 'Ash County'")
    assert rows(result_df, "data_year", "landfilled_actual", "landfilled_estimate") == [
        (2022, 0, 0),
        (2023, 0, 0),
        (2024, 6, 2.5),
        (2025, 70, approx(60)),
    ]


@pytest.mark.parametrize(("size", "most"), [("sf0.01", 0.8), ("sf0.1", 0.45)])
def test_estimation_error_is_stored_and_within_threshold(
    spark, data_root, output, size, most
):
    result_pdf = history.estimate_outstanding_tonnage(
        spark, str(data_root / size), output
    ).toPandas()
    actual, estimate = (
        result_pdf.filter(like=suffix).to_numpy() for suffix in ("actual", "estimate")
    )
    errors = dict(rows(Store(spark, output).table("outstanding_tonnage_errors").read()))
    assert estimate.min() >= 0 and list(errors) == [None, *range(2021, 2026)]
    assert (
        errors[None] == approx(abs(estimate - actual).sum() / abs(actual).sum())
        and errors[None] <= most
    )


def test_estimates_ignore_reports_filed_on_or_after_check_date(
    spark, data_root, tmp_path
):
    export = pq.read_table(data_root / "sf0.01" / "annual_reports.parquet")
    as_of_export = export.filter(
        pc.field("lastmodifieddate") < parse_utc_timestamp("2024-04-01")
    )
    pq.write_table(as_of_export, tmp_path / "annual_reports.parquet")
    as_of_rows, current_rows = (
        rows(
            history.estimate_outstanding_tonnage(spark, str(data_dir)).where(
                "data_year = 2023"
            )
        )
        for data_dir in (tmp_path, data_root / "sf0.01")
    )
    assert len(current_rows) == 30 and [row[-2:] for row in as_of_rows] == [
        approx(row[-2:]) for row in current_rows
    ]
