from math import inf

import pytest
from pytest import approx

from tests.builders import report, rows
from weighbridge.fields import RECYCLED, MaterialFamily
from weighbridge.functions.measures import FACILITY_METRICS
from weighbridge.operators import materials, reports
from weighbridge.plans import publication, summaries
from weighbridge.plans.inputs import Inputs


def summaries_by_county(spark, data_dir) -> dict[str, list[float]]:
    return {
        name: metrics
        for _, _, name, *metrics in rows(summaries.county_summaries(spark, data_dir))
    }


def test_tonnage_is_allocated_by_county_share_and_summed_statewide(spark, data):
    shares = {"msw": 50, "ash": 50, "elm": 50}
    records = [
        report("A", tons=(10, 0, 10, 80), **shares),
        report("B", tons=(20, 50, 0, 30), **shares),
    ]
    summary = summaries_by_county(spark, data(annual_reports=records))
    assert (
        summary["Ash County"]
        == summary["Big Elm County"]
        == approx([7.5, 12.5, 2.5, 55, 22.5, 22.5 / 77.5 * 100])
    )
    assert summary["Statewide"] == approx([15, 25, 5, 110, 45, 22.5 / 77.5 * 100])
    assert summary["Yew County"] == summary["Out of State"] == [0] * 6


def test_landfilled_tonnage_does_not_require_msw_percentage(spark, data):
    summary = summaries_by_county(
        spark, data(annual_reports=[report(tons=(10, 10, 10, 80), msw=None, ash=100)])
    )
    assert summary["Ash County"] == [0, 0, 0, 80, 0, 0]


def test_out_of_state_tonnage_counts_in_county_subtotal_but_not_statewide_metrics(
    spark, data
):
    data_dir = data(annual_reports=[report(landfilled=100, ash=75, out_of_state=25)])
    assert summaries_by_county(spark, data_dir)["Statewide"][3] == 100
    assert rows(
        summaries.statewide_metrics(spark, data_dir), "statewide_msw_landfilled"
    ) == [(75,)]


def test_statewide_rate_is_computed_from_total_tonnage(spark, data):
    records = [
        report("A", tons=(10, 0, 10, 80), ash=100),
        report("B", tons=(10, 0, 0, 90), elm=100),
        report("C", tons=(20, 50, 0, 30), yew_county__c=100),
    ]
    assert rows(summaries.statewide_metrics(spark, data(annual_reports=records))) == [
        approx((2025, 40, 50, 10, 200, 100, 100 / 3))
    ]


def test_unparseable_years_are_merged_only_in_statewide_metrics(spark, data):
    data_dir = data(
        annual_reports=[
            report(year=year, landfilled=1, ash=100) for year in (None, "n/a", "tbd")
        ]
    )
    years_df = (
        summaries.county_summaries(spark, data_dir)
        .select("year_text", "data_year")
        .distinct()
    )
    assert rows(years_df) == [("n/a", -1), ("tbd", -1)]
    assert rows(
        summaries.statewide_metrics(spark, data_dir),
        "data_year",
        "statewide_msw_landfilled",
    ) == [(-1, 2)]


def test_facility_metrics(spark, data):
    records = [
        report("A", tons=(10, 0, 10, 80), msw=10),
        report("B", tons=(10, 0, 0, 90), msw=50),
        report("C", tons=(20, 50, 0, None)),
        report("D", tons=(0, 0, 0, 0)),
        report("E", tons=(5, 0, 0, -5)),
    ]
    assert rows(
        summaries.facility_metrics(spark, data(annual_reports=records)),
        "id",
        *FACILITY_METRICS,
    ) == [
        ("A", 1, 0, 1, 80, approx(200 / 82)),
        ("B", 5, 0, 0, 90, approx(500 / 95)),
        ("C", 20, 50, 0, None, None),
        ("D", 0, 0, 0, 0, None),
        ("E", 5, 0, 0, -5, inf),
    ]


def test_diverted_tonnage_sums_nine_columns_and_converts_zero_to_null(spark, data):
    extra_tonnages = {
        "total_materials_recycled__c": 8,
        "combined_total_material_for_compostion__c": 16,
        "combined_total_material_for_combustion__c": 32,
        "total_materials_combusted__c": 64,
        "total_waste_tires_recycled_in_tons__c": 128,
        "total_wt_for_combustion_in_tons__c": 256,
        "total_material_received_compost__c": 9000,
    }
    records = [
        report("SW01", tons=(1, 2, 4, 9000), msw=10, **extra_tonnages),
        report("SW02", recycled=0),
        report("SW03", name=None),
    ]
    diverted_df = summaries.facility_tons_diverted(spark, data(annual_reports=records))
    assert [row[3:] for row in rows(diverted_df)] == [("1", 511, 1), ("2", None, None)]


def test_short_id_collision_fans_out_facility_info_join(spark, data):
    summary_df = summaries.facility_summaries(
        spark, data(annual_reports=[report("SW0234"), report("SW1234")])
    )
    assert rows(summary_df, "facility_id", "info_facility_id") == [
        (facility_id, info_id)
        for facility_id in ("SW0234", "SW1234")
        for info_id in ("SW0234", "SW1234")
    ]


@pytest.mark.parametrize(
    ("msw", "out_of_state", "amount"),
    [(100, 0, 20), (50, 0, 10), (100, 50, 10), (50, 50, 5), (100, None, 20)],
)
def test_custom_material_family_sums_in_state_msw_tonnage(
    spark, data, msw, out_of_state, amount
):
    records = [
        report(f, recycled=10, glass=10, msw=msw, out_of_state=out_of_state)
        for f in "AB"
    ]
    family = MaterialFamily(
        "glass", "Recycling", RECYCLED.total, ("Total Glass Materials recycled",)
    )
    breakdown_df = materials.family_by_year(
        Inputs(spark, data(annual_reports=records)).current, family
    )
    assert rows(breakdown_df, "material", "amount", "percent") == [
        ("Combined Total of Material Recycled", amount, 1),
        ("Glass", amount, 1),
    ]


def test_material_fractions_use_reported_total_and_include_non_permitted_recyclers(
    spark, data
):
    records = [
        report("A", recycled=60, paper=10),
        report(
            "B",
            recycled=40,
            paper=15,
            classification="Recycling Facility Non-Permitted",
        ),
        report("C", recycled=99, paper=99, classification="Class 1"),
    ]
    df = publication.materials_recycled(spark, data(annual_reports=records)).filter(
        "material LIKE 'Paper%'"
    )
    assert rows(df, "year_", "amount", "percent_", "shape_x", "shape_y") == [
        (2025, 25, 0.25, 12_495_000, 5_188_000)
    ]


def test_year_without_composters_includes_all_materials(spark, data):
    composted_df = publication.materials_composted(
        spark, data(annual_reports=[report(recycled=5)])
    )
    assert rows(composted_df, "amount", "percent_") == [(0, None)] * 13


def test_other_classifications_require_exact_match(spark, data):
    current_df = Inputs(
        spark, data(annual_reports=[report("A"), report("B", classification="Class 1")])
    ).current
    assert rows(
        reports.filter_by_classification(current_df, "Class 1"), "facility_id"
    ) == [("B",)]


def test_recovery_rates(spark, data):
    cases = {
        "weighted by tons": ([(50, 50, 0), (0, 100, 0)], 75),
        "equal rates": ([(50, 50, 0), (50, 40, 0)], 50),
        "no rates": ([(None, 50, 0), (None, 100, 0)], None),
        "other states do not count": ([(50, 50, 0), (0, 100, 100)], 50),
        "unknown origin does not count": ([(50, 50, 0), (0, 100, None)], 50),
        "one rate missing": ([(0, 100, 0), (None, 100, 0)], 200),
        "wholly contaminated": ([(100, 10, 0), (0, 100, 0)], 0),
    }
    records = [
        report(
            str(n), year, contamination=contamination, recycled=tons, out_of_state=share
        )
        for year, (inputs, _) in cases.items()
        for n, (contamination, tons, share) in enumerate(inputs)
    ]
    result_df = summaries.recovery_rates(spark, data(annual_reports=records))
    rates = rows(result_df, "year_text", "annual_recycling_uncontaminated_rate")
    assert dict(rates) == {year: rate for year, (_, rate) in cases.items()}
