"""Tests for recovering tonnage from reports with a missing facility ID or missing origins."""

import pytest
from pyspark.sql import functions as F

from tests.builders import report, rows, make_site
from tests.comparison import assert_same_rows, run_sql
from weighbridge.plans import lost_tonnage, lost_tonnage_sql
from weighbridge.sources.store import Store

CHAIN = {"phone": "(100) 555-0100", "website": "https://www.chain.example"}
KNOWN_REPORTS = [
    report("A", "2024", id=1, name="Oak Yard North", ash=100, landfilled=1, **CHAIN),
    report("B", "2024", id=2, name="Elm Pit", elm=100, landfilled=2, **CHAIN),
    report("C", "2024", id=3, name="Yew Tip", ash=100, phone="100-555-0199"),
]


def test_relinks_orphans_by_evidence_and_recovers_tonnage(spark, data, output):
    orphans = [
        *[report(None, id=11, name="OAK  yard north, LLC", ash=100, landfilled=10)] * 2,
        report(
            "",
            id=12,
            name=None,
            elm=100,
            landfilled=20,
            phone="1005550100 x7",
            website="CHAIN.example/",
        ),
        report(
            None,
            id=13,
            name="Under New Management",
            ash=100,
            landfilled=40,
            phone="(100) 555-0199",
        ),
        report(None, id=14, name="New Branch", ash=50, elm=50, landfilled=80, **CHAIN),
        report(None, id=15, name="Elm Pit", status="Draft"),
    ]
    linked_df = lost_tonnage.relink_orphan_reports(
        spark, data(annual_reports=KNOWN_REPORTS + orphans), output
    )
    assert rows(linked_df, "id", "linked_facility_id") == [
        (11, "A"),
        (12, "B"),
        (13, "C"),
        (14, None),
    ]
    store = Store(spark, output)
    assert rows(store.table("orphan_links").read(), "id", "evidence") == [
        (11, ["start_of_name"]),
        (12, ["phone", "phone_and_profile", "website", "website_and_profile"]),
        (13, ["phone", "phone_and_profile"]),
    ]
    assert rows(store.table("unlinked_orphans").read(), "id", "facility_name") == [
        (14, "New Branch")
    ]
    tons_df = store.table("relinked_statewide_tons").read()
    assert rows(
        tons_df, "data_year", "landfilled_published", "landfilled_relinked"
    ) == [(2024, 3, 3), (2025, 100, 150)]


def test_held_out_facility_id_does_not_leak_into_linking(spark, data, output):
    held_out = [
        report("A", id=20, name="Elm Pit"),
        report("Z", id=40, name="Zed"),
        report("Z", id=-60, name="Zed"),
    ]
    assert rows(
        lost_tonnage.relink_orphan_reports(
            spark, data(annual_reports=KNOWN_REPORTS + held_out), output
        )
    ) == [
        (-60, "test", None, None),
        (20, "test", "A", "B"),
        (40, "test", None, None),
    ]
    assert rows(Store(spark, output).table("orphan_link_evaluation").read()) == [
        (3, 2 / 3, 2, 1)
    ]


def test_origin_estimates_fall_back_from_facility_to_county_to_state(
    spark, data, output
):
    reports = [
        report("SW01", "2022", id=1, ash=80, elm=20),
        report("SW01", "2023", id=2, ash=80, elm=20),
        report("SW01", "2024", id=3, ash=20, elm=80),
        report("SW01", "2021", id=4, ash=150),
        report("SW02", "2024", id=6, out_of_state=100),
        report("SW01", id=10, elm=100),
        *(
            report(f"SW0{number}", id=10 + number, landfilled=100, recycled=10, ash=0)
            for number in (3, 4, 5)
        ),
    ]
    sites = [
        make_site(1, "1", city="Alder"),
        make_site(2, "3", status="Closed"),
        make_site(3, "4", (None, None), city=" ALDER"),
    ]
    estimates_df = lost_tonnage.estimate_missing_origins(
        spark, data(annual_reports=reports, facility_sheet=sites), output
    )
    assert estimates_df.count() == 4 * 4
    assert rows(
        estimates_df.where("estimated_share > 0"),
        "id",
        "split",
        "origin",
        F.round("estimated_share", 9),
    ) == [
        (10, "test", "Ash County", 80),
        (10, "test", "Big Elm County", 20),
        *(
            (id_, "missing", *share)
            for id_ in (13, 14)
            for share in (("Ash County", 60), ("Big Elm County", 40))
        ),
        *(
            (15, "missing", *share)
            for share in (
                ("Ash County", 45),
                ("Big Elm County", 30),
                ("Out of State", 25),
            )
        ),
    ]
    store = Store(spark, output)
    recovered_df = (
        store.table("regained_origin_tons").read().where("origin = 'Ash County'")
    )
    assert rows(recovered_df) == [
        (2025, "Ash County", pytest.approx(16.5), pytest.approx(165))
    ]
    assert rows(store.table("origin_evaluation").read()) == [(1, 80, 0, None)]


def test_no_training_data_gives_uniform_shares_and_no_links(spark, data):
    data_dir = data(annual_reports=[report(id=1), report(None, id=2, name=None)])
    assert (
        rows(lost_tonnage.estimate_missing_origins(spark, data_dir), "estimated_share")
        == [(25,)] * 4
    )
    assert rows(lost_tonnage.relink_orphan_reports(spark, data_dir)) == [
        (2, "orphan", None, None)
    ]


def test_jobs_match_reference_sql_on_messy_data(spark, messy_data):
    linked_df = lost_tonnage.relink_orphan_reports(spark, messy_data).drop(
        "linked_facility_id"
    )
    assert_same_rows(
        linked_df.toArrow(), run_sql(lost_tonnage_sql.REPORTS_TO_LINK, messy_data)
    )
    estimates = lost_tonnage.estimate_missing_origins(spark, messy_data).toArrow()
    assert_same_rows(
        estimates.drop("estimated_share"),
        run_sql(lost_tonnage_sql.SHARES_TO_ESTIMATE, messy_data),
    )
    shares = estimates.to_pandas().groupby("id")["estimated_share"]
    assert (
        len(shares)
        and shares.sum().to_numpy() == pytest.approx(100, abs=1e-9)
        and shares.min().min() >= 0
    )


def test_accuracy_on_held_out_reports(spark, data_root, output):
    lost_tonnage.relink_orphan_reports(spark, str(data_root / "sf0.1"), output)
    lost_tonnage.estimate_missing_origins(spark, str(data_root / "sf0.1"), output)
    store = Store(spark, output)
    link_eval, origin_eval = (
        store.table(f"{name}_evaluation").read().first()
        for name in ("orphan_link", "origin")
    )
    assert (
        link_eval.reports > 3000
        and link_eval.share_right >= 0.99
        and link_eval.share_rightly_unlinked >= 0.7
    ), link_eval
    assert (
        origin_eval.reports > 500
        and origin_eval.mean_error <= 6
        and origin_eval.mean_error_without_history <= 60
    ), origin_eval
