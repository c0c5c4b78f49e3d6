from math import cos, radians
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import struct

from tests.builders import (
    DROP_OFF_COLUMN,
    make_box_ring,
    make_dataframe,
    make_boundary,
    report,
    rows,
    make_site,
)
from tests.comparison import assert_same_rows, run_sql
from weighbridge.operators import graph, names, skew
from weighbridge.plans import linking, linking_sql


def test_connected_components_handles_long_chains_stars_and_isolated_nodes(
    spark, either_join
):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, n) for n in range(300, 599)),
        (600, 601),
        (601, 600),
        (602, 602),
    ]
    edges_df = make_dataframe(spark, "a bigint, b bigint", edges).selectExpr(
        "struct(a AS id) AS a", "struct(b AS id) AS b"
    )
    components_df = graph.connected_components(
        spark.range(604).select(struct("id").alias("node")), edges_df
    )
    expected_components = [(0, 300), (300, 300), (600, 2), (602, 1), (603, 1)]
    assert rows(components_df.selectExpr("node.id", "first.id AS first", "size")) == [
        (min_id + n, min_id, size)
        for min_id, size in expected_components
        for n in range(size)
    ]


def test_operator_groups_link_across_years_and_ignore_placeholders(spark, data):
    export = [
        report("C", "2024", phone="(100) 555-0101"),
        report("B", "2020", phone="100.555.0101"),
        report("B", "2021", website=" Shared.example"),
        report("A", website="shared.example"),
        *(report(facility, phone="call us", website="none") for facility in "XY"),
    ]
    assert rows(linking.operator_groups(spark, data(annual_reports=export))) == [
        *((facility, "A", 3) for facility in "ABC"),
        ("X", "X", 1),
        ("Y", "Y", 1),
    ]


def scattered(
    rng: Random, centre: tuple[float, float], max_offset_km: float
) -> tuple[float, float]:
    lon, lat = centre
    lon_offset = rng.uniform(-max_offset_km, max_offset_km) / 111 / cos(radians(lat))
    return (lon + lon_offset + 180) % 360 - 180, min(
        lat + rng.uniform(-max_offset_km, max_offset_km) / 111, 90
    )


def test_site_clusters_match_brute_force(spark, data):
    rng = Random(2)
    regions = [
        ((-111.5, 40.5), 3),
        ((-111.5, 40.5), 0),
        ((180, -20), 2),
        ((30, 89.99), 2),
    ]
    dense_clusters = [(scattered(rng, (10, 50), 1.5), 0.04) for _ in range(40)]
    sites = [
        make_site(
            row,
            at=scattered(rng, *rng.choice(rng.choice([regions, dense_clusters]))),
            facility_name=rng.choice(["Oak Yard", "OAK-YARD", "1005550101", None]),
            phone_no_=rng.choice(["(100) 555-0101", None, None, None]),
        )
        for row in range(1200)
    ]
    data_dir = data(facility_sheet=sites[:700], used_oil_sheet=sites[700:])
    expected = run_sql(linking_sql.DUPLICATE_SITE_CLUSTERS, data_dir)
    assert_same_rows(
        linking.duplicate_site_clusters(spark, data_dir).toArrow(), expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, skew.MAX_BROADCAST_ROWS])
def test_nearest_sites_match_brute_force(spark, data, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(4)
    regions = [
        ((-111.5, 40.5), 0),
        ((-111.5, 40.5), 0.01),
        ((-111, 40), 300),
        ((180, 10), 50),
        ((20, -60), 2000),
    ]
    site_types = [
        ("Landfill", "Yes"),
        ("Landfill", "No"),
        ("Landfill", None),
        ("Far", "No"),
        ("Nowhere", "yes"),
    ]
    site_attrs = [
        dict(zip(("facility_type", DROP_OFF_COLUMN), rng.choice(site_types)))
        for _ in range(2500)
    ]
    data_dir = data(
        facility_sheet=[
            make_site(n, at=scattered(rng, *rng.choice(regions)), **attrs)
            for n, attrs in enumerate(site_attrs)
        ],
        used_oil_sheet=[
            make_site(1, at=(70, -40), facility_type="Far", **{DROP_OFF_COLUMN: "Yes"})
        ],
        county_boundaries=[
            make_boundary(1, "WORLD", make_box_ring(-181, -91, 181, 91))
        ],
    )
    expected = run_sql(linking_sql.NEAREST_DROP_OFF_SITE, data_dir)
    assert_same_rows(linking.nearest_drop_off_site(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("block_size", [4, 10_000])
def test_similar_names_match_brute_force(spark, monkeypatch, block_size):
    monkeypatch.setattr(names, "MAX_BLOCK_SIZE", block_size)
    rng = Random(6)

    def make_name_with_typos() -> str:
        letters = list(rng.choice(["a", "abab", "aaaaaaa", "oakrecycling"]))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(letters) + 1)
            letters[index : index + rng.randrange(2)] = rng.choice(["", "a", "b", "k"])
        return "".join(letters) or "b"

    queries, candidates = (
        sorted({make_name_with_typos() for _ in range(400)}) for _ in range(2)
    )
    sql = "SELECT a, b, levenshtein(a, b) AS d FROM unnest(?) AS x(a), unnest(?) AS y(b) WHERE d <= 2 ORDER BY ALL"
    matches_df = names.similar_names(
        *(
            make_dataframe(spark, "name string", zip(side))
            for side in (queries, candidates)
        )
    )
    assert rows(matches_df) == duckdb.execute(sql, [queries, candidates]).fetchall()


def test_unlisted_facilities_match_most_similar_unmatched_sheet_row(spark, data):
    listed_sites = [
        ("1", "Oak Yard"),
        ("TBD", "Oak Yards"),
        (None, "OAK-YARD"),
        ("9", "oak yard"),
        ("8", "Elm Tip"),
    ]
    data_dir = data(
        annual_reports=[
            report("SW01", name="Oak Yard"),
            report("SW02", name="Oak Yard"),
            report("SW03", name="?"),
        ],
        facility_sheet=[
            make_site(row, id_, facility_name=name)
            for row, (id_, name) in enumerate(listed_sites)
        ],
    )
    assert rows(linking.match_unlisted_facilities(spark, data_dir)) == [
        ("SW02", 2, 0, 3)
    ]
