import numpy as np
from pyspark.sql import DataFrame
from pytest import approx

from tests.builders import make_dataframe, rows
from weighbridge.operators import depots


def mean_distance(sites: np.ndarray, point: np.ndarray) -> float:
    return np.average(np.hypot(*(sites[:, :2] - point).T), weights=sites[:, 2])


def reference_min_distance(sites: np.ndarray) -> float:
    """Return the lowest weighted mean distance, evaluated at each site and at a 5,000-iteration Weiszfeld estimate."""
    estimate = sites[:, :2].mean(axis=0)
    for _ in range(5000):
        estimate = np.average(
            sites[:, :2],
            axis=0,
            weights=sites[:, 2] / (np.hypot(*(sites[:, :2] - estimate).T) + 1e-9),
        )
    return min(mean_distance(sites, point) for point in [estimate, *sites[:, :2]])


def assert_near_optimal(
    depots_df: DataFrame, sites_by_county: dict[str, np.ndarray]
) -> None:
    assert depots_df.count() == len(sites_by_county)
    for county, site_count, gallons, easting, northing, mean_km in rows(depots_df):
        sites = sites_by_county[county]
        min_distance = reference_min_distance(sites_by_county[county])
        assert (site_count, gallons) == (len(sites), approx(sites[:, 2].sum()))
        assert mean_km * 1000 == approx(
            mean_distance(sites, np.array([easting, northing])), abs=1e-6
        )
        assert mean_km * 1000 <= min_distance + max(min_distance * 1e-4, 1), county


def test_depot_locations_are_near_optimal_for_edge_case_layouts(spark):
    rng = np.random.default_rng(8)

    def make_cluster(
        x: float, y: float, stddev: float, gallons: float = 1
    ) -> np.ndarray:
        return np.column_stack(
            [rng.normal([x, y], stddev, (200, 2)), np.full(200, gallons)]
        )

    sites_by_county = {
        "one site": np.array([[4e5, 4e6, 10]]),
        "on a line": np.array([[4e5, 4e6, 1], [4.1e5, 4e6, 1], [4.9e5, 4e6, 1]]),
        "one site outweighs the rest": np.vstack(
            [make_cluster(4e5, 4e6, 3e4), [4.5e5, 4.1e6, 201]]
        ),
        "two nearly equal towns": np.vstack(
            [make_cluster(4e5, 4e6, 300), make_cluster(4.8e5, 4e6, 300, 1.001)]
        ),
        "a village and a far farm": np.vstack(
            [make_cluster(4e5, 4e6, 20), [7e5, 4.3e6, 0.5]]
        ),
        "scattered": make_cluster(5e5, 4.4e6, 4e4),
    }
    valid_rows = [
        (county, *map(float, site))
        for county, sites in sites_by_county.items()
        for site in sites
    ]
    invalid_rows = [
        (None, 1, 1, 1),
        ("scattered", None, None, 5),
        ("scattered", 1, 1, 0),
        ("no oil", 1, 1, None),
    ]
    schema = "county_name string, easting double, northing double, gallons double"
    assert_near_optimal(
        depots.depot_locations(
            make_dataframe(spark, schema, valid_rows + invalid_rows)
        ),
        sites_by_county,
    )
