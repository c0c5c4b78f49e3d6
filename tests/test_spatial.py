from math import cos, sin

import pytest
from pytest import approx

from tests.builders import make_dataframe, rows
from weighbridge.operators import spatial


def test_reprojection_round_trips_across_utm_zone(spark):
    coords = [
        (-114 + lon_step / 2, lat, -114 + lon_step / 2, lat)
        for lon_step in range(13)
        for lat in range(0, 85, 7)
    ]
    points_df = make_dataframe(
        spark, "x double, y double, x0 double, y0 double", coords
    )
    projected_df = spatial.reproject_points(points_df, "x", "y", 4326, 26912)
    for x, y, *original in rows(
        spatial.reproject_points(projected_df, "x", "y", 26912, 4326)
    ):
        assert [x, y] == approx(original, abs=1e-9)
