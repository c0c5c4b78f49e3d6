"""Weighted geometric median per county: the point that minimises gallon-weighted distance to its used-oil centres.

The standard iterative algorithm scans all sites dozens or hundreds of times. Here each pass computes a candidate's
exact cost and aggregates the sites into a bounded number of polar cells, fine near the candidate and coarse far from
it. Replacing a cell's sites with their weighted centroid never increases the cost from any point, so the minimum cost
over the cells is a lower bound on the true optimum, and its location is the next candidate. A county converges when
a candidate is within tolerance of its lower bound, usually on the second or third pass.
"""

from functools import reduce
from itertools import count
from math import pi

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, expr, floor, greatest, hypot, lit, log

from weighbridge.functions.kernels import minimax_geometric_median
from weighbridge.operators.skew import broadcast_if_small, lookup
from weighbridge.sources.workspace import stage, stage_with_count

# Convergence tolerances: a depot's mean distance may exceed the optimum by this fraction or by this many metres.
RELATIVE_TOLERANCE = 5e-5
TOLERANCE_METRES = 0.5

# A centroid underestimates the distance to its sector's sites by at most 2e-5 (relative); keep this below tolerance.
_SECTORS = 512
# At this ratio, 90 rings span the grid zone, so each pass produces fewer than 50,000 cells per county.
_RING_RATIO = 1.2

_RESULT_SCHEMA = """
    county_name string, sites bigint, gallons double, easting double, northing double, mean_metres double,
    next_x double, next_y double, floor_metres double
"""


def depot_locations(centres: DataFrame) -> DataFrame:
    """Find the best depot per ``county_name`` for centres with ``easting``, ``northing`` and positive ``gallons``."""
    centres = stage(
        centres.select("county_name", "easting", "northing", "gallons")
        .dropna()
        .where("gallons > 0")
    )
    candidates = (
        centres.groupBy("county_name")
        .agg(*_centroid())
        .toDF("county_name", "trial_x", "trial_y")
    )
    candidates, county_count = stage_with_count(candidates)
    tolerance = greatest(
        col("floor_metres") * RELATIVE_TOLERANCE, lit(TOLERANCE_METRES)
    )
    not_converged = col("mean_metres") > col("floor_metres") + tolerance
    cells_by_iteration = []
    for iteration in count():
        cells = _aggregate_polar_cells(
            centres, broadcast_if_small(candidates, county_count)
        )
        cells_by_iteration.append(stage(cells.withColumn("attempt", lit(iteration))))
        results = stage(
            _evaluate_candidates(reduce(DataFrame.unionByName, cells_by_iteration))
        )
        candidates = results.where(not_converged).selectExpr(
            "county_name", "next_x AS trial_x", "next_y AS trial_y"
        )
        if candidates.isEmpty():
            break
    mean_km = (col("mean_metres") / 1000).alias("mean_km")
    return results.select(
        "county_name", "sites", "gallons", "easting", "northing", mean_km
    )


def _centroid() -> list[Column]:
    return [
        expr("sum(gallons * easting) / sum(gallons) AS x"),
        expr("sum(gallons * northing) / sum(gallons) AS y"),
    ]


def _aggregate_polar_cells(centres: DataFrame, candidates: DataFrame) -> DataFrame:
    dx = col("easting") - col("trial_x")
    dy = col("northing") - col("trial_y")
    sector = floor(atan2(dy, dx) / (2 * pi) * _SECTORS).alias("sector")
    ring = floor(log(_RING_RATIO, 1 + hypot(dx, dy))).alias("ring")
    return (
        lookup(centres, candidates, ["county_name"], "inner")
        .groupBy("county_name", "trial_x", "trial_y", sector, ring)
        .agg(
            *_centroid(),
            F.count("*").alias("sites"),
            F.sum("gallons").alias("weight"),
            F.sum(col("gallons") * hypot(dx, dy)).alias("haul"),
        )
    )


def _evaluate_candidates(cells: DataFrame) -> DataFrame:
    """Return each county's best candidate so far, the lower bound on its cost, and the next candidate."""

    def evaluate_county(pdf: pd.DataFrame) -> pd.DataFrame:
        candidates = pdf.groupby(["attempt", "trial_x", "trial_y"], as_index=False)[
            ["sites", "weight", "haul"]
        ].sum()
        best = min(candidates.itertuples(), key=lambda candidate: candidate.haul)
        best_values = (
            best.sites,
            best.weight,
            best.trial_x,
            best.trial_y,
            best.haul / best.weight,
        )
        return pd.DataFrame(
            [
                (
                    pdf.county_name.iloc[0],
                    *best_values,
                    *minimax_geometric_median(pdf, TOLERANCE_METRES / 50),
                )
            ]
        )

    return cells.groupBy("county_name").applyInPandas(evaluate_county, _RESULT_SCHEMA)
