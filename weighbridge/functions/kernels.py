"""Numerical kernel that runs in Python workers, on input whose size has already been bounded in Spark."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def minimax_geometric_median(
    cells: pd.DataFrame, tolerance: float
) -> tuple[float, float, float]:
    """Find the point that minimises the maximum weighted mean distance to several point sets.

    ``cells`` has the columns ``x``, ``y``, ``weight`` and ``attempt`` (the index of the point set). Returns the point
    and a lower bound on that distance, accurate to ``tolerance``. Uses the ellipsoid method, which, unlike Weiszfeld's
    algorithm, does not slow down when the optimum coincides with an input point.
    """
    points = cells[["x", "y"]].to_numpy()
    group_ids = cells["attempt"].to_numpy()
    weights = (
        cells["weight"] / cells.groupby("attempt")["weight"].transform("sum")
    ).to_numpy()
    centre = points.mean(axis=0)
    axes = np.eye(2) * (np.hypot(*(points - centre).T).max() + tolerance)
    best_point = centre
    best_cost = np.inf
    lower_bound = 0.0
    while True:
        distances = np.hypot(*(centre - points).T)
        costs = np.bincount(group_ids, weights * distances)
        active_mask = (group_ids == costs.argmax()) & (distances > 0)
        subgradient = (
            (weights[active_mask] / distances[active_mask])
            @ (centre - points[active_mask])
            @ axes
        )
        max_improvement = np.hypot(*subgradient)
        if costs.max() < best_cost:
            best_point, best_cost = centre, costs.max()
        lower_bound = max(lower_bound, costs.max() - max_improvement)
        if not (best_cost - lower_bound > tolerance and max_improvement > 0):
            return best_point[0], best_point[1], lower_bound
        direction = subgradient / max_improvement
        centre = centre - axes @ direction / 3
        axes = (
            (axes + (3**-0.5 - 1) * np.outer(axes @ direction, direction)) * 2 * 3**-0.5
        )
