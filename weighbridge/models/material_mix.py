"""Cluster recyclers into peer groups by material mix, regardless of their size.

A single k-means run often converges to a local optimum with two centroids in one group and none in another, and each
restart costs a full set of passes over the data. Instead, Spark fits several times the requested number of centroids
once, and those few dozen are merged on the driver.
"""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    posexplode,
)

from weighbridge import fields
from weighbridge.functions.arrays import name_at, packed
from weighbridge.functions.labels import material_label
from weighbridge.functions.numbers import row_total
from weighbridge.models.common import SEED, fractions_of

_EXTRA_CENTRES = 4
_PASSES = 6


def compute_material_mixes(dated: DataFrame) -> DataFrame:
    """Compute the recycled material fractions (``mix``) of each report with a positive total and no negative values."""
    columns = fields.RECYCLED.material_columns
    with_total_df = dated.withColumn("material_sum", row_total(columns))
    valid_df = with_total_df.filter(
        (col("material_sum") > 0) & (array_min(packed(columns)) >= 0)
    )
    return valid_df.select(
        "facility_id",
        "data_year",
        array(*fractions_of("material_sum", columns)).alias("mix"),
    )


def fit(df: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fit ``n_clusters`` centroids, or one per distinct mix if there are fewer."""
    if df.isEmpty():
        return []
    features_df = df.select(array_to_vector("mix").alias("features"))
    model = KMeans(k=n_clusters * _EXTRA_CENTRES, maxIter=_PASSES, seed=SEED).fit(
        features_df
    )
    clusters = [
        (size, centroid)
        for size, centroid in zip(model.summary.clusterSizes, model.clusterCenters())
        if size
    ]
    while len(clusters) > n_clusters:
        clusters = _merge_closest_clusters(clusters)
    centroids = [
        centroid.tolist()
        for _, centroid in sorted(clusters, key=lambda cluster: -cluster[0])
    ]
    # Sample-based initialisation can miss rare mixes when a few others account for nearly all reports.
    while len(centroids) < n_clusters:
        farthest = (
            assign(df, centroids).orderBy(desc("squared_distance"), "mix").first()
        )
        if farthest.squared_distance < 1e-24:
            break
        centroids.append(farthest.mix)
    return centroids


def _merge_closest_clusters(
    clusters: list[tuple[int, np.ndarray]],
) -> list[tuple[int, np.ndarray]]:
    """Merge the pair of clusters that least increases the within-cluster sum of squares (Ward linkage)."""

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (size_a, a), (size_b, b) = (clusters[i] for i in pair)
        return size_a * size_b / (size_a + size_b) * float((a - b) @ (a - b))

    closest_pair = min(combinations(range(len(clusters)), 2), key=compute_merge_cost)
    sizes, centroids = zip(*(clusters[i] for i in closest_pair))
    remaining = [cluster for i, cluster in enumerate(clusters) if i not in closest_pair]
    return [*remaining, (sum(sizes), np.average(centroids, axis=0, weights=sizes))]


def assign(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of each mix's nearest centroid as ``cluster``, and the ``squared_distance`` to it."""
    if not centroids:
        return df.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS squared_distance"
        )
    distances = (
        " + ".join(f"pow(mix[{i}] - {x!r}D, 2)" for i, x in enumerate(centroid))
        for centroid in centroids
    )
    min_dist = array_min("distances")
    nearest = {
        "cluster": (array_position("distances", min_dist) - 1).cast("int"),
        "squared_distance": min_dist,
    }
    return (
        df.withColumn("distances", array(*map(expr, distances)))
        .withColumns(nearest)
        .drop("distances")
    )


def summarize_clusters(
    assigned_df: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Return one row per cluster and material, with the cluster size (``reports``) and the centroid's ``fraction``."""
    material_names = [
        fields.exported_name(label) for label in fields.RECYCLED.materials
    ]
    centroid = get(lit(centroids).cast("array<array<double>>"), col("cluster"))
    sizes_df = assigned_df.groupBy("cluster").agg(count("*").alias("reports"))
    return sizes_df.select("*", posexplode(centroid).alias("pos", "fraction")).select(
        "cluster",
        "reports",
        material_label(name_at(material_names, col("pos"))).alias("material"),
        "fraction",
    )
