"""Clustering of countries into peer groups by income, density and size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.functions.values import all_of, is_finite_positive
from fillgate.operators.joins import join_lookup
from fillgate.plans.country import MEASURES
from fillgate.plans.publishing import ROW_SEQ
from fillgate.workspace import ensure_checkpointed

FEATURE_COLUMNS = ("income", "density", "size")
CLUSTER = "cluster_id"


def peer_clusters(
    countries: DataFrame, k: int = 8, min_stable_fraction: float = 0.95
) -> DataFrame:
    """Run k-means on standardised log features of the rows whose three measures are positive.

    Returns each row's `cluster_id` and its `distance` to that cluster's centroid. There are fewer
    than `k` clusters only if there are fewer than `k` distinct points. Points are reassigned until
    at least `min_stable_fraction` of them are already assigned to their nearest centroid.
    """
    points = ensure_checkpointed(_standardize_features(countries))
    assignments = _k_means(points, k)
    while True:
        assignments = _fill_empty_clusters(assignments, k)
        centroids = assignments.groupBy(CLUSTER).avg(*FEATURE_COLUMNS).collect() or [
            (0, 0.0, 0.0, 0.0)
        ]
        candidates = F.array(
            *(
                _centroid_candidate(cluster_id, centroid)
                for cluster_id, *centroid in centroids
            )
        )
        current_distance = F.filter(candidates, lambda c: c[CLUSTER] == F.col(CLUSTER))[
            0
        ]["distance"]
        nearest = F.array_min(candidates)
        (stable_fraction,) = assignments.agg(
            F.avg((current_distance <= nearest["distance"]).cast("int"))
        ).first()
        if stable_fraction is None or stable_fraction >= min_stable_fraction:
            return assignments.select(
                ROW_SEQ, CLUSTER, current_distance.alias("distance")
            )
        assignments = points.withColumn(CLUSTER, nearest[CLUSTER])


def _centroid_candidate(cluster_id: int, centroid: Sequence[float]) -> Column:
    distance = F.sqrt(
        sum((F.col(name) - mean) ** 2 for name, mean in zip(FEATURE_COLUMNS, centroid))
    )
    return F.struct(distance.alias("distance"), F.lit(cluster_id).alias(CLUSTER))


def _standardize_features(countries: DataFrame) -> DataFrame:
    population, gdp, area = map(F.col, MEASURES)
    points = countries.filter(all_of(map(is_finite_positive, MEASURES))).select(
        ROW_SEQ,
        F.log(gdp / population).alias("income"),
        F.log(population / area).alias("density"),
        F.log(population).alias("size"),
    )
    feature_stats = points.agg(
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
        *(F.stddev_pop(name).alias(f"spread_{name}") for name in FEATURE_COLUMNS),
    )
    scaled = (
        F.try_divide(F.col(name) - F.col(f"mean_{name}"), f"spread_{name}").alias(name)
        for name in FEATURE_COLUMNS
    )
    return (
        join_lookup(points, feature_stats, [])
        .select(ROW_SEQ, *scaled)
        .fillna(0.0, list(FEATURE_COLUMNS))
    )


def _k_means(points: DataFrame, k: int) -> DataFrame:
    if points.count() <= k:
        return points.withColumn(CLUSTER, F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    # Use the row solver because the block solver can fail when it finds fewer than k centroids.
    k_means = KMeans(
        k=k, maxIter=30, tol=0.02, solver="row", seed=0, predictionCol=CLUSTER
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Reseed each empty cluster with a point from a cluster that has multiple distinct points."""
    point = F.struct(*FEATURE_COLUMNS)
    while True:
        bounds = assignments.groupBy(CLUSTER).agg(F.min(point), F.max(point)).collect()
        empty_clusters = set(range(k)) - {cluster_id for cluster_id, _, _ in bounds}
        seed_points = [
            max_point for _, min_point, max_point in bounds if min_point != max_point
        ]
        if not empty_clusters or not seed_points:
            return assignments
        is_seed = all_of(
            F.col(name) == value
            for name, value in zip(FEATURE_COLUMNS, max(seed_points))
        )
        new_cluster = F.when(is_seed, min(empty_clusters)).otherwise(F.col(CLUSTER))
        assignments = assignments.withColumn(CLUSTER, new_cluster)
