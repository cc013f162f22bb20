"""Cluster cards into playing styles using k-means on the six unscaled stats."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from cardtape.functions.cards import has_all_stats, squared_distance, stat_vector
from cardtape.market import STATS
from cardtape.session import run_concurrently
from cardtape.sources.scratch import cached, materialize

Centroids = Sequence[Sequence[float]]

# K-means can converge to a poor local optimum, so keep the better of two initializations.
_NUM_INITS = 2

# A run has converged once no centroid moves by more than this many stat points.
_CONVERGENCE_TOLERANCE = 0.2

# Refinement then continues until at most this fraction of cards is closer to another cluster mean.
_MAX_MISASSIGNED_FRACTION = 0.05


def find_archetypes(
    card_stats: DataFrame, num_clusters: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Return each card's `archetype` and `distance` to its cluster mean, and the cluster means.

    Cards with a missing stat get nulls. Fewer than `num_clusters` clusters are returned only if
    there are fewer distinct stat vectors.
    """
    complete_cards = card_stats.where(has_all_stats())
    points = materialize(
        complete_cards.groupBy(stat_vector()).agg(count("*").alias("cards"))
    )
    centroids = _best_centres(points, num_clusters)
    while True:
        centroids = _reseed_empty_clusters(points, centroids, num_clusters)
        means = _cluster_means(points, centroids)
        new_centroids = _collect_centroids(means)
        if (
            _misassigned_fraction(points, centroids, new_centroids)
            <= _MAX_MISASSIGNED_FRACTION
        ):
            return _assign_clusters(card_stats, centroids, new_centroids), means
        centroids = new_centroids


def assign_archetypes(card_stats: DataFrame, means: DataFrame) -> DataFrame:
    """Assign new cards to the existing cluster with the nearest mean."""
    centroids = _collect_centroids(means)
    return _assign_clusters(card_stats, centroids, centroids)


def _best_centres(points: DataFrame, num_clusters: int) -> Centroids:
    sample = points.take(num_clusters + 1)
    if len(sample) <= num_clusters:
        return sorted(point["stats"] for point in sample)
    params = {
        "k": num_clusters,
        "weightCol": "cards",
        "tol": _CONVERGENCE_TOLERANCE,
        "maxIter": 100,
    }
    estimators = [KMeans(seed=seed, **params) for seed in range(_NUM_INITS)]
    with cached(
        points.select(array_to_vector("stats").alias("features"), "cards")
    ) as vectors:
        models = run_concurrently(
            points.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _cluster_means(points: DataFrame, centroids: Centroids) -> DataFrame:
    weight = col("cards")
    stat_means = (
        F.sum(col("stats")[axis] * weight) / F.sum(weight) for axis in range(len(STATS))
    )
    by_cluster = points.groupBy(
        _nearest_centroid(centroids)["archetype"].alias("archetype")
    )
    return materialize(
        by_cluster.agg(F.sum(weight).alias("cards"), array(*stat_means).alias("mean"))
    )


def _misassigned_fraction(
    points: DataFrame, centroids: Centroids, means: Centroids
) -> float:
    assigned_distance = squared_distance(
        col("stats"),
        _centroids_literal(means)[_nearest_centroid(centroids)["archetype"]],
    )
    misassigned = when(
        _nearest_centroid(means)["squared_distance"] < assigned_distance, col("cards")
    )
    return points.agg(F.sum(misassigned) / F.sum("cards")).first()[0] or 0.0


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while centroids:
        assigned = points.select("stats", inline(array(_nearest_centroid(centroids))))
        farthest = F.max(struct("squared_distance", "stats")).alias("farthest")
        nonempty_clusters = assigned.groupBy("archetype").agg(farthest).collect()
        centroids = [
            centroids[cluster["archetype"]] for cluster in sorted(nonempty_clusters)
        ]
        distance, stats = max(cluster["farthest"] for cluster in nonempty_clusters)
        if len(centroids) == num_clusters or distance == 0:
            break
        centroids.append(stats)
    return centroids


def _assign_clusters(
    card_stats: DataFrame, centroids: Centroids, means: Centroids
) -> DataFrame:
    cards = card_stats.select("*", stat_vector())
    assigned = cards.withColumn(
        "archetype", when(has_all_stats(), _nearest_centroid(centroids)["archetype"])
    )
    distance = sqrt(
        squared_distance(col("stats"), _centroids_literal(means)[col("archetype")])
    )
    return assigned.select("p_oid", "archetype", distance.alias("distance"))


def _nearest_centroid(centroids: Centroids) -> Column:
    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        distance = squared_distance(col("stats"), centroid)
        return struct(distance.alias("squared_distance"), cluster_id.alias("archetype"))

    return array_min(transform(_centroids_literal(centroids), build_candidate))


def _centroids_literal(centroids: Centroids) -> Column:
    return lit([list(centroid) for centroid in centroids]).cast("array<array<double>>")


def _collect_centroids(means: DataFrame) -> Centroids:
    return [mean for _, mean in sorted(means.select("archetype", "mean").collect())]
