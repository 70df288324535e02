"""Cluster stops by punctuality using k-means.

Centroids are initialized from equal-width bins of overall punctuality and empty clusters are
reseeded, so results are deterministic and no cluster is missing. Only centroids are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.analysis.stops import MIN_DELAYS_PER_STOP
from stopclock.functions.numbers import ratio
from stopclock.marts.tallies import (
    ON_TIME_LIMITS,
    STOP,
    filter_non_cancelled,
    rollup_by_dimensions,
)
from stopclock.workspace import materialize

NUM_CLUSTERS = 4

# K-means has converged when no centroid moves further than this.
CONVERGENCE_TOLERANCE = 0.005

_SHARE_COLUMNS = [f"share_lte{limit}" for limit in ON_TIME_LIMITS]
_RANKING_SHARE_INDEX = _SHARE_COLUMNS.index("share_lte5")

Profile = Sequence[float]


def assign_punctuality_clusters(tallies_df: DataFrame) -> DataFrame:
    """Return the on-time shares and cluster of each stop with enough observations; cluster 0 is the most punctual."""
    shares = [
        ratio(f"count_lte{limit}", "delay_count").alias(name)
        for limit, name in zip(ON_TIME_LIMITS, _SHARE_COLUMNS)
    ]
    eligible_df = rollup_by_dimensions(filter_non_cancelled(tallies_df), STOP).filter(
        F.col("delay_count") >= MIN_DELAYS_PER_STOP
    )
    stops_df = materialize(eligible_df.select("origin_id", "delay_count", *shares))

    centroids = _initialize_centroids(stops_df)
    if not centroids:
        return stops_df.withColumn("cluster_no", F.lit(0))
    while True:
        means = _compute_centroids(stops_df, _nearest_centroid(centroids))
        converged = (
            len(means) == len(centroids)
            and max(map(math.dist, centroids, means)) <= CONVERGENCE_TOLERANCE
        )
        new_seeds = (
            _find_farthest_profile(stops_df, means) if len(means) < NUM_CLUSTERS else []
        )
        if converged and not new_seeds:
            break
        centroids = means + new_seeds

    ranked_means = sorted(means, key=_punctuality_sort_key, reverse=True)
    cluster_ranks = [ranked_means.index(mean) for mean in means]
    return stops_df.withColumn(
        "cluster_no", F.get(F.lit(cluster_ranks), _nearest_centroid(centroids))
    )


def _punctuality_sort_key(centre: Profile) -> tuple[float, float]:
    """Rank by the five-minute share, rounded to remove floating-point noise; break ties by the sum of all shares."""
    return round(centre[_RANKING_SHARE_INDEX], 12), sum(centre)


def _initialize_centroids(stops_df: DataFrame) -> list[Profile]:
    scored_df = stops_df.withColumn("score", F.expr(" + ".join(_SHARE_COLUMNS)))
    bounds = scored_df.approxQuantile("score", [0.01, 0.99], 0.001)
    if not bounds:
        return []
    bin_edges = [
        bounds[0] + (bounds[1] - bounds[0]) * i / NUM_CLUSTERS
        for i in range(1, NUM_CLUSTERS)
    ]
    return _compute_centroids(
        scored_df,
        sum(
            ((F.col("score") > edge).cast("int") for edge in bin_edges), start=F.lit(0)
        ),
    )


def _compute_centroids(stops_df: DataFrame, cluster_index: Column) -> list[Profile]:
    """Return the mean profile of each non-empty cluster, ordered by cluster index."""
    means_df = (
        stops_df.withColumn("cluster", cluster_index)
        .groupBy("cluster")
        .avg(*_SHARE_COLUMNS)
    )
    return [row[1:] for row in sorted(means_df.collect())]


def _find_farthest_profile(
    stops_df: DataFrame, centroids: Sequence[Profile]
) -> list[Profile]:
    """Return the profile farthest from its centroid among clusters that can be split, or an empty list if none can."""
    profile = F.array(*_SHARE_COLUMNS)
    distance = F.array_min(_squared_distances(centroids))
    clusters_df = stops_df.groupBy(_nearest_centroid(centroids)).agg(
        (F.min(profile) != F.max(profile)).alias("mixed"),
        F.max(F.struct(distance, profile.alias("profile"))).alias("worst"),
    )
    return [
        row["worst"]["profile"]
        for row in clusters_df.filter("mixed").orderBy(F.desc("worst")).take(1)
    ]


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Sequence[Profile]) -> Column:
    def squared_distance(centre: Profile) -> Column:
        return F.expr(
            " + ".join(
                f"pow({share} - {value!r}D, 2)"
                for share, value in zip(_SHARE_COLUMNS, centre)
            )
        )

    return F.array(*map(squared_distance, centroids))
