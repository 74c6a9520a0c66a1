"""Cluster players into five styles using k-means on their share of games in each opening family.

Centroids are initialised to one-hot vectors, one per family. This makes the result deterministic and never
worse than grouping players by their most-played family. Spark's `KMeans` does not accept initial centroids.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    get,
    lit,
    sqrt,
    struct,
    transform,
)

from rookery.functions.chess import OPENING_FAMILIES, opening_family
from rookery.operators.games import filter_valid_eco_games
from rookery.operators.sides import get_player_sides

SHARE_COLUMNS = tuple(f"share_{family.lower()}" for family in OPENING_FAMILIES)


def family_shares(games: DataFrame, min_games: int = 10) -> DataFrame:
    """Compute `share_a` to `share_e` for players with at least `min_games` games with a valid ECO code."""
    shares = [
        avg((opening_family(col("eco")) == family).cast("int")).alias(name)
        for family, name in zip(OPENING_FAMILIES, SHARE_COLUMNS)
    ]
    players = (
        get_player_sides(filter_valid_eco_games(games))
        .groupBy("player")
        .agg(count("*").alias("n"), *shares)
    )
    return players.filter(col("n") >= min_games).drop("n")


def _distance(point: Column) -> Column:
    return sqrt(
        sum(
            F.pow(col(name) - point[axis], 2) for axis, name in enumerate(SHARE_COLUMNS)
        )
    )


def _nearest_cluster(centroids: list[list[float]]) -> Column:
    def build_sort_key(centroid: Column, cluster: Column) -> Column:
        return struct(_distance(centroid), cluster.alias("cluster"))

    return array_min(transform(lit(centroids), build_sort_key)).getField("cluster")


def fit(shares: DataFrame, path: str, tolerance: float = 0.002) -> None:
    """Run k-means on materialised `family_shares` until no centroid moves by more than `tolerance`.

    Each cluster is saved with the centroid used for assignment (`centre`) and the `mean` of its players.
    """
    means = [
        [float(row == column) for column in SHARE_COLUMNS] for row in SHARE_COLUMNS
    ]
    while True:
        centroids = means
        clusters = shares.groupBy(_nearest_cluster(centroids)).agg(
            array(*map(avg, SHARE_COLUMNS))
        )
        means_by_cluster = dict(clusters.collect())
        means = [
            means_by_cluster.get(cluster, centroid)
            for cluster, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, centroids, means)) <= tolerance:
            break
    rows = [
        struct(
            lit(cluster).alias("cluster"),
            lit(centroid).alias("centre"),
            lit(mean).alias("mean"),
        )
        for cluster, (centroid, mean) in enumerate(zip(centroids, means))
    ]
    shares.sparkSession.tvf.inline(array(*rows)).write.parquet(path)


def predict(shares: DataFrame, path: str) -> DataFrame:
    """Add each player's `cluster` and their Euclidean `distance` from that cluster's training mean."""
    model = sorted(shares.sparkSession.read.parquet(path).collect())
    assigned = shares.withColumn(
        "cluster", _nearest_cluster([row.centre for row in model])
    )
    mean = get(lit([row.mean for row in model]), col("cluster"))
    return assigned.withColumn("distance", _distance(mean))
