"""Cluster player performances into play styles with k-means on per-minute stats."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import open_silver
from matchlake.sources.location import materialize

STATS = (
    "kills",
    "deaths",
    "assists",
    "gold_earned",
    "total_damage_dealt_to_champions",
    "total_minions_killed",
    "vision_score",
)
MIN_SECONDS_PLAYED = 600


def cluster_playstyles(
    participants: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each performance's `cluster_id` and `squared_distance` to its centroid.

    Rows with null stats or too little time played are dropped. Stats are converted to
    per-minute rates and standardized to mean 0 and standard deviation 1.
    """
    eligible = participants.filter(F.col("time_played") >= MIN_SECONDS_PLAYED).dropna(
        subset=STATS
    )
    rate_exprs = (f"{stat} / time_played * 60 AS {stat}" for stat in STATS)
    rates, _ = materialize(eligible.selectExpr(*PARTICIPANTS.keys, *rate_exprs))
    scaled_exprs = _standardized_stat_exprs(rates)
    if not scaled_exprs:
        return rates.selectExpr(
            *PARTICIPANTS.keys, "0 AS cluster_id", "0D AS squared_distance"
        )
    points = rates.selectExpr(
        *PARTICIPANTS.keys, f"array({', '.join(scaled_exprs)}) AS point"
    )
    points = points.withColumn("features", array_to_vector(F.col("point")))
    model = KMeans(k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id").fit(
        points
    )
    clustered = _fill_empty_clusters(
        model.transform(points), num_clusters, len(scaled_exprs)
    )
    return clustered.select(*PARTICIPANTS.keys, "cluster_id", "squared_distance")


def playstyle_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each performance of at least ten minutes to one of five play styles."""
    return cluster_playstyles(
        open_silver(spark, folder).read(PARTICIPANTS.only("time_played", *STATS))
    )


def _standardized_stat_exprs(rates: DataFrame) -> list[str]:
    """Build a z-score SQL expression per stat. Constant stats add no distance and are omitted."""
    moment_exprs = (
        f"IF(min({s}) < max({s}), array(avg({s}), stddev_pop({s})), NULL)"
        for s in STATS
    )
    stat_moments = zip(STATS, rates.selectExpr(*moment_exprs).first())
    return [
        f"({stat} - {moments[0]}D) / {moments[1]}D"
        for stat, moments in stat_moments
        if moments
    ]


def _fill_empty_clusters(
    assigned: DataFrame, num_clusters: int, dimensions: int
) -> DataFrame:
    """Fill empty clusters and add each point's squared distance to its centroid.

    K-means can leave a cluster empty. It then gets the farthest point of any cluster that has
    more than one distinct point. Centroids are recomputed because the fitted centers only
    approximate the true cluster means.
    """
    centroid = F.array(*(F.expr(f"avg(point[{axis}])") for axis in range(dimensions)))
    while True:
        centroids = dict(assigned.groupBy("cluster_id").agg(centroid).collect())
        with_distances = assigned.withColumn(
            "squared_distance", _squared_distance_to_centroid(centroids)
        )
        if len(centroids) == num_clusters:
            return with_distances
        clusters = with_distances.groupBy("cluster_id").agg(
            F.expr("min(point) <> max(point) AS is_mixed"),
            F.expr("max(struct(squared_distance, point)) AS farthest"),
        )
        (point,) = clusters.filter("is_mixed").selectExpr("max(farthest).point").first()
        if point is None:
            return with_distances
        new_cluster_id = F.when(
            F.col("point") == F.lit(point),
            min(set(range(num_clusters)) - set(centroids)),
        )
        assigned = assigned.withColumn(
            "cluster_id", new_cluster_id.otherwise(F.col("cluster_id"))
        )


def _squared_distance_to_centroid(centroids: dict[int, list[float]]) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )

    cases = " ".join(
        f"WHEN {cluster} THEN {build_distance_sql(centroid)}"
        for cluster, centroid in centroids.items()
    )
    return F.expr(f"CASE cluster_id {cases} END")
