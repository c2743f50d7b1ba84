"""Cluster factor profiles into financial styles with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7
MAX_ITERATIONS = 25
# Profiles are measured in standard deviations. Centroids that move less than this have converged.
CONVERGENCE_TOLERANCE = 0.01


def assign_style_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` ID in ``[0, num_clusters)`` to each profile."""
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        solver="row",
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def summarize_style_clusters(clustered_df: DataFrame, num_dimensions: int) -> DataFrame:
    """Return the centroid (``mean``) and ``size`` of each cluster."""
    mean_exprs = ", ".join(f"avg(profile[{dim}])" for dim in range(num_dimensions))
    return clustered_df.groupBy("cluster").agg(
        F.expr(f"array({mean_exprs}) AS mean"), F.count("*").alias("size")
    )


def compute_centroid_distances(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Return each profile's Euclidean ``distance`` to its centroid. Only one row per cluster is broadcast."""
    squared_diffs_expr = "zip_with(profile, mean, (x, m) -> pow(x - m, 2))"
    distance_expr = (
        f"sqrt(aggregate({squared_diffs_expr}, 0D, (total, square) -> total + square))"
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster").selectExpr(
        "cik", "fiscal_year", "cluster", f"{distance_expr} AS distance"
    )
