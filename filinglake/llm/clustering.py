"""K-means clustering of embeddings, for balancing or pruning a corpus by topic.

This is Lloyd's algorithm in integer arithmetic, so the result does not depend on how the rows are partitioned.
Vectors are assigned through ``va_file`` and aggregated map-side. Each iteration shuffles one partial sum per task,
cluster and dimension, regardless of cluster size, and only the centroids are collected to the driver.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm.va_file import VaFile, to_array_literal
from filinglake.scratch import empty, materialize

MEMBERS_SCHEMA = "vec_id long, cluster int, distance long, contenders int"


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for ``rounds`` k-means iterations with ``clusters`` centroids, on embeddings of length ``dimensions``.

    Each component x is quantized to floor(``scale`` * x). ``seed`` selects the initial centroids. ``bits`` per
    dimension controls how often a full vector is read, and never affects the cluster assignments.
    """

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: float = 64.0
    seed: int = 1
    bits: int = 5


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, one per row, and the materialized cluster assignments in ``members``.

    Each member has a ``vec_id``, a ``cluster``, the squared ``distance`` to that centroid, and ``contenders``, the
    number of candidate centroids left after pruning. A value of 1 means it was assigned without the full vector.
    """

    centroids: np.ndarray
    members: DataFrame

    def centroid(self) -> Column:
        """Return a column with the centroid vector of each member's cluster."""
        return to_array_literal(self.centroids)[F.col("cluster")]

    def with_inertia(self) -> DataFrame:
        """Return the members with the sum of squared distances per cluster (``cluster_inertia``) and overall (``inertia``)."""
        distance_sums = dict(
            self.members.groupBy("cluster").agg(F.sum("distance")).collect()
        )
        cluster_inertia = np.array(
            [distance_sums.get(cluster, 0) for cluster in range(len(self.centroids))],
            np.int64,
        )
        total_inertia = F.lit(sum(distance_sums.values())).cast("long")
        return self.members.withColumns(
            {
                "cluster_inertia": to_array_literal(cluster_inertia)[F.col("cluster")],
                "inertia": total_inertia,
            }
        )


def cluster_embeddings(
    embeddings: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> ClusteringResult:
    """Run k-means on rows of ``vec_id`` and ``embedding``; other columns are ignored.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, numbered in that order; null ids
    sort last, and duplicate ids are ordered by vector. Each iteration assigns every vector to the nearest centroid,
    breaking ties by lowest cluster id, and updates each non-empty cluster's centroid to its mean, rounded down. A final
    pass then reassigns all vectors.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate
    rows are all counted and returned. With fewer vectors than clusters there is one centroid per vector, so empty input
    yields none. Raises ``ValueError`` if vectors are so far apart that a squared distance could overflow 64 bits.
    """
    va_file = VaFile.build(_quantize_embeddings(embeddings, config), config.bits)
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    candidates = va_file.rows.select(seeded_hash.alias("draw"), "vector").orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    centroids = np.array(
        [row.vector for row in candidates.take(config.clusters)], np.int64
    )
    if not len(centroids):
        return ClusteringResult(
            centroids.reshape(0, config.dimensions),
            empty(embeddings.sparkSession, MEMBERS_SCHEMA),
        )
    for _ in range(config.rounds):
        centroids = _update_centroids(va_file.assign(centroids), centroids)
    return _build_clustering_result(va_file, centroids)


def assign_embeddings(
    embeddings: DataFrame,
    centroids: np.ndarray,
    config: ClusteringConfig = ClusteringConfig(),
) -> ClusteringResult:
    """Assign new embeddings to the ``centroids`` of an earlier run, without updating the centroids.

    This keeps the cluster ids of an incremental load consistent with the existing corpus. Rows are handled as in
    :func:`cluster_embeddings`. If there are no centroids, no rows are assigned.
    """
    va_file = VaFile.build(_quantize_embeddings(embeddings, config), config.bits)
    if not len(centroids) or va_file.rows.isEmpty():
        return ClusteringResult(
            centroids, empty(embeddings.sparkSession, MEMBERS_SCHEMA)
        )
    va_file.grid.require_near(centroids)
    return _build_clustering_result(va_file, centroids)


def write_centroids(
    result: ClusteringResult, config: ClusteringConfig, path: str
) -> None:
    """Write a new Parquet table with each ``cluster``, its ``centroid``, and the quantization ``scale``."""
    centroids = F.posexplode(to_array_literal(result.centroids)).alias(
        "cluster", "centroid"
    )
    single_row = result.members.sparkSession.range(1, numPartitions=1)
    single_row.select(
        centroids, F.lit(float(config.scale)).alias("scale")
    ).write.parquet(path)


def read_centroids(
    spark: SparkSession, path: str, config: ClusteringConfig
) -> tuple[np.ndarray, ClusteringConfig]:
    """Return the centroids saved by :func:`write_centroids`, and ``config`` with their count, dimensions and scale."""
    rows = sorted(
        spark.read.parquet(path).select("cluster", "centroid", "scale").collect()
    )
    if not rows:
        return np.empty((0, config.dimensions), np.int64), config
    centroids = np.array([row.centroid for row in rows], np.int64)
    return centroids, replace(
        config, clusters=len(rows), dimensions=centroids.shape[1], scale=rows[0].scale
    )


def _quantize_embeddings(embeddings: DataFrame, config: ClusteringConfig) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    all_finite = F.forall(components, lambda component: F.abs(component) < float("inf"))
    vector = F.transform(
        components, lambda component: F.floor(config.scale * component)
    )
    valid_embeddings = embeddings.filter(
        (F.size(components) == config.dimensions) & all_finite
    )
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _build_clustering_result(
    va_file: VaFile, centroids: np.ndarray
) -> ClusteringResult:
    members = va_file.assign(centroids).select(
        "vec_id", "cluster", "distance", "contenders"
    )
    return ClusteringResult(centroids, materialize(members))


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    values = assignments.select(
        "cluster", F.posexplode("vector").alias("dimension", "value")
    )
    aggregates = (
        values.groupBy("cluster", "dimension")
        .agg(F.sum("value"), F.count("*"))
        .toArrow()
    )
    clusters, dimensions, totals, counts = (
        column.to_numpy() for column in aggregates.columns
    )
    updated_centroids = centroids.copy()
    updated_centroids[clusters, dimensions] = totals // counts
    return updated_centroids
