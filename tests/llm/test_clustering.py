import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filinglake.llm import jobs
from filinglake.llm.clustering import (
    ClusteringConfig,
    assign_embeddings,
    cluster_embeddings,
)
from filinglake.llm.va_file import Grid, VaFile
from tests.archives import to_sorted_tuples
from tests.llm.corpora import with_extra_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(pairs, config):
    """Run brute-force k-means and return the centroids and each vector's ``(vec_id, cluster, distance)``."""
    rows = [
        (vec_id, [math.floor(config.scale * x) for x in embedding])
        for vec_id, embedding in pairs
        if len(embedding or ()) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    shuffled = sorted(
        ("z" if key is None else sha256(f"{config.seed}:{key}"), vector)
        for key, vector in rows
    )
    centroids = [vector for _, vector in shuffled[: config.clusters]]

    def find_nearest(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(config.rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[find_nearest(vector)[1]].append(vector)
        centroids = [
            [sum(values) // len(members) for values in zip(*members)] or prev
            for members, prev in zip(clusters, centroids)
        ]
    assignments = [(vec_id, *reversed(find_nearest(vector))) for vec_id, vector in rows]
    return centroids, sorted(assignments, key=lambda row: (row[0] is not None, row))


def assert_matches_reference_kmeans(spark, pairs, config, partitions=3):
    embeddings = spark.createDataFrame(
        pairs, "vec_id long, embedding array<double>"
    ).repartition(partitions)
    result = cluster_embeddings(
        with_extra_columns(embeddings, "vector", "cluster", "contenders", "draw"),
        config,
    )
    expected_centroids, expected_members = reference_kmeans(pairs, config)
    assert result.centroids.tolist() == expected_centroids
    assert (
        to_sorted_tuples(result.members, "vec_id", "cluster", "distance")
        == expected_members
    )
    return result


def make_vector_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )


@pytest.mark.parametrize("bits", [1, 3, 5, 8])
def test_distance_bounds_contain_exact_distances(spark, bits):
    rng = np.random.default_rng(bits)
    columns = [
        rng.normal(-500, 40, 300),
        rng.exponential(9000, 300),
        rng.integers(0, 2, 300),
        np.full(300, 7),
    ]
    vectors = np.column_stack([*columns, rng.standard_cauchy(300)]).astype(np.int64)
    grid = Grid.fit(make_vector_df(spark, vectors), bits)
    codes, lengths = grid.approximate(vectors)
    assert codes.shape == (300, math.ceil(5 * bits / 8))
    lower_bounds, upper_bounds = grid.distance_intervals(
        codes, lengths, vectors[:9] + 1
    )
    distances = np.square(vectors[:, None] - vectors[:9] - 1).sum(axis=2)
    assert (lower_bounds <= distances).all() and (distances <= upper_bounds).all()


def test_reads_full_vectors_only_when_distance_bounds_overlap(spark):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-300, 300, (8, 24))
    vectors = centroids[rng.integers(0, 8, 600)] + rng.normal(0, 250, (600, 24)).astype(
        np.int64
    )
    nearest = np.square(vectors[:, None] - centroids).sum(axis=2).argmin(axis=1)
    va_file = VaFile.build(make_vector_df(spark, vectors), bits=5)
    ambiguous_ids = [
        vec_id
        for (vec_id,) in va_file.assign(centroids)
        .filter("contenders > 1")
        .select("vec_id")
        .collect()
    ]
    assert 0 < len(ambiguous_ids) < 200

    masked_df = va_file.rows.withColumn(
        "vector", F.when(F.col("vec_id").isin(ambiguous_ids), F.col("vector"))
    )
    assert to_sorted_tuples(
        VaFile(va_file.grid, masked_df).assign(centroids), "vec_id", "cluster"
    ) == list(enumerate(nearest))


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_clusters_are_independent_of_quantization_bits_and_partitioning(spark, bits):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            rng.normal(size=(200, 5)),
            rng.integers(-1, 2, (100, 5)),
            np.full((150, 5), -0.3),
        ]
    )
    config = ClusteringConfig(
        clusters=12, rounds=2, dimensions=5, scale=3.0, seed=7, bits=bits
    )
    assert_matches_reference_kmeans(
        spark, list(enumerate(points.tolist())), config, partitions=bits
    )


def test_handles_invalid_embeddings_ties_and_empty_clusters(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_pairs = [
        (None, [0.5, 0.5]),
        (None, [-0.01, 0.0]),
        (20, [0.5, 0.5]),
        (20, [0.5, 0.5]),
        (20, [1e6, -0.0]),
    ]
    result = assert_matches_reference_kmeans(
        spark,
        [*enumerate(invalid_embeddings), *valid_pairs],
        ClusteringConfig(dimensions=2),
    )
    assert len(result.centroids) == 5 and {
        cluster for (cluster,) in to_sorted_tuples(result.members, "cluster")
    } == {0, 2, 3}
    for pairs in ([], list(enumerate(invalid_embeddings))):
        assert (
            assert_matches_reference_kmeans(
                spark, pairs, ClusteringConfig(dimensions=2)
            )
            .with_inertia()
            .collect()
            == []
        )


def test_raises_when_distances_would_overflow(spark):
    embeddings = spark.createDataFrame(
        [(1, [1e30]), (2, [0.0])], "vec_id long, embedding array<double>"
    )
    with pytest.raises(ValueError, match="64 bits"):
        cluster_embeddings(embeddings, ClusteringConfig(dimensions=1))


def test_assigns_new_embeddings_to_nearest_centroid_even_outside_data_range(spark):
    rng = np.random.default_rng(3)
    config = ClusteringConfig(dimensions=6, scale=1.0)
    centroids = rng.integers(-90, 90, (7, 6))
    vectors = rng.integers(-40, 40, (300, 6))
    centroids[5] = centroids[2]
    pairs = [
        *enumerate(vectors.astype(float).tolist()),
        (300, None),
        (301, [math.nan] * 6),
    ]
    embeddings = with_extra_columns(
        spark.createDataFrame(pairs, "vec_id long, embedding array<double>"), "cluster"
    )
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    members = assign_embeddings(embeddings, centroids, config).members.drop(
        "contenders"
    )
    assert to_sorted_tuples(members) == list(
        zip(range(300), distances.argmin(axis=1), distances.min(axis=1))
    )
    assert assign_embeddings(embeddings.limit(0), centroids, config).members.isEmpty()
    assert assign_embeddings(embeddings, centroids[:0], config).members.isEmpty()
    with pytest.raises(ValueError, match="64 bits"):
        assign_embeddings(embeddings, centroids << 32, config)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    centroids, members = reference_kmeans(
        list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())),
        ClusteringConfig(),
    )
    inertia = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(16)
    ]
    checksums = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert to_sorted_tuples(
        jobs.embedding_clusters(spark, sample_dir).drop("contenders")
    ) == [
        (vec_id, cluster, distance, inertia[cluster], sum(inertia), checksums[cluster])
        for vec_id, cluster, distance in members
    ]


def test_saved_centroids_reproduce_clusters_using_saved_scale(
    spark, sample_dir, tmp_path
):
    saved_path = str(tmp_path / "saved")
    empty_path = str(tmp_path / "none")
    first_run = to_sorted_tuples(
        jobs.embedding_clusters(
            spark,
            sample_dir,
            clusters=5,
            rounds=1,
            scale=100,
            save_centroids=saved_path,
        )
    )
    assert len({row[1] for row in first_run}) == 5
    assert (
        to_sorted_tuples(
            jobs.embedding_clusters(spark, sample_dir, use_centroids=saved_path)
        )
        == first_run
    )
    assert jobs.embedding_clusters(
        spark, sample_dir, dimensions=999, save_centroids=empty_path
    ).isEmpty()
    assert jobs.embedding_clusters(
        spark, sample_dir, use_centroids=empty_path
    ).isEmpty()
