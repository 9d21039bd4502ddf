"""Test clustering against a brute-force k-means that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterlake.errors import InputError
from platterlake.llm import queries
from platterlake.llm.clustering import Codebook, OrchardKMeans
from platterlake.llm.frames import read_corpus
from tests.comparison import assert_rows_equal
from tests.llm import made_up

# Use a small grid so that tied distances and duplicate centroids are common.
GRID_POINTS_STRATEGY = st.lists(
    st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=12
)


def embeddings(spark, rows):
    return made_up.table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(vector, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def brute_force_kmeans(rows, kmeans):
    quantized_rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
        if len(vector or []) == kmeans.dimensions
        and None not in vector
        and all(map(math.isfinite, vector))
    ]
    shuffled_rows = sorted(
        quantized_rows,
        key=lambda row: (row[0] is None, sha256(f"{kmeans.seed}:{row[0]}"), row[1]),
    )
    centroids = [vector for _, vector in shuffled_rows[: kmeans.clusters]]
    for _ in range(kmeans.rounds):
        labels = [nearest(vector, centroids)[1] for _, vector in quantized_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = [nearest(vector, centroids) for _, vector in quantized_rows]
    inertias = [
        sum(distance for distance, label in assignments if label == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    for (vec_id, _), (distance, label) in zip(quantized_rows, assignments):
        yield vec_id, label, distance, inertias[label], sum(inertias), sha256(
            ",".join(map(str, centroids[label]))
        )


@settings(max_examples=500, deadline=None)
@given(GRID_POINTS_STRATEGY, GRID_POINTS_STRATEGY)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    centroids, vectors
):
    result = Codebook(np.array(centroids)).nearest(np.array(vectors))
    assert list(zip(result.distance, result.cluster)) == [
        nearest(vector, centroids) for vector in vectors
    ]


@pytest.mark.parametrize("size", [2_040, 2_060, 47_000_000, 48_000_000, 300_000_000])
def test_distances_are_exact_around_float_precision_limits(size):
    rng = np.random.default_rng(0)
    centroids, vectors = (size + rng.integers(-3, 4, (count, 4)) for count in (20, 300))
    result = Codebook(centroids).nearest(vectors)
    assert list(zip(result.distance, result.cluster)) == [
        nearest(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


def test_search_prunes_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (500, 4))
    result = Codebook(centroids).nearest(
        centroids + rng.integers(-9, 9, centroids.shape)
    )
    assert result.cluster.tolist() == list(range(500)) and result.compared.mean() < 100


@pytest.mark.parametrize("clusters", [1, 5, 200])
def test_edge_cases_ties_and_skewed_vectors_match_brute_force(spark, clusters):
    regular_rows = list(
        enumerate((np.random.default_rng(0).integers(-9, 9, (60, 3)) / 512).tolist())
    )
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [None, 1.0, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    edge_case_rows = [
        (None, [0.5, 0.5, 0.5]),
        (7, [-3.0, 0.0, 9e5]),
        (70, [0.0, -0.0, -1e-300]),
        *regular_rows[:2],
    ]
    rows = [
        *regular_rows,
        *enumerate(invalid_vectors, 80),
        *edge_case_rows,
        *((100 + i, regular_rows[9][1]) for i in range(30)),
    ]
    kmeans = OrchardKMeans(clusters, dimensions=3, rounds=3)
    df = embeddings(spark, rows)
    assert_rows_equal(
        kmeans.assign(df, kmeans.fit(df)),
        [row[:-1] for row in brute_force_kmeans(rows, kmeans)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_rejects_component_that_would_overflow_distance(spark):
    with pytest.raises(InputError, match="Vector 2"):
        OrchardKMeans(2, 2).fit(embeddings(spark, [(1, [1.0, 1.0]), (2, [1.0, -1e30])]))


def test_sample_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_rows_equal(
        queries.embedding_clusters(spark, sample_dir),
        brute_force_kmeans(rows, OrchardKMeans(40, 64, seed=2)),
    )
