"""Test that prefix forest search reaches at least 90% recall, with exact scores and deterministic ordering."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platterlake.llm import nearest, queries
from platterlake.llm.frames import read_corpus
from platterlake.llm.nearest import PrefixForestSearch
from tests.comparison import assert_rows_equal
from tests.llm import made_up


def embeddings(spark, rows):
    return made_up.table(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


def brute_force_knn(rows, query_rows, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float64)
    for query_id, query in query_rows:
        scores = (vectors * query).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [(1, [1.0, 0.0]), (3, [2.0, 1.0]), (2, [2.0, 1.0]), (4, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        (20, [1.0, 1.0, 1.0]),
        (4, [-1.0, 0.0]),
        (3, [2.0, 1.0]),
    ]
    vectors_df = embeddings(spark, valid_rows + edge_case_rows)
    assert_rows_equal(
        PrefixForestSearch().search(vectors_df, vectors_df),
        brute_force_knn(valid_rows, valid_rows, 20),
    )


def test_empty_corpus_or_queries_return_no_neighbours(spark):
    non_empty_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        PrefixForestSearch().search(empty_df, non_empty_df).collect()
        == PrefixForestSearch().search(non_empty_df, empty_df).collect()
        == []
    )


def test_recall_holds_with_many_leaves_varying_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    search = PrefixForestSearch(k=10, leaf_rows=300)
    vectors_df = embeddings(spark, rows)
    query_df = vectors_df.where(F.col("vec_id") % 20 == 0)
    exact_df = search.exact(vectors_df, query_df)
    assert_rows_equal(exact_df, brute_force_knn(rows, rows[::20], 10))
    assert nearest.recall(search.search(vectors_df, query_df), exact_df) >= 0.9


def test_search_cost_scales_roughly_linearly_on_clustered_vectors(spark, monkeypatch):
    shuffled_counts = Counter()
    scored_counts = Counter()
    original_visits = nearest._Forest.visits

    def spy_visits(forest, query_df):
        visits_df = original_visits(forest, query_df)
        hash_strings = np.sort(
            query_df.sparkSession.read.parquet(forest.folder)
            .select("string")
            .toArrow()["string"]
        )
        ranges = visits_df.select("query_id", "low", "high").distinct().toArrow()
        bounded_ranges = ranges.drop_null()
        match_counts = np.searchsorted(
            hash_strings, bounded_ranges["high"], "right"
        ) - np.searchsorted(hash_strings, bounded_ranges["low"])
        shuffled_counts[len(hash_strings)] += visits_df.count()
        scored_counts[len(hash_strings)] += match_counts.sum() + 40 * (
            len(ranges) - len(bounded_ranges)
        )
        return visits_df

    rng = np.random.default_rng(0)
    search = PrefixForestSearch(leaf_rows=500)
    for num_clusters in (100, 400):
        vectors = np.repeat(
            rng.normal(size=(num_clusters, 32)), 40, axis=0
        ) + rng.normal(0, 0.2, (40 * num_clusters, 32))
        rows = list(
            enumerate(
                (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()
            )
        )
        with monkeypatch.context() as patch:
            patch.setattr(nearest._Forest, "visits", spy_visits)
            neighbours = search.search(
                embeddings(spark, rows), embeddings(spark, rows[::20])
            ).collect()
        ground_truth = {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force_knn(rows, rows[::100], 20)
        }
        assert len(
            ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
        ) >= 0.9 * len(ground_truth)

    small, large = sorted(scored_counts)
    assert (
        shuffled_counts[large] <= 6 * shuffled_counts[small]
        and scored_counts[large] <= 6 * scored_counts[small]
    )
    assert scored_counts[large] < 0.05 * len(rows) * len(rows[::20])


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recall_and_scores_on_sample_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = (
        read_corpus(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_rows = [row for row in rows if row.vec_id % 20 == 0]
    vectors = dict(rows)
    neighbours = queries.nearest_neighbours(spark, data_dir).collect()
    assert len(neighbours) == 20 * len(query_rows)
    assert all(
        row.score == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]))
        for row in neighbours
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(rows, query_rows, 20)
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)
