"""Test weights, scores and ranks against a reference that materializes every n-gram and sorts all documents."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platterlake.llm import queries, resampling
from platterlake.llm.frames import read_corpus
from platterlake.llm.resampling import NgramChecksums, ImportanceResampler
from platterlake.llm.top_share import find_cutoff_bounds, rank_top_fraction
from tests import sessions
from tests.comparison import assert_rows_equal
from tests.llm import made_up

ROWS = made_up.odd_rows() + [
    (doc_id, made_up.generate_text(doc_id % 30, 15 + doc_id % 9))
    for doc_id in range(200, 290)
]
TARGET_ROWS = [(1, made_up.generate_text(3, 50)), (2, None), (None, "straße É")]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, max_n=3):
    tokens = words(text)
    ngrams = (
        tokens[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) for ngram in ngrams]


def brute_force_resample(rows, target_rows, percent):
    source_features, target_features = (
        [[value % 10_000 for value in hash_ngrams(text)] for _, text in corpus]
        for corpus in (rows, target_rows)
    )
    source_counts, target_counts = (
        Counter(bucket for buckets in features for bucket in buckets)
        for features in (source_features, target_features)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    results = []
    for (doc_id, _), buckets in zip(rows, source_features):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, buckets))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [row for row, (_, text) in zip(results, rows) if len(words(text)) >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return results


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("aB9 .\né東", max_size=60), max_size=4),
    st.sampled_from([1, 7, 300]),
    st.integers(1, 4),
)
def test_ngram_checksums_match_reference_for_any_chunk_size(texts, chunk_bytes, max_n):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(resampling, "_PIECE_BYTES", chunk_bytes)
        batches = NgramChecksums(max_n).of(pa.array(texts, pa.string()))
        actual = Counter(
            pair
            for _, row_indices, checksums in batches
            for pair in zip(row_indices.tolist(), checksums.tolist())
        )
    assert actual == Counter(
        (row_index, checksum)
        for row_index, text in enumerate(texts)
        for checksum in hash_ngrams(text, max_n)
    )


@pytest.mark.parametrize(
    ("rows", "target", "percent"),
    [(ROWS, TARGET_ROWS, 29), (ROWS, [], 100), (ROWS[:9], TARGET_ROWS, 50)],
)
def test_edge_case_rows_match_brute_force(spark, rows, target, percent):
    resampler = ImportanceResampler(share=percent / 100, seed=42)
    ranked_df = resampler.draw(
        made_up.documents(spark, rows), made_up.documents(spark, target)
    )
    assert_rows_equal(
        ranked_df.drop("text_key", "n_words"),
        brute_force_resample(rows, target, percent),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        ImportanceResampler()
        .draw(made_up.documents(spark, []), made_up.documents(spark, TARGET_ROWS))
        .collect()
        == []
    )


def test_selects_documents_similar_to_target_and_preserves_columns(spark):
    target_vocabulary = "ba be bi bo bu".split()
    rows = [
        (
            doc_id,
            made_up.generate_text(
                doc_id, 60, *[target_vocabulary] * (doc_id % 10 == 0)
            ),
        )
        for doc_id in range(100)
    ]
    docs = made_up.documents(spark, rows)
    target_df = made_up.documents(
        spark, [(0, made_up.generate_text(999, 9000, target_vocabulary))]
    )
    sampled_df = ImportanceResampler(share=0.1).keep_drawn(docs, target_df)
    assert sampled_df.columns == docs.columns
    assert_rows_equal(sampled_df.select("doc_id", "text"), rows[::10])


def test_cutoff_bounds_are_tight_and_widen_when_quantile_sketch_is_inaccurate(spark):
    scores_df = spark.range(0, 20_000, 1, 4).select(
        (F.col("id") * 7919 % 20_000).alias("score")
    )
    fine, coarse = (
        find_cutoff_bounds(scores_df, 1000, 20_000, accuracy)
        for accuracy in (10_000, 3)
    )
    assert fine.high - fine.low < 50 < coarse.high - coarse.low
    for bounds in (fine, coarse):
        assert (
            bounds.low <= 19_000 <= bounds.high and bounds.above == 19_999 - bounds.high
        )


def test_ranks_are_contiguous_across_partitions_with_many_ties_at_cutoff(spark):
    scores_df = spark.range(0, 3000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 2500, id) AS score"
    )
    sorted_rows = sorted(
        map(tuple, scores_df.collect()), key=lambda row: (-row[1], row[0])
    )
    with sessions.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_top_fraction(
            scores_df, 0.25, is_eligible=F.lit(True), ties=[F.col("id")]
        )
        assert_rows_equal(
            ranked_df,
            [
                (*row, rank if rank <= 750 else None)
                for rank, row in enumerate(sorted_rows, 1)
            ],
        )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    expected = brute_force_resample(
        rows, read_corpus(spark, sample_dir, "benchmark").collect(), 5
    )
    assert_rows_equal(queries.resampled_documents(spark, sample_dir), expected)
