"""Test that the quality classifier attends to the passage that determines a label and is accurate on held-out data."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from platterlake.llm import passages, quality, queries
from platterlake.llm.frames import in_fold, read_corpus
from tests.comparison import assert_rows_equal
from tests.llm import made_up

# Synthetic spam, one passage long.
JUNK_PASSAGE = " ".join(["BUY$$$ NOW!!!"] * (passages.PASSAGE_WORDS // 2))


def make_document(seed: int, is_good: bool) -> str:
    passage_texts = [
        made_up.generate_text(100 * seed + i, passages.PASSAGE_WORDS) for i in range(8)
    ]
    return " ".join(
        passage if is_good or i != seed % 8 else JUNK_PASSAGE
        for i, passage in enumerate(passage_texts)
    )


def labels(spark, rows):
    return made_up.table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (doc_id, make_document(doc_id, doc_id % 3 > 0)) for doc_id in range(1000, 1090)
    ] + made_up.odd_rows()
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(1000, 1090)]
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (100, None),
        (None, 1),
        (102, 1),
        (102, 1),
        (5000, 0),
    ]
    return quality.fit_quality(
        made_up.documents(spark, doc_rows), labels(spark, label_rows + edge_case_labels)
    )


def test_single_junk_passage_lowers_score_and_gets_highest_attention(model):
    scores = model.score_texts(
        pa.array([make_document(seed, seed % 2 == 0) for seed in range(20)])
    )
    assert scores[::2].min() > 0.9 and scores[1::2].max() < 0.1
    assert [
        model.attention(make_document(seed, False)).argmax() for seed in range(8)
    ] == list(range(8))


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, values.shape) for name, values in model.weights.items()
    }
    bags = passages.extract_features(
        pa.array([made_up.generate_text(0, num_words) for num_words in (3, 150, 70)])
    )
    features = rng.normal(size=(6, passages.NUM_FEATURES + 1))
    targets = np.array([1, 0, 1])

    def loss(weight_overrides):
        log_odds = quality.Encoded(
            weights | weight_overrides, features, bags
        ).log_odds()
        return np.log1p(np.exp(np.where(targets, -log_odds, log_odds))).mean()

    for name, gradient in (
        quality.Encoded(weights, features, bags).gradients(targets).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            loss({name: weights[name] + step}) - loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-4)


def test_batch_scores_match_individual_scores_on_edge_case_texts(spark, model):
    rows = made_up.odd_rows()
    expected = [
        (doc_id, float(model.score_texts(pa.array([text or ""]))[0]))
        for doc_id, text in rows
    ]
    assert [score for _, score in expected[:3]] == [0, 0, 0] and all(
        0 <= score <= 1 for _, score in expected
    )
    docs = made_up.documents(spark, rows)
    assert_rows_equal(docs.select("doc_id", model.score()), expected)
    filtered_df = quality.filter_by_quality(docs, model, 0.3)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        score >= 0.3 for _, score in expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    docs = made_up.documents(spark, rows)
    assert_rows_equal(
        docs.select(quality.fit_quality(docs, labels(spark, [])).score()),
        [(0.5,)] * len(rows),
    )


def reference_word_shape(word):
    """Return the indices of the four word-shape features that a word contributes to."""
    patterns = [
        rb"[a-z]",
        rb"[A-Z]",
        rb"[0-9]",
        rb"\.",
        rb",",
        rb"[\x00-\x7f]",
        rb"[\x80-\xff]",
    ]
    byte_classes = [
        next(
            i for i, pattern in enumerate(patterns) if re.match(pattern, bytes([byte]))
        )
        for byte in word.encode()
    ]
    class_mask = sum(
        1 << bit
        for bit, byte_class in enumerate((0, 1, 2, 5))
        if byte_class in byte_classes
    )
    return (
        byte_classes[0],
        7 + byte_classes[-1],
        14 + class_mask,
        29 + min(len(word), 12),
    )


def reference_score(model, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    weights = model.weights
    num_passages = math.ceil(len(words) / 64)
    trigrams = list(zip(words, words[1:], words[2:]))
    hidden_states = []
    attention_weights = []
    for passage_index in range(num_passages):
        positions = [
            pos
            for pos in range(len(words))
            if pos * num_passages // len(words) == passage_index
        ]
        passage = [words[pos] for pos in positions]
        shape_counts = Counter(
            column for word in passage for column in reference_word_shape(word)
        )
        repeat_counts = [
            len(passage) - len(set(passage)),
            sum(a == b for a, b in zip(passage, passage[1:])),
            sum(
                trigrams[pos] in trigrams[:pos]
                for pos in positions
                if pos < len(trigrams)
            ),
        ]
        features = np.float32(
            [
                *np.divide(
                    [*(shape_counts[i] for i in range(42)), *repeat_counts],
                    len(passage),
                ),
                len(passage) / 64,
            ]
        )
        hashes = [
            xxhash.xxh3_64_intdigest(word.strip(string.punctuation).lower().encode())
            % 2**32
            for word in passage
        ]
        oov_count = sum(
            not model.vocabulary[word_hash >> 11] >> (word_hash >> 8) % 8 & 1
            for word_hash in hashes
        )
        bigram_ids = [
            2**16 + (prev_hash * 0x9E3779B1 + word_hash) % 2**32 // 2**16
            for prev_hash, word_hash in zip([0, *hashes], hashes)
        ]
        embedding = sum(
            weights["embedding"][:, token]
            for token in [word_hash % 2**16 for word_hash in hashes] + bigram_ids
        ) / len(passage)
        inputs = [
            *(features - model.mean) / model.spread,
            8 * oov_count / (len(passage) + 4) - 2,
            *embedding,
        ]
        hidden_states.append(
            hidden := np.tanh(inputs @ weights["encode"] + weights["encode_bias"])
        )
        gated = np.tanh(hidden @ weights["content"]) / (
            1 + np.exp(-hidden @ weights["gate"])
        )
        attention_weights.append(math.exp(gated @ weights["attend"]))
    if not words:
        return 0
    pooled = np.average(hidden_states, axis=0, weights=attention_weights)
    return 1 / (1 + math.exp(-pooled @ weights["decide"] - weights["decide_bias"][0]))


def test_scores_match_reference_implementation(model):
    texts = [
        make_document(1000, True),
        make_document(3, False),
        "",
        "x",
        "Été, 3.14 東京 a b c a b c -- BUY$$$",
        made_up.generate_text(9, 71),
    ]
    assert model.score_texts(pa.array(texts)) == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-9
    )


@pytest.mark.parametrize(
    ("good", "bad"), [("warm kind", "vile scam"), ("dog bites man", "man bites dog")]
)
def test_learns_words_and_word_order(spark, good, bad):
    def make_text(seed, is_good):
        return " ".join(
            f"{made_up.generate_text(10 * seed + i, 9)} {good if is_good else bad}"
            for i in range(5)
        )

    docs = made_up.documents(
        spark, [(doc_id, make_text(doc_id, doc_id % 2)) for doc_id in range(1500)]
    )
    model = quality.fit_quality(
        docs, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(1500)])
    )
    scores = model.score_texts(
        pa.array([make_text(seed, seed % 2) for seed in range(2000, 2200)])
    )
    assert np.mean((scores >= 0.5) == np.arange(200) % 2) > 0.95


def test_junk_passage_at_end_of_multi_chunk_text_lowers_score(model):
    long_text = " ".join(make_document(seed, True) for seed in range(40)).replace(
        " ", " " * 250
    )
    assert len(long_text) > 4 << 20
    clean_score, junk_score = model.score_texts(
        pa.array([long_text, f"{long_text} {JUNK_PASSAGE} {JUNK_PASSAGE}"])
    )
    assert junk_score < clean_score and clean_score > 0.9


def test_classifies_held_out_sample_documents_and_rejects_gibberish(
    spark, large_sample_dir
):
    docs = read_corpus(spark, large_sample_dir)
    model = queries.quality_model(spark, docs, large_sample_dir)
    held_out = (
        docs.where(in_fold(5, 0))
        .join(read_corpus(spark, large_sample_dir, "labels"), "doc_id")
        .toArrow()
    )
    passed = model.score_texts(held_out["text"].combine_chunks()) >= 0.3
    is_good = held_out["quality"].to_numpy() == 1
    assert passed[is_good].mean() > 0.98 and passed[~is_good].mean() < 0.05

    # Generate gibberish by replacing every lowercase letter in high-quality texts.
    rng = random.Random(0)
    good_texts = [
        text for text in held_out["text"].filter(is_good).to_pylist() if len(text) > 100
    ]
    scrambled = [
        re.sub("[a-z]", lambda _: rng.choice("qxzjkvw"), text)
        for text in good_texts[:200]
    ]
    assert model.score_texts(pa.array(scrambled)).max() < 0.3


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = F.when(in_fold(5, 0), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_corpus(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, sample_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample_dir).collect(),
    )
