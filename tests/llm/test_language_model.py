"""Test lattice probabilities and token counts against brute-force reference implementations."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platterlake.llm import queries
from platterlake.llm.encoders import resolve_vocabulary_path
from platterlake.llm.frames import read_corpus
from platterlake.llm.language_model import score_documents
from platterlake.llm.lattice import Lattice, Vocabulary
from tests.comparison import assert_rows_equal
from tests.llm import made_up

VOCABULARY_PATH = resolve_vocabulary_path("piece_bpe_32k.model")
VOCABULARY = Vocabulary.read(VOCABULARY_PATH)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}
WORDS = [" the", " nothing", " straße", " 東京😀", " aaaaaaaaa", " x", "\n"]


def spellings(word: bytes):
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in PIECE_IDS:
            yield from (
                [PIECE_IDS[word[:length]], *rest] for rest in spellings(word[length:])
            )


def log10_chance(token: str) -> float:
    token_bytes = (f" {token}" if token else "\n").encode()
    forward = [0.0]
    for end in range(1, len(token_bytes) + 1):
        arcs = [
            (start, PIECE_IDS.get(token_bytes[start:end]))
            for start in range(max(end - 50, 0), end)
        ]
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[pos] + VOCABULARY.scores[piece_id]
                    for pos, piece_id in arcs
                    if piece_id is not None
                ]
            )
        )
    return float(forward[-1]) / math.log(10)


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "",
    ]


def counted(rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        baseline_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_training(doc_id), len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), total, baseline_score


def test_piece_probabilities_sum_to_one():
    assert np.exp(VOCABULARY.scores).sum() == pytest.approx(1)


def test_forward_backward_matches_enumerating_all_segmentations():
    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    counts = np.arange(1, len(WORDS) + 1)
    word_probs = []
    expected_counts = np.zeros(len(PIECE_IDS))
    for word, count in zip(WORDS, counts):
        paths = [
            (path, math.exp(VOCABULARY.scores[path].sum()))
            for path in spellings(word.encode())
        ]
        word_probs.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(expected_counts, path, count * prob / word_probs[-1])
    assert lattice.log_probabilities() == pytest.approx(np.log(word_probs))
    assert lattice.expected_uses(counts) == pytest.approx(expected_counts)


@pytest.mark.parametrize("frequent_words", [0, 50, 1 << 18])
def test_edge_case_rows_match_brute_force(spark, frequent_words):
    rows = made_up.odd_rows()
    scored_df = score_documents(
        made_up.documents(spark, rows),
        VOCABULARY_PATH,
        F.col("doc_id") % 2 == 0,
        em_steps=0,
        frequent_words=frequent_words,
    )
    log_probs = {
        token: log10_chance(token)
        for token in {token for _, text in rows for token in tokenize(text)}
    }
    expected = counted(rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0)
    assert_rows_equal(
        scored_df,
        [
            (*row, sum(map(log_probs.get, tokenize(text))))
            for row, (_, text) in zip(expected, rows)
        ],
    )


def test_vocabulary_scores_are_unchanged_without_training_rows(spark):
    scored_df = score_documents(
        made_up.documents(spark, [(1, "The end")]), VOCABULARY_PATH, F.lit(False)
    )
    assert_rows_equal(
        scored_df,
        [(1, False, 3, 0, 0, 0.0, sum(map(log10_chance, tokenize("the end"))))],
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        score_documents(
            made_up.documents(spark, []), VOCABULARY_PATH, F.lit(True)
        ).collect()
        == []
    )


def test_sample_counts_are_exact_and_training_improves_held_out_likelihood(
    spark, sample_dir
):
    docs = read_corpus(spark, sample_dir)
    scored_df = queries.lattice_likelihood(spark, sample_dir)
    expected = counted(
        docs.select("doc_id", "text").collect(),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2,
    )
    assert_rows_equal(
        scored_df.withColumn("held_out", ~F.col("held_out")).drop("score"), expected
    )
    held_out_df = scored_df.where("held_out")
    untrained_df = score_documents(
        docs, VOCABULARY_PATH, F.lit(False), em_steps=0
    ).join(held_out_df, "doc_id", "left_semi")
    assert (
        0
        > held_out_df.agg(F.sum("score")).first()[0]
        > 0.9 * untrained_df.agg(F.sum("score")).first()[0]
    )
