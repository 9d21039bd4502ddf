"""Test that texts larger than a task's batch size are processed without truncation."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platterlake.llm import arrays, language_model, packing
from platterlake.llm.encoders import resolve_vocabulary_path
from platterlake.llm.jaccard_join import ChosenPathJoin
from tests.comparison import assert_rows_equal
from tests.llm import made_up

PART = f" {made_up.generate_text(1, 1000)}"
REPEATS = 1500


@pytest.fixture(scope="module")
def docs(spark):
    assert len(PART) * REPEATS > 2 * arrays.PORTION_BYTES
    suffixes = ["", " more", f" {made_up.generate_text(2, 1000)}"]
    return made_up.documents(
        spark,
        [(doc_id, PART * REPEATS + suffix) for doc_id, suffix in enumerate(suffixes)],
    )


@given(st.lists(st.text("ab \né", max_size=40), max_size=5), st.integers(1, 200))
def test_chunks_preserve_words_and_have_bounded_size(texts, limit):
    batches = arrays.chunk_texts(pa.array(["before", *texts])[1:], limit)
    indexed_chunks = [
        pair
        for row_indices, batch in batches
        for pair in zip(row_indices, batch.to_pylist())
    ]
    for text_index, text in enumerate(texts):
        chunks = [
            chunk for row_index, chunk in indexed_chunks if row_index == text_index
        ]
        assert "".join(chunks) == text and " ".join(chunks).split() == text.split()
        assert all(len(chunk.encode()[limit:].split()) <= 1 for chunk in chunks)


def test_every_token_is_packed(docs):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    packed_df = packing.pieces(
        packing.pack_sequences(docs.where("doc_id = 0"), path, end_id=1)
    )
    assert (
        packed_df.agg(F.sum("length")).first()[0]
        == REPEATS * len(Tokenizer.from_file(path).encode(PART)) + 1
    )


def test_every_word_is_scored(docs):
    scored_df = language_model.score_documents(
        docs, resolve_vocabulary_path("piece_bpe_32k.model"), F.lit(True)
    )
    assert_rows_equal(
        scored_df.select("doc_id", F.col("n_tokens") - 1000 * REPEATS),
        [(0, 1), (1, 2), (2, 1001)],
    )


def test_trailing_words_affect_near_duplicate_matching(docs):
    assert_rows_equal(
        ChosenPathJoin().classes(docs).select("doc_id", "class_id"),
        [(0, 0), (1, 0), (2, 2)],
    )
