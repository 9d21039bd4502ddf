"""Test that token counts match the reference tokenizer libraries regardless of chunk boundaries."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platterlake.errors import InputError
from platterlake.llm import queries, token_counts
from platterlake.llm.encoders import load_encoder, resolve_vocabulary_path
from platterlake.llm.frames import read_corpus
from platterlake.llm.token_counts import count_tokens
from tests.comparison import assert_rows_equal
from tests.llm import made_up

VOCABULARY_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"ab Z9.,'|<>\n\t\r-é東😀 \u0085 　 ́\x1c",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "ing",
]

BYTE_BPE_PATH = resolve_vocabulary_path(VOCABULARY_FILES[0])
ENCODER = load_encoder(BYTE_BPE_PATH)
LIBRARY = Tokenizer.from_file(BYTE_BPE_PATH)


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return map(len, SentencePieceProcessor(model_file=path).encode(texts))
    return map(
        len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    )


def expected_rows(path, rows):
    counts = reference_token_counts(path, [text for _, text in rows])
    return [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, counts)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=12),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in LIBRARY.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_counts_are_exact_with_small_chunks_of_edge_case_texts(spark, name):
    rng = random.Random(0)
    random_rows = [(200 + i, "".join(rng.choices(FRAGMENTS, k=900))) for i in range(25)]
    long_run_rows = [
        (
            300,
            f"{made_up.generate_text(6, 200)} {'z' * 900} {made_up.generate_text(7, 200)}",
        ),
        (301, " " * 1500 + "end"),
    ]
    rows = made_up.odd_rows() + random_rows + long_run_rows
    path = resolve_vocabulary_path(name)
    counts_df = count_tokens(
        made_up.documents(spark, rows), path, chunk_chars=101, overlap_chars=64
    )
    assert_rows_equal(counts_df, expected_rows(path, rows))


def test_reencodes_only_chunks_at_mismatched_boundary(spark, monkeypatch):
    chunk_counts = []
    original_encode = token_counts._encoded

    def spy_encode(planned_df, encoder):
        chunk_counts.append(
            sum(len(row.chunks) for row in planned_df.select("chunks").collect())
        )
        return original_encode(planned_df, encoder)

    monkeypatch.setattr(token_counts, "_encoded", spy_encode)
    rows = [
        (
            1,
            f"{made_up.generate_text(1, 8000)[:40_500]} {'z' * 1200} {made_up.generate_text(2, 8000)}",
        )
    ]
    counts_df = count_tokens(
        made_up.documents(spark, rows),
        BYTE_BPE_PATH,
        chunk_chars=1000,
        overlap_chars=100,
    )
    assert_rows_equal(counts_df, expected_rows(BYTE_BPE_PATH, rows))
    assert chunk_counts[0] > 80 and chunk_counts[1:] == [2]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(made_up.documents(spark, []), BYTE_BPE_PATH).collect() == []


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(InputError):
        load_encoder(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    expected = [(*row, row[2] > 1024) for row in expected_rows(BYTE_BPE_PATH, rows)]
    assert_rows_equal(queries.document_tokens(spark, sample_dir), expected)
