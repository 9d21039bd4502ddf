"""Test that sequence packing preserves every document's token IDs and follows first-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platterlake.llm import packing, queries
from platterlake.llm.encoders import resolve_vocabulary_path
from platterlake.llm.frames import read_corpus
from tests.llm import made_up

BYTE_BPE_PATH = resolve_vocabulary_path("byte_bpe_50k.json")


def expected_token_ids(texts):
    encodings = Tokenizer.from_file(BYTE_BPE_PATH).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [], []
    for length in lengths:
        bin_index = next(
            (i for i, load in enumerate(bin_loads) if load + length <= 20),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(packing.first_fit(lengths, 20)) == expected


@pytest.mark.parametrize("group_bytes", [20_000, 1 << 30])
def test_packs_every_token_of_edge_case_documents_exactly_once(spark, group_bytes):
    rows = made_up.odd_rows()
    docs = made_up.documents(spark, rows)
    packed_df = packing.pack_sequences(
        docs,
        BYTE_BPE_PATH,
        end_id=1,
        sequence_length=100,
        pad_id=7,
        group_bytes=group_bytes,
    )
    actual, sequences = [], packed_df.collect()
    for sequence in sequences:
        ids, num_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == num_tokens
            num_tokens += piece.length
            actual.append(
                (
                    piece.doc_id,
                    piece.doc_tokens,
                    piece.start,
                    ids[piece.offset : num_tokens],
                )
            )
        assert ids[num_tokens:] == [7] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )
    expected = [
        (doc_id, len(ids), start, ids[start : start + 100])
        for (doc_id, _), ids in zip(rows, expected_token_ids(text for _, text in rows))
        for start in range(0, len(ids), 100)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_row_order(spark):
    rows = [(doc_id, made_up.generate_text(doc_id % 7, 12)) for doc_id in range(60)]
    first, second = (
        sorted(
            packing.pack_sequences(
                made_up.documents(spark, input_rows),
                BYTE_BPE_PATH,
                end_id=1,
                sequence_length=90,
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second


@pytest.mark.parametrize("repeated", [(7, made_up.generate_text(7, 50)), (None, None)])
def test_heavily_duplicated_row_does_not_skew_groups(spark, repeated):
    rows = [repeated] * 2000 + [
        (doc_id, made_up.generate_text(doc_id, 5)) for doc_id in range(100, 400)
    ]
    docs = made_up.documents(spark, rows)
    packed_df = packing.pack_sequences(
        docs, BYTE_BPE_PATH, end_id=1, sequence_length=64, group_bytes=10_000
    )
    pieces = packing.pieces(packed_df).collect()
    expected = Counter(
        (doc_id, start, zlib.crc32(np.array(ids[start : start + 64], "<u4")))
        for (doc_id, _), ids in zip(rows, expected_token_ids(text for _, text in rows))
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter((piece.doc_id, piece.start, piece.ids_crc32) for piece in pieces)
        == expected
    )
    pieces_per_group = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert max(pieces_per_group.values()) < len(pieces) / 5


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.pieces(
            packing.pack_sequences(
                made_up.documents(spark, []), BYTE_BPE_PATH, end_id=1
            )
        ).collect()
        == []
    )


def test_sample_is_fully_packed_with_minimal_padding(spark, sample_dir):
    docs = read_corpus(spark, sample_dir).collect()
    ids_by_doc = dict(
        zip((doc.doc_id for doc in docs), expected_token_ids(doc.text for doc in docs))
    )
    tokens_per_sequence = defaultdict(int)
    tokens_per_doc = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(piece_ids),
            tokens_per_sequence[piece.sequence_id],
        )
        tokens_per_sequence[piece.sequence_id] += piece.length
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(tokens_per_sequence.values()) == 2048
        and sum(tokens_per_sequence.values()) / (2048 * len(tokens_per_sequence)) > 0.99
    )
