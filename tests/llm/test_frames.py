"""Test filtering documents by key, with and without broadcasting the keys."""

import zlib

import pytest

from platterlake.llm import frames
from platterlake.sources import storage
from tests.comparison import assert_rows_equal
from tests.llm import made_up

ROWS = [
    (1, "a"),
    (1, "b"),
    (2, None),
    (3, "c"),
    (3, "c"),
    (None, "d"),
    (None, "e"),
    (-4, "f"),
]


@pytest.mark.parametrize("broadcast_keys", [0, frames.MAX_BROADCAST_KEYS])
def test_documents_are_keyed_by_id_and_text(spark, broadcast_keys):
    docs = made_up.documents(spark, ROWS)
    key_rows = [(1, "a"), (2, ""), (3, "c"), (None, "d")]
    keys = storage.materialize(
        made_up.documents(spark, key_rows).select(
            "doc_id", frames.text_key().alias("text_key")
        )
    )
    assert_rows_equal(
        frames.anti_join_docs(docs, keys, broadcast_keys).select("doc_id", "text"),
        [(1, "b"), (None, "e"), (-4, "f")],
    )
    prefiltered = frames.prefilter_docs(docs, keys, broadcast_keys)
    assert_rows_equal(
        prefiltered.select("doc_id", "text"), ROWS[:-1] if broadcast_keys else ROWS
    )


def test_folds_are_assigned_by_crc32_of_id(spark):
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 2)
        for doc_id, _ in ROWS
    ]
    assert_rows_equal(
        made_up.documents(spark, ROWS).select("doc_id", frames.in_fold(3, 2)), expected
    )
