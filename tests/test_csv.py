"""Tests for reading CSV by column name and preserving text through a write/read round trip."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from platterlake.sources import csv_blocks, csv_files
from platterlake.sources.files import list_files
from tests import made_up
from tests.comparison import assert_rows_equal


def parse_records(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


@settings(max_examples=3000, deadline=None)
@given(st.text('a,"\r\né', max_size=40), st.integers(1, 12), st.booleans())
def test_splitting_into_blocks_preserves_records(text, block_bytes, with_bom):
    content = text.encode("utf-8-sig" if with_bom else "utf-8")
    blocks = list(csv_blocks.read_blocks(io.BytesIO(content), block_bytes))
    header, *records = parse_records(text) or [None]
    assert all(block_header == header for block_header, _ in blocks)
    assert [record for _, block in blocks for record in parse_records(block)] == records


@settings(max_examples=3000, deadline=None)
@given(
    st.lists(st.text('a,"\r\n\ufeff', max_size=24), min_size=1, max_size=4),
    st.integers(1, 3),
)
def test_batch_parsing_matches_per_block_parsing(texts, num_columns):
    header = ["x", "y", "z"][:num_columns]
    block_ids, fields = csv_blocks.parse_blocks(
        [text.encode() for text in texts], header, [*header, "absent"]
    )
    expected = [
        (block_id, *(value or None for value in [*record, "", ""][:num_columns]))
        for block_id, text in enumerate(texts)
        for record in parse_records(text)
    ]
    assert (
        list(
            zip(block_ids.tolist(), *(values.to_pylist() for values in fields.values()))
        )
        == expected
    )


def test_well_formed_records_skip_python_fallback_parser(monkeypatch):
    monkeypatch.setattr(csv_blocks, "_records", None)
    block_ids, fields = csv_blocks.parse_blocks(
        [b'1,"a\nb"\r\n\r\n2,', b"3,c\n"], ["x", "y"], ["y"]
    )
    assert (block_ids.tolist(), fields["y"].to_pylist()) == (
        [0, 0, 1],
        ["a\nb", None, "c"],
    )


def test_large_file_is_split_into_blocks_without_data_loss(spark, tmp_path):
    rows = [(str(i), "x\n" * (i % 3) + '"' * (i % 2) + "y") for i in range(120_000)]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([("number", "note"), *rows, ("last", "z" * 600_000)])
    delivery = csv_files.read_files(
        list_files(spark, made_up.write_files(tmp_path, {"big.csv": buffer.getvalue()}))
    )
    assert delivery.blocks.count() > 5
    assert_rows_equal(
        delivery.records(["number", "note"]).drop("file_path"),
        [*rows, ("last", "z" * 600_000)],
    )


def test_malformed_headers_and_rows_resolve_by_column_name(spark, tmp_path):
    files_df = list_files(
        spark, made_up.write_files(tmp_path, {"odd.csv": made_up.EDGE_CASE_CSV})
    )
    records_df = csv_files.read_files(files_df).records()
    assert records_df.columns == [
        "file_path",
        "serial_number",
        "date",
        "operator_note",
        "Model_2",
        "a.b`c",
        "unnamed",
        "model",
        "failure",
    ]
    assert_rows_equal(
        records_df.drop("file_path"),
        [
            (
                "007",
                "2019-01-05",
                'two\r\nlines, "quoted"',
                "x",
                "1",
                "u",
                " NA ",
                "1.0",
            ),
            ("short", "2019-02-30", None, None, None, None, None, None),
            (None,) * 8,
            (
                "long",
                "2019-01-06",
                '3.5" bay',
                None,
                "9223372036854775808",
                None,
                "磐岚",
                "0",
            ),
        ],
    )


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    delivery = csv_files.read_files(
        list_files(spark, made_up.write_files(tmp_path, {"a.csv": b"model\nST\xff4\n"}))
    )
    assert_rows_equal(delivery.records(["model"]), [("a.csv", "ST�4")])


def test_conflicting_column_names_get_numeric_suffix():
    names = ["Model", "model", "file_path", "", "model_2"]
    assert csv_files.column_names(names, ["file_path"]) == [
        "Model_3",
        "model",
        "file_path_2",
        "unnamed",
        "model_2",
    ]
