"""Tests that batch size limits account for headers and null fields when parsing many small CSV files."""

import pyarrow as pa
import pytest

from platterlake.sources import csv_blocks
from platterlake.sources.files import to_record_batches

BLOCK_SCHEMA = pa.schema(
    {"file_path": pa.string(), "header": pa.list_(pa.string()), "text": pa.string()}
)


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_batch_size_is_bounded_for_short_records_with_wide_schema(end):
    columns = [f"name_{i}" for i in range(200)]
    schema = pa.schema(dict.fromkeys(["file_path", *columns], pa.string()))
    blocks = to_record_batches(
        ((str(i), ["name_7"], f"{i}{end}" * 50) for i in range(1000)), BLOCK_SCHEMA
    )
    batches = list(csv_blocks.bind_by_name(blocks, ["file_path"], columns, schema))
    assert max(batch.nbytes for batch in batches) < 5 << 20
    table = pa.Table.from_batches(batches)
    assert len(table) == 50_000 and table["name_7"].equals(table["file_path"])


def test_long_headers_count_towards_batch_size():
    header = [f"name_{i}" for i in range(200)]
    sizes = [
        len(batch)
        for batch in to_record_batches(
            ((str(i), header, "1") for i in range(2000)), BLOCK_SCHEMA
        )
    ]
    assert sum(sizes) == 2000 and max(sizes) < 1000
