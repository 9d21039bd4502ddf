"""Executor-side helpers that split CSV files into blocks and parse them by column name.

Spark's CSV source maps fields by position, so it silently misaligns values when headers differ between files.
This module first splits each file into *blocks* of complete records, each carrying the file's header. Blocks
are ordinary rows that any task can parse, so a large file can be parsed in parallel. Blocks with the same
header are parsed together by Arrow's CSV reader; only records with a different field count fall back to Python.
"""

import codecs
import csv
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv

BLOCK_BYTES = 256 << 10
# Read size used when searching for the end of a single line.
LINE_BYTES = 4 << 10
# Matches a complete quoted field, or a literal quote that is not the first character of its field.
QUOTES_PATTERN = r'(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])"'

_PARSED_BYTES_PER_BATCH = 4 << 20
# Memory overhead per parsed field, which also applies to the nulls that fill missing columns.
_BYTES_PER_FIELD = 4
_MAX_FIELD_SIZE = 2**31 - 1
# Matches text up to the first unterminated quoted field.
_CLOSED_QUOTES_PATTERN = re.compile(f'(?:[^"]++|{QUOTES_PATTERN})*+')


def _records(lines: io.StringIO) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    return filter(None, csv.reader(lines))


def _find_last_record_boundary(text: str) -> int:
    """Return the offset after the last line break outside a quoted field, or 0 if there is none."""
    search_end = len(text)
    while (
        end := max(text.rfind("\n", 0, search_end), text.rfind("\r", 0, search_end)) + 1
    ):
        if (search_end := _CLOSED_QUOTES_PATTERN.match(text, 0, end).end()) == end:
            break
    return end


def _split_into_blocks(
    stream: BinaryIO, block_bytes: int, encoding: str
) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder(encoding)("replace")
    text = decoder.decode(stream.read(block_bytes))
    # Growing the read size with the buffer keeps the running time linear when a record is larger than a block.
    while chunk := stream.read(max(block_bytes, len(text) // 2)):
        if end := _find_last_record_boundary(text):
            yield text[:end]
        text = text[end:] + decoder.decode(chunk)
    yield text + decoder.decode(b"", final=True)


def read_blocks(
    stream: BinaryIO, block_bytes: int = BLOCK_BYTES, header: list[str] | None = None
) -> Iterator[tuple[list[str] | None, str]]:
    """Yield ``(header, text)`` for each block of records. A file with no header yields ``(None, "")`` once.

    If ``header`` is given, the stream must start at a record boundary after the file's header.
    """
    for text in _split_into_blocks(
        stream, block_bytes, "utf-8-sig" if header is None else "utf-8"
    ):
        if header is None:
            lines = io.StringIO(text, newline="")
            header = next(_records(lines), None)
            text = lines.read()
        if header is not None:
            yield header, text
    if header is None:
        yield None, ""


def read_header(stream: BinaryIO) -> list[str] | None:
    """Return a file's header, reading little more than its first record."""
    return next(read_blocks(stream, LINE_BYTES))[0]


def bind_by_name(
    batches: Iterator[pa.RecordBatch],
    origin: Sequence[str],
    names: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Parse blocks into one row per record, with the ``origin`` columns followed by the fields in ``names``."""
    for blocks in _split_batches(batches, len(schema)):
        tables = []
        for header, row_indices, texts in _group_by_header(blocks):
            block_indices, fields = parse_blocks(texts, header, names)
            nulls = pa.nulls(len(block_indices), pa.string())
            origin_columns = [
                blocks[name].take(row_indices[block_indices]) for name in origin
            ]
            tables.append(
                pa.table(
                    [*origin_columns, *(fields.get(name, nulls) for name in names)],
                    schema=schema,
                )
            )
        yield from pa.concat_tables(tables).combine_chunks().to_batches()


def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate blocks into ``(column_name, value, occurrences)``. Values repeat often, so this is far fewer rows."""
    for blocks in _split_batches(batches):
        columns: dict[str, list[pa.Array]] = {}
        for header, _, texts in _group_by_header(blocks):
            for name, values in parse_blocks(texts, header, header)[1].items():
                columns.setdefault(name, [pa.nulls(1, pa.string())]).append(values)
        for name, chunks in columns.items():
            distinct, counts = pc.value_counts(pa.chunked_array(chunks)).flatten()
            column_name = pa.repeat(name, len(counts))
            yield pa.record_batch(
                {"column_name": column_name, "value": distinct, "occurrences": counts}
            )


def _split_batches(
    batches: Iterator[pa.RecordBatch], num_fields: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to parse at once, assuming ``num_fields`` output fields per record."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        if num_fields:
            line_breaks = np.maximum(
                *(pc.count_substring(batch["text"], end).to_numpy() for end in "\r\n")
            )
            sizes = (
                sizes
                + (line_breaks.astype(np.int64) + 1) * num_fields * _BYTES_PER_FIELD
            )
        slice_ids = np.cumsum(sizes, dtype=np.int64) // _PARSED_BYTES_PER_BATCH
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(slice_ids)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch[start:end]


def _group_by_header(
    blocks: pa.RecordBatch,
) -> Iterator[tuple[tuple[str, ...], np.ndarray, np.ndarray]]:
    """Yield each distinct header with the row indices and raw bytes of its blocks."""
    indices_by_header: dict[tuple[str, ...], list[int]] = {}
    for index, header in enumerate(blocks["header"].to_numpy(zero_copy_only=False)):
        indices_by_header.setdefault(tuple(header), []).append(index)
    texts = blocks["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        (header, np.array(indices), texts[indices])
        for header, indices in indices_by_header.items()
    )


def parse_blocks(
    texts: Sequence[bytes], header: Sequence[str], names: Sequence[str]
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the block index of each record, and a column of values for each of ``names`` found in the header."""
    positions = {name: header.index(name) for name in names if name in header}
    # Sentinel lines surround each block. They have too many fields, so Arrow reports their positions as invalid rows.
    sentinel = uuid.uuid4().hex + "," * len(header)
    invalid_rows = []

    def handle_invalid_row(row: pyarrow.csv.InvalidRow) -> str:
        invalid_rows.append((row.number - 1, row.text))
        return "skip"

    content = f"\n{sentinel}\n".encode().join([b"", *texts, b""])
    columns = [str(position) for position in range(len(header))]
    valid_rows = pyarrow.csv.read_csv(
        pa.py_buffer(content),
        pyarrow.csv.ReadOptions(
            use_threads=False, block_size=len(content) + 1, column_names=columns
        ),
        pyarrow.csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        pyarrow.csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            include_columns=[columns[position] for position in positions.values()]
            or columns[:1],
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )
    sentinel_lines = [line for line, text in invalid_rows if text == sentinel]
    if len(sentinel_lines) <= len(texts):
        # A file ends with an unterminated quoted field, so a sentinel was parsed as part of that field.
        return parse_blocks([_close_open_quote(text) for text in texts], header, names)

    ragged = {
        line: next(_records(io.StringIO(text, newline="")))
        for line, text in invalid_rows
        if text != sentinel
    }
    lines = np.concatenate(
        [
            np.delete(
                np.arange(len(valid_rows) + len(invalid_rows)),
                [*sentinel_lines, *ragged],
            ),
            list(ragged),
        ]
    )
    order = np.argsort(lines, kind="stable")

    def build_column(position: int) -> pa.Array:
        # A single Arrow read block produces a single chunk, which combine_chunks() would copy unnecessarily.
        values = valid_rows[columns[position]]
        values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
        if not ragged:
            return values
        ragged_values = [
            record[position] or None if position < len(record) else None
            for record in ragged.values()
        ]
        return pa.concat_arrays([values, pa.array(ragged_values, pa.string())]).take(
            order
        )

    return np.searchsorted(sentinel_lines, lines[order]) - 1, {
        name: build_column(pos) for name, pos in positions.items()
    }


def _close_open_quote(text: bytes) -> bytes:
    return text if _CLOSED_QUOTES_PATTERN.fullmatch(text.decode()) else text + b'"'
