"""Helpers for processing Arrow batches inside Spark tasks.

Variable-length items, such as the word lists of several texts, are stored as one flat array plus offsets. Item ``i``
spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of about this size, which bounds task memory regardless of Spark's batch size.
PORTION_BYTES = 4 << 20

_WHITE_SPACE = re.compile(rb"\s")


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the first item, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], name: str = "text", limit: int = PORTION_BYTES
):
    """Split batches into chunks by the byte size of column ``name``, which must not contain nulls."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[name]).to_numpy() + 64, limit
        ):
            yield batch[row_slice]


def chunk_texts(
    texts: pa.Array, limit: int = PORTION_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield non-null texts in chunks of about ``limit`` bytes, along with the source row index of each segment.

    Longer texts are split at ASCII whitespace into several segments, yielded in order. The memory needed to process
    a chunk therefore scales with the longest word rather than the longest text.
    """
    data, offsets = utf8_bytes(texts)
    row_indices = list(range(len(texts)))
    segment_offsets = offsets.tolist()
    for row in np.flatnonzero(np.diff(offsets) > limit).tolist():
        split_pos = segment_offsets[row]
        while match := _WHITE_SPACE.search(
            data, split_pos + limit, segment_offsets[row + 1]
        ):
            row_indices.append(row)
            segment_offsets.append(split_pos := match.start())
    row_indices = np.sort(row_indices)
    segment_offsets = np.sort(segment_offsets)
    segments = to_string_array(data, segment_offsets)
    for chunk_slice in slices_by_size(np.diff(segment_offsets) + 64, limit):
        yield row_indices[chunk_slice], segments[chunk_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each item. Empty items sum to zero."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column without nulls."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, along with their offsets."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values, so that every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` 64-bit values, in order of start position."""
    num_windows = max(len(values) - size + 1, 0)
    hashes = np.full(num_windows, size, np.uint64)
    for shift in range(size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[shift : shift + num_windows]
    return mix64(hashes)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, so each unique word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces empty strings, which must be dropped.
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(
        sums(non_empty, lengths_to_offsets(word_lists.value_lengths().to_numpy()))
    )
    encoded = (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
