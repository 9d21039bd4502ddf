"""Pack documents into fixed-length training sequences, using first-fit decreasing bin packing within random groups."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.llm import arrays
from platterlake.llm.encoders import Encoder, load_encoder
from platterlake.llm.frames import select_id_and_text
from platterlake.sources import storage

ID_BYTES = 4

_SEQUENCES_SCHEMA = """
    sequence_id bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
_GROUPS_PER_TASK = 4
_SHARES_PER_GROUP = 8
# Per-row overhead added to the text size, so that groups of empty documents are also bounded.
_ROW_BYTES = 64


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one row per packed sequence, with its ``sequence_id``, token ``ids`` and document ``pieces``.

    Each document is tokenized with the vocabulary file ``tokenizer`` and terminated with ``end_id``, so null or empty
    text yields only that token. A document is split only if it is longer than a sequence. ``ids`` holds little-endian
    uint32 values, padded to ``sequence_length`` unless the token count is a power of two. Each piece records its
    ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its ``offset`` in the sequence.

    A seeded hash assigns documents to groups of about ``group_bytes`` of text, regardless of source or content, and
    each group is packed independently. This is the only shuffle of the text. Pieces of equal length are placed in a
    deterministic order, so a retried task writes the same sequences. Duplicate rows are all packed, and are salted
    across several groups if they would overflow one.
    """
    texts, total_bytes = _assign_random_buckets(
        select_id_and_text(docs), group_bytes, seed
    )
    num_groups = math.ceil((total_bytes or 1) / group_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_groups, parallelism), math.ceil(num_groups / _GROUPS_PER_TASK)
    )
    with_group = texts.withColumn("group", F.pmod("lot", F.lit(num_groups)))
    with_task = with_group.withColumn("task", (F.col("group") % num_tasks).cast("int"))
    packer = _Packer(load_encoder(tokenizer), sequence_length, end_id, pad_id)

    def pack_group(group: pa.Table) -> pa.Table:
        return packer.pack(group)

    return (
        with_task.repartitionById(num_tasks, "task")
        .groupBy("task", "group")
        .applyInArrow(pack_group, _SEQUENCES_SCHEMA)
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its slice of ``ids`` and their CRC-32."""
    piece_ids = F.substring(
        "ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    exploded = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_ids
    )
    return exploded.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _assign_random_buckets(
    texts: DataFrame, group_bytes: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the rows with a hash bucket (``lot``) and the number of ``copies`` each represents, plus total bytes."""
    texts = texts.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "text"))
    row_bytes = F.octet_length("text") + _ROW_BYTES
    bucket_stats = texts.groupBy("lot").agg(
        F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    # Duplicate rows hash to the same bucket. Only buckets they overflow keep their key; the rest aggregate under null.
    skewed_key = F.when(
        (F.col("copies") > 1) & (F.col("bytes") > group_bytes), F.col("lot")
    )
    sizes = storage.materialize(
        bucket_stats.groupBy(skewed_key.alias("lot")).agg(F.sum("bytes").alias("bytes"))
    )
    total_bytes, has_skew = sizes.agg(F.sum("bytes"), F.count("lot") > 0).first()
    unsalted = texts.withColumn("copies", F.lit(1).cast("bigint"))
    if not has_skew:
        return unsalted, total_bytes

    duplicate_counts = (
        texts.join(sizes, "lot", "left_semi").groupBy(texts.columns).count()
    )
    copies_per_salt = F.greatest(
        F.floor(group_bytes / _SHARES_PER_GROUP / row_bytes), F.lit(1)
    )
    salted = duplicate_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("count") - 1, copies_per_salt))
    ).select(
        "doc_id",
        "text",
        F.xxhash64("lot", "first").alias("lot"),
        F.least(copies_per_salt, F.col("count") - F.col("first")).alias("copies"),
    )
    return unsalted.join(sizes, "lot", "left_anti").unionByName(salted), total_bytes


def first_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to the first bin it fits in, yielding the bin index and the item's offset in that bin.

    Uses a tournament tree in which each leaf holds a bin's remaining capacity and each internal node holds the
    maximum of its children, so finding the first bin that fits takes a single root-to-leaf traversal.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        yield node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


@dataclass(frozen=True)
class _Packer:
    encoder: Encoder
    capacity: int
    end_id: int
    pad_id: int

    def pack(self, group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        ids, doc_offsets = self._encode(group)
        doc_tokens = np.diff(doc_offsets)
        row_idx = np.repeat(np.arange(len(group)), group["copies"].to_numpy())
        piece_counts = -(-doc_tokens[row_idx] // self.capacity)
        doc_idx = np.repeat(row_idx, piece_counts)
        start = (
            arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
            * self.capacity
        )
        length = np.minimum(doc_tokens[doc_idx] - start, self.capacity)

        length_order = np.argsort(-length, kind="stable")
        sequence_idx, offset = np.array(
            list(first_fit(length[length_order].tolist(), self.capacity))
        ).T
        output_order = np.lexsort((offset, sequence_idx))
        sequence_idx = sequence_idx[output_order]
        offset = offset[output_order]
        doc_idx, start, length = (
            values[length_order[output_order]] for values in (doc_idx, start, length)
        )

        piece_offsets = arrays.lengths_to_offsets(np.bincount(sequence_idx))
        token_counts = arrays.sums(length, piece_offsets)
        id_offsets = arrays.lengths_to_offsets(
            np.where(token_counts & (token_counts - 1), self.capacity, token_counts)
        )
        packed = np.full(id_offsets[-1], self.pad_id, "<u4")
        for source, target, size in zip(
            doc_offsets[doc_idx] + start, id_offsets[sequence_idx] + offset, length
        ):
            packed[target : target + size] = ids[source : source + size]

        buffers = [
            None,
            pa.py_buffer((id_offsets * ID_BYTES).astype(np.int32)),
            pa.py_buffer(packed),
        ]
        piece_structs = pa.StructArray.from_arrays(
            [
                group["doc_id"].combine_chunks().take(doc_idx),
                start,
                length,
                doc_tokens[doc_idx],
                offset,
            ],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        )
        return pa.table(
            {
                "sequence_id": (group["group"][0].as_py() << 32)
                + np.arange(len(token_counts)),
                "ids": pa.Array.from_buffers(pa.binary(), len(token_counts), buffers),
                "pieces": arrays.to_list_array(piece_structs, piece_offsets),
            }
        )

    def _encode(self, group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [], []
        for batch in arrays.split_batches(group.to_batches()):
            ids, offsets = self.encoder.encode(batch["text"])
            id_chunks.append(np.insert(ids, offsets[1:], self.end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(id_chunks), arrays.lengths_to_offsets(
            np.concatenate(lengths)
        )
