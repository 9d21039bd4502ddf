"""Compute exact token counts, splitting large documents into overlapping chunks that are encoded in parallel.

Chunks start and end at arbitrary characters, so their first and last tokens may be wrong. However, encoding restarts
at each of the encoder's stable boundaries. When adjacent chunks share a segment between two such boundaries, far enough
from both chunk edges, the left chunk's tokens are correct up to that segment and the right chunk's from there on.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platterlake.llm import arrays
from platterlake.llm.encoders import Encoder, load_encoder
from platterlake.llm.frames import select_id_and_text, get_shuffle_partitions
from platterlake.sources import storage

_OVERLAP_GROWTH_FACTOR = 8
_CHUNKS_PER_BATCH = 64
_TOKEN_RUNS_TYPE = pa.map_(pa.int64(), pa.int64())
# A chunk spans from ``start`` to ``next_start + tail_chars``, or to the end of the text if ``next_start`` is null. Its
# first ``head_chars`` characters overlap the previous chunk.
_CHUNK_POSITION_COLUMNS = ("start", "next_start", "head_chars", "tail_chars")
_CHUNK_SCHEMA = "digest binary, start bigint, next_start bigint, head_chars bigint, tail_chars bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the ``tokenizer`` file's native library.

    Texts that fit in one chunk are counted without a shuffle. Longer texts are split every ``chunk_chars`` characters
    with an overlap of ``overlap_chars``, and duplicates are encoded only once. If two adjacent chunks share no segment,
    only those two are re-encoded with a wider overlap, and are eventually merged into one chunk. Neither size parameter
    affects the counts. Null or empty texts have zero bytes and zero tokens.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must lie between 1 and chunk_chars")
    encoder = load_encoder(tokenizer)
    texts_df = select_id_and_text(docs)
    is_large = F.length("text") > chunk_chars + overlap_chars
    small_counts_df = texts_df.where(~is_large).mapInArrow(
        partial(_count_unchunked, encoder=encoder),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    large_df = texts_df.where(is_large).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    large_counts_df = _count_in_chunks(
        large_df.select("digest", "text"), encoder, chunk_chars, overlap_chars
    )
    sizes_df = large_df.select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"
    )
    return small_counts_df.unionByName(
        sizes_df.join(large_counts_df, "digest").drop("digest")
    )


def _count_unchunked(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        _, offsets = encoder.encode(batch["text"])
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": np.diff(offsets),
            }
        )


def _count_in_chunks(
    texts_df: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    def build_chunk_position(start: Column) -> Column:
        position = (
            start,
            F.when(start + stride < F.col("chars") - overlap, start + stride),
            F.lit(overlap),
            F.lit(overlap),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for value, name in zip(position, _CHUNK_POSITION_COLUMNS)
            )
        )

    starts = F.sequence(F.lit(0), F.col("chars") - overlap - 1, F.lit(stride))
    planned = texts_df.withColumn("chars", F.length("text")).withColumn(
        "chunks", F.transform(starts, build_chunk_position)
    )
    with storage.scratch_folder(texts_df.sparkSession, "chunks") as scratch_dir:
        alignment_df = storage.materialize(
            _align_chunks(_encoded(planned, encoder)), f"{scratch_dir}/seams"
        )
        for attempt in count():
            unaligned_df = alignment_df.where(F.col("share").isNull())
            if unaligned_df.isEmpty():
                return storage.materialize(
                    alignment_df.groupBy("digest").agg(F.sum("share").alias("n_tokens"))
                )
            if not attempt:
                texts_df = texts_df.join(
                    unaligned_df, "digest", "left_semi"
                ).dropDuplicates(["digest"])
                texts_df = storage.materialize(texts_df, f"{scratch_dir}/texts")
            aligned_df, widened_df = _widen_unaligned_chunks(alignment_df, stride)
            encoded_df = aligned_df.unionByName(
                _encoded(texts_df.join(widened_df, "digest"), encoder)
            )
            alignment_df = storage.materialize(
                _align_chunks(encoded_df), f"{scratch_dir}/seams-{attempt}"
            )


def _encoded(planned: DataFrame, encoder: Encoder) -> DataFrame:
    """Split each text into its planned ``chunks``, then repartition, deduplicate and encode them."""
    chunks_df = planned.select("digest", "text", "chunks").mapInArrow(
        _split_into_chunks, f"{_CHUNK_SCHEMA}, text string"
    )
    return (
        chunks_df.repartition(
            get_shuffle_partitions(planned.sparkSession), "digest", "start"
        )
        .distinct()
        .mapInArrow(
            partial(_encode, encoder=encoder),
            f"{_CHUNK_SCHEMA}, n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>",
        )
    )


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, text_scalar, chunks in zip(
            batch["digest"], batch["text"], batch["chunks"]
        ):
            text = text_scalar.as_py()
            for offset in range(0, len(chunks), _CHUNKS_PER_BATCH):
                chunk_batch = pa.RecordBatch.from_struct_array(
                    chunks.values[offset : offset + _CHUNKS_PER_BATCH]
                )
                chunk_texts = [
                    text[start : next_start and next_start + tail_chars]
                    for start, next_start, _, tail_chars in zip(
                        *chunk_batch.to_pydict().values()
                    )
                ]
                yield chunk_batch.add_column(
                    0, "digest", pa.repeat(digest, len(chunk_batch))
                ).append_column("text", pa.array(chunk_texts))


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's token count, and map each segment in its head and tail overlaps to its token offset."""
    margin = encoder.reach

    def find_overlap_segments(
        boundaries: list[tuple[int, int]], overlap_start: int, overlap: int
    ) -> list[tuple[int, int]]:
        inner_boundaries = [
            (pos - overlap_start, token_offset)
            for pos, token_offset in boundaries
            if margin <= pos - overlap_start <= overlap - margin
        ]
        return [
            (begin * overlap + end, token_offset)
            for (begin, token_offset), (end, _) in pairwise(inner_boundaries)
            if begin < end
        ]

    for batch in arrays.split_batches(batches):
        counts, head_segments, tail_segments = [], [], []
        for start, next_start, head_chars, tail_chars, text in zip(
            *batch.select([*_CHUNK_POSITION_COLUMNS, "text"]).to_pydict().values()
        ):
            n_tokens, boundaries = encoder.stable_boundaries(text)
            counts.append(n_tokens)
            head_segments.append(find_overlap_segments(boundaries, 0, head_chars))
            tail_segments.append(
                find_overlap_segments(boundaries, next_start - start, tail_chars)
                if next_start
                else []
            )
        result_columns = {
            "n_tokens": counts,
            "head": pa.array(head_segments, _TOKEN_RUNS_TYPE),
            "tail": pa.array(tail_segments, _TOKEN_RUNS_TYPE),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("digest", *_CHUNK_POSITION_COLUMNS)}
            | result_columns
        )


def _chunk_order_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy("start")


def _align_chunks(encoded_df: DataFrame) -> DataFrame:
    """Add each chunk's ``share`` of its text's token count, or null if it does not align with the next chunk."""
    paired_df = encoded_df.withColumn(
        "next_head", F.lead("head").over(_chunk_order_window())
    )
    common_segment = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    # Count tokens up to the common segment, minus those the next chunk counts before it, to avoid double counting.
    net_tokens = F.try_element_at("tail", common_segment) - F.try_element_at(
        "next_head", common_segment
    )
    share = F.when(F.col("next_start").isNull(), F.col("n_tokens")).otherwise(
        net_tokens
    )
    return paired_df.select(*encoded_df.columns, share.alias("share"))


def _widen_unaligned_chunks(
    alignment_df: DataFrame, max_overlap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks that align at both ends and, per text, the widened ``chunks`` that replace the rest."""
    is_unaligned = F.col("share").isNull()
    window = _chunk_order_window()
    new_tail_chars = F.when(
        is_unaligned, F.col("tail_chars") * _OVERLAP_GROWTH_FACTOR
    ).otherwise(F.col("tail_chars"))
    new_head_chars = F.coalesce(F.lag(new_tail_chars).over(window), "head_chars")
    flagged_df = alignment_df.withColumns(
        {
            "changes": is_unaligned | F.lag(is_unaligned, 1, False).over(window),
            "head_chars": new_head_chars,
            "tail_chars": new_tail_chars,
        }
    )
    # Merge a chunk into the previous one if its head overlap would extend into the next chunk.
    changed_df = flagged_df.where("changes").withColumn(
        "chunk", F.count_if(F.col("head_chars") <= max_overlap).over(window)
    )
    agg_funcs = {
        "start": F.min_by,
        "next_start": F.max_by,
        "head_chars": F.min_by,
        "tail_chars": F.max_by,
    }
    merged_df = changed_df.groupBy("digest", "chunk").agg(
        *(
            agg_funcs[name](name, "start").alias(name)
            for name in _CHUNK_POSITION_COLUMNS
        )
    )
    widened_df = merged_df.groupBy("digest").agg(
        F.collect_list(F.struct(*_CHUNK_POSITION_COLUMNS)).alias("chunks")
    )
    return flagged_df.where(~F.col("changes")).drop("changes", "share"), widened_df
