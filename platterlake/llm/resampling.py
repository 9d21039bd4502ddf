"""Select documents similar to a target corpus using importance resampling on hashed n-grams.

Word n-grams from both corpora are counted in hash buckets. A bucket's *gain* is the log ratio of its smoothed target
and source frequencies, and a document's *weight* is the sum of its n-grams' gains, looked up in a single array. Adding
Gumbel noise to the weights and taking the top k samples without replacement, in proportion to importance.
See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling", 2023.

Logarithms are stored as fixed-point integers (thousandths, rounded down), so sums are exact and order-independent.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.llm import arrays
from platterlake.llm.frames import (
    semi_join_docs,
    text_or_empty,
    select_id_and_text,
    text_key,
)
from platterlake.llm.top_share import rank_top_fraction
from platterlake.sources import storage

# Capped because the gains array is sent to every task, at 8 bytes per bucket.
MAX_BUCKETS = 1 << 22

_FIXED_POINT_SCALE = 1000
_PIECE_BYTES = 2 << 20
# Byte translation table: lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = np.frombuffer(
    bytes.maketrans(
        string.ascii_uppercase.encode() + _SEPARATORS,
        string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples a fraction (``share``) of the documents that have at least ``least_words`` words.

    A-Z is lowercased and words are split on non-alphanumeric ASCII characters. The features of a text are all its
    n-grams of 1 to ``longest_gram`` words, including repeats. A feature's bucket is the CRC-32 of its space-joined
    words, modulo ``buckets``. Null or empty texts have no features and a weight of 0. Very long texts are processed
    in chunks, and n-grams that cross chunk boundaries are still counted.

    Noise is derived from the SHA-256 of ``<seed>:<doc_id>``, with nothing after the colon for a null ID. Ties are
    broken by ascending ``doc_id``, nulls last. Duplicate rows are counted and ranked separately. Empty input returns
    no rows. If the target is empty, the rarest features have the highest gains.
    """

    share: float = 0.05
    least_words: int = 20
    longest_gram: int = 3
    buckets: int = 10_000
    seed: int = 0
    sketch_accuracy: int = 10_000

    def __post_init__(self) -> None:
        if not (
            0 <= self.share <= 1
            and 0 < self.buckets <= MAX_BUCKETS
            and self.longest_gram > 0
        ):
            raise ValueError(
                f"The share must lie from 0 to 1, with 1 to {MAX_BUCKETS} buckets of n-grams"
            )

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Compute each bucket's gain from the ``text`` column of both DataFrames. Either may be empty."""
        source_counts, target_counts = (
            self._counts(df).tolist() for df in (docs, target)
        )
        source_total = float(sum(source_counts) + self.buckets)
        target_total = float(sum(target_counts) + self.buckets)
        ratios = (
            (n_target + 1) * source_total / ((n_source + 1) * target_total)
            for n_source, n_target in zip(source_counts, target_counts)
        )
        return np.array(
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios],
            np.int64,
        )

    def weigh(self, docs: DataFrame, gains: np.ndarray) -> DataFrame:
        """Return ``doc_id``, ``text_key``, ``n_words``, ``n_features``, ``weight`` and a noisy ``score`` per row."""
        schema = "doc_id bigint, text_key bigint, n_words bigint, n_features bigint, weight bigint"
        texts_df = select_id_and_text(docs, text_key().alias("text_key"))
        weighted_df = texts_df.mapInArrow(partial(self._weigh, gains=gains), schema)
        return weighted_df.withColumn("score", F.col("weight") + self._noise())

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the ``weigh`` columns for every row, plus its ``rank`` in the sample (null if not sampled)."""
        return rank_top_fraction(
            storage.materialize(self.weigh(docs, self.gains(docs, target))),
            self.share,
            is_eligible=F.col("n_words") >= self.least_words,
            ties=[F.asc_nulls_last("doc_id"), F.col("text_key")],
            sketch_accuracy=self.sketch_accuracy,
        )

    def keep_drawn(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns. If any copy of a duplicate row is sampled, all are kept."""
        return semi_join_docs(
            docs, storage.materialize(self.draw(docs, target).dropna(subset="rank"))
        )

    def _noise(self) -> Column:
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5
        ) / 2.0**32
        return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))

    def _counts(self, docs: DataFrame) -> np.ndarray:
        partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
            self._count, "bucket bigint, features bigint"
        )
        nonzero_counts = (
            partial_counts_df.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[nonzero_counts["bucket"].to_numpy()] = nonzero_counts[
            "features"
        ].to_numpy()
        return counts

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.buckets, np.int64)
        hasher = NgramChecksums(self.longest_gram)
        for batch in batches:
            for _, _, ngram_crcs in hasher.of(batch["text"]):
                counts += np.bincount(ngram_crcs % self.buckets, minlength=self.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
        )

    def _weigh(
        self, batches: Iterator[pa.RecordBatch], gains: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        hasher = NgramChecksums(self.longest_gram)
        for batch in batches:
            ngram_counts = np.zeros((self.longest_gram, len(batch)), np.int64)
            weights = np.zeros(len(batch), np.int64)
            for n, rows, ngram_crcs in hasher.of(batch["text"]):
                offsets = np.searchsorted(
                    rows, np.arange(len(batch) + 1, dtype=rows.dtype)
                )
                ngram_counts[n - 1] += np.diff(offsets)
                weights += arrays.sums(gains[ngram_crcs % self.buckets], offsets)
            result_columns = {
                "n_words": ngram_counts[0],
                "n_features": ngram_counts.sum(axis=0),
                "weight": weights,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_key")} | result_columns
            )


class NgramChecksums:
    """Computes the CRC-32 of word n-grams without building the n-gram strings.

    CRCs are linear: the CRC of ``a + b`` is the CRC of ``a``, advanced by the length of ``b``, XOR the CRC of ``b``.
    Only distinct words are therefore hashed byte by byte. Extending an n-gram by one word takes four lookups in a
    table for that word's length.
    """

    def __init__(self, longest_gram: int):
        self._longest_gram = longest_gram
        self._tables = {}

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield all n-grams in batches of (n-gram size, ascending row indices, checksums)."""
        data, offsets = arrays.utf8_bytes(texts)
        # Trailing words of the previous batch: row index, CRC, CRC with a leading space, and length with that space.
        carryover = np.zeros((4, 0), np.uint32)
        for chunk_rows, chunks in arrays.chunk_texts(
            arrays.to_string_array(_NORMALISATION_TABLE[data], offsets), _PIECE_BYTES
        ):
            tokenized = arrays.split_words(chunks)
            distinct_words = tokenized.distinct.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            word_crcs = np.fromiter(
                map(zlib.crc32, distinct_words), np.uint32, len(distinct_words)
            )
            lengths = np.diff(arrays.utf8_bytes(tokenized.distinct)[1]).astype(
                np.uint32
            )
            prefixed_crcs = (
                self._advance(
                    np.full_like(word_crcs, zlib.crc32(b" ")),
                    *self._tables_for(lengths),
                )
                ^ word_crcs
            )
            word_fields = [
                values[tokenized.codes]
                for values in (word_crcs, prefixed_crcs, lengths + 1)
            ]
            words = np.hstack(
                [
                    carryover,
                    [
                        chunk_rows.astype(np.uint32).repeat(np.diff(tokenized.bounds)),
                        *word_fields,
                    ],
                ]
            )

            (rows, ngram_crcs, prefixed_crcs, _), num_carryover = (
                words,
                carryover.shape[1],
            )
            tables, table_offsets = self._tables_for(
                np.concatenate([lengths + 1, carryover[-1]])
            )
            table_offsets = np.concatenate(
                [table_offsets[len(lengths) :], table_offsets[tokenized.codes]]
            )
            for n in range(1, min(self._longest_gram, len(rows)) + 1):
                if n > 1:
                    ngram_crcs = (
                        self._advance(ngram_crcs[:-1], tables, table_offsets[n - 1 :])
                        ^ prefixed_crcs[n - 1 :]
                    )
                should_emit = rows[n - 1 :] == rows[: len(ngram_crcs)]
                should_emit[: max(num_carryover - n + 1, 0)] = False
                yield n, rows[n - 1 :][should_emit], ngram_crcs[should_emit]
            carryover = words[:, max(len(rows) - self._longest_gram + 1, 0) :]

    def _tables_for(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated lookup tables (one row per checksum byte) and each length's offset into them."""
        distinct_lengths, table_indices = np.unique(lengths, return_inverse=True)
        for length in set(distinct_lengths.tolist()) - set(self._tables):
            zeros = bytes(length)
            advanced_bits = np.array(
                [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
            ) ^ zlib.crc32(zeros)
            has_bit = np.arange(256)[:, None] >> np.arange(8) & 1 > 0
            self._tables[length] = np.bitwise_xor.reduce(
                advanced_bits.reshape(4, 1, 8) * has_bit, axis=2
            )
        tables = [
            np.zeros((4, 0), np.uint32),
            *(self._tables[length] for length in distinct_lengths.tolist()),
        ]
        return np.hstack(tables), table_indices * 256

    @staticmethod
    def _advance(
        checksums: np.ndarray, tables: np.ndarray, table_offsets: np.ndarray
    ) -> np.ndarray:
        advanced = np.zeros_like(checksums)
        for byte_index, table in enumerate(tables):
            advanced ^= table[table_offsets + (checksums >> 8 * byte_index & 255)]
        return advanced
