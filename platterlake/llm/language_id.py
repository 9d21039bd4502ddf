"""Language identification from the character n-grams of words, using bit-sliced Bloom filters.

Each language has a Bloom filter of its typical n-grams. Eight languages with similar n-gram counts share a *bank*, in
which their filters are interleaved. Each slot is therefore a bitmask of languages, and ANDing an n-gram's slots tests
it against every language in the bank at once. Each bank is sized for its own languages (Bingmann et al., "COBS: a
compact bit-sliced signature index", 2019). A text is assigned the language with the most hits after correcting for
false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterlake.errors import InputError
from platterlake.llm import arrays
from platterlake.llm.frames import text_or_empty
from platterlake.sources import storage

UNDETERMINED = "und"
# Exceeds the number of ISO 639-3 codes, so a column with more distinct values cannot be a language column.
MAX_LANGUAGES = 8192

_NGRAM_SIZES = (2, 3, 4)
# Each probe maps a different 32-bit window of the n-gram hash to a slot.
_PROBE_SHIFTS = (0, 16, 32)
_PROBE_MASK = (1 << 32) - 1
_LANGUAGES_PER_BANK = 8
# Standard deviations of the false-positive count to subtract from each language's hits before ranking languages.
_UNCERTAINTY_MARGIN = 3.0
_MAX_BUFFERED_WORDS = 1 << 19
_MAX_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class BloomFilterBank:
    """Interleaved Bloom filters. ``masks`` has one byte per slot, whose bit ``i`` belongs to language ``members[i]``."""

    members: np.ndarray
    masks: np.ndarray

    def holders(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the member languages whose filter contains it."""
        slots = (
            (ngrams >> shift & _PROBE_MASK) * len(self.masks) >> 32
            for shift in _PROBE_SHIFTS
        )
        return np.bitwise_and.reduce(
            [self.masks[slot.view(np.int64)] for slot in slots]
        )

    def false_positive_rates(self) -> np.ndarray:
        fill_ratios = [
            np.count_nonzero(self.masks & 1 << bit) / len(self.masks)
            for bit in range(len(self.members))
        ]
        return np.minimum(np.array(fill_ratios) ** len(_PROBE_SHIFTS), 1 - 1e-12)


@dataclass(frozen=True)
class LanguageFilters:
    """A fitted model: the ``languages`` sorted by name, their Bloom filters and their measured false-positive rates."""

    languages: list[str]
    banks: list[BloomFilterBank]
    false_positive_rates: np.ndarray

    @property
    def nbytes(self) -> int:
        return sum(bank.masks.nbytes for bank in self.banks)

    def predict(self) -> Column:
        """Return a struct of ``lang``, the language of ``text``, and ``score``, the fraction of its n-grams that match.

        Languages are ranked by a lower confidence bound on that fraction, so hits in a nearly saturated filter are
        discounted. A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
        has no languages. Ties are broken by language name. Very long texts are processed in chunks.
        """

        @F.arrow_udf("lang string, score double")
        def language(texts: pa.Array) -> pa.Array:
            return self.predict_texts(texts)

        # Mark the UDF nondeterministic so Spark does not evaluate it once for each of the two struct fields.
        return language.asNondeterministic()(text_or_empty())

    def predict_texts(self, texts: pa.Array) -> pa.StructArray:
        hits, totals = self._count_hits(texts)
        fp_rates = self.false_positive_rates[:, None]
        num_ngrams = np.maximum(totals, 1)
        hit_rates = (hits / num_ngrams - fp_rates) / (1 - fp_rates)
        lower_bounds = hit_rates - _UNCERTAINTY_MARGIN * np.sqrt(
            fp_rates / (1 - fp_rates) / num_ngrams
        )
        best = np.vstack([lower_bounds, np.where(totals > 0, -np.inf, np.inf)]).argmax(
            axis=0
        )
        score = np.vstack([hit_rates, np.zeros(len(texts))])[
            best, np.arange(len(texts))
        ].clip(0, 1)
        lang = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    def _count_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of filter hits per language and text, and the total number of n-grams per text."""
        # The last row holds the total n-gram counts.
        counts = np.zeros((len(self.languages) + 1, len(texts)), np.int64)
        # A chunk needs one counter per word and language, so use smaller chunks when there are many languages.
        for rows, chunks in arrays.chunk_texts(
            texts, arrays.PORTION_BYTES // (1 + len(self.banks) // 8)
        ):
            words = arrays.split_words(chunks)
            hits_per_word = np.zeros((len(counts), len(words.distinct)), np.int64)
            for word_ids, ngrams in _hash_ngrams(words.distinct):
                for bank in self.banks:
                    hit_masks = bank.holders(ngrams)
                    for bit, lang_id in enumerate(bank.members):
                        hits_per_word[lang_id] += np.bincount(
                            word_ids[hit_masks & 1 << bit > 0],
                            minlength=len(words.distinct),
                        )
                hits_per_word[-1] += np.bincount(
                    word_ids, minlength=len(words.distinct)
                )
            for text_hits, word_hits in zip(counts, hits_per_word):
                np.add.at(
                    text_hits, rows, arrays.sums(word_hits[words.codes], words.bounds)
                )
        return counts[:-1], counts[-1]


def fit_language_filters(
    docs: DataFrame,
    *,
    typical_share: float = 0.25,
    false_positive_rate: float = 0.001,
    filter_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Fit one Bloom filter per language from all rows with a ``text`` and a non-null ``lang``.

    Quotations and mislabelled rows would eventually add every n-gram to every language. To prevent this, a language
    keeps an n-gram only if its relative frequency there is at least ``typical_share`` times the highest in any language.

    Each filter is sized to hold its n-grams at ``false_positive_rate``. If the total size would exceed
    ``filter_bytes``, the largest filters are shrunk. They still contain all their n-grams, and their higher
    false-positive rate is measured and corrected for. Raises ``InputError`` for more than ``MAX_LANGUAGES`` languages.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, uses bigint"
    )
    with storage.scratch_folder(spark, "languages") as scratch_dir:
        counts = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        counts = storage.materialize(counts, f"{scratch_dir}/grams")
        lang_stats = counts.groupBy("lang").agg(
            F.sum("uses").alias("total"), F.count("*").alias("grams")
        )
        lang_stats = lang_stats.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
        if len(lang_stats) > MAX_LANGUAGES:
            raise InputError(f"The column lang has over {MAX_LANGUAGES} values")

        members, offsets = _plan_bank_layout(
            lang_stats["grams"].to_numpy(), false_positive_rate, filter_bytes
        )
        layout = np.zeros((3, len(lang_stats)), np.int64)
        for lang_ids, start, end in zip(members, offsets, offsets[1:]):
            layout[0, lang_ids], layout[1, lang_ids], layout[2, lang_ids] = (
                start,
                end - start,
                np.arange(len(lang_ids)),
            )
        layout_table = pa.table(
            [lang_stats["lang"], lang_stats["total"], *layout],
            ["lang", "total", "first_slot", "slots", "bit"],
        )

        frequency = F.col("uses") / F.col("total")
        max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
        ngram_stats = counts.join(
            F.broadcast(spark.createDataFrame(layout_table)), "lang"
        ).withColumn("top", max_frequency)
        packed_masks = _build_slot_masks(
            ngram_stats.where(frequency >= typical_share * F.col("top"))
        ).toArrow()
    masks = np.zeros(offsets[-1] // 8 + 1, "<i8")
    masks[packed_masks["octet"].to_numpy()] = packed_masks["masks"].to_numpy()
    banks = [
        BloomFilterBank(lang_ids, masks.view(np.uint8)[start:end])
        for lang_ids, start, end in zip(members, offsets, offsets[1:])
    ]
    measured_fp_rates = np.zeros(len(lang_stats))
    for bank in banks:
        measured_fp_rates[bank.members] = bank.false_positive_rates()
    return LanguageFilters(lang_stats["lang"].to_pylist(), banks, measured_fp_rates)


def _plan_bank_layout(
    ngram_counts: np.ndarray, false_positive_rate: float, filter_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group languages into banks by n-gram count, and return each bank's languages and the banks' slot offsets."""
    by_size = np.argsort(ngram_counts, kind="stable")
    members = [
        by_size[start : start + _LANGUAGES_PER_BANK]
        for start in range(0, len(ngram_counts), _LANGUAGES_PER_BANK)
    ]
    num_probes = len(_PROBE_SHIFTS)
    slots_per_ngram = -num_probes / math.log1p(
        -(false_positive_rate ** (1 / num_probes))
    )
    bank_sizes = []
    remaining_bytes = min(filter_bytes, 1 << 31)
    for i, lang_ids in enumerate(members):
        # Any budget that the smaller banks leave unused is shared among the larger ones.
        bank_sizes.append(
            max(
                min(
                    math.ceil(ngram_counts[lang_ids].max() * slots_per_ngram),
                    remaining_bytes // (len(members) - i),
                ),
                1,
            )
        )
        remaining_bytes -= bank_sizes[-1]
    return members, arrays.lengths_to_offsets(bank_sizes)


def _build_slot_masks(ngrams: DataFrame) -> DataFrame:
    """Set each ``gram``'s bits in its language's filter and return the packed ``masks`` per non-empty ``octet`` (8 slots)."""
    probes = (
        F.shiftrightunsigned("gram", shift).bitwiseAND(_PROBE_MASK)
        for shift in _PROBE_SHIFTS
    )
    slots = F.array(
        *(
            F.col("first_slot") + F.shiftright(probe * F.col("slots"), 32)
            for probe in probes
        )
    )
    masks = F.bit_or(F.expr("shiftleft(1L, int(slot % 8 * 8 + bit))")).alias("masks")
    return (
        ngrams.withColumn("slot", F.explode(slots))
        .groupBy(F.shiftright("slot", 3).alias("octet"))
        .agg(masks)
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash of every n-gram, taken from lowercased runs of letters padded at both ends."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(words).cast(pa.string()), "", " "
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        arrays.utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    letter_lookup = np.bincount(code_points, minlength=1) > 0
    letter_lookup[letter_lookup] = [
        chr(code).isalpha() for code in np.flatnonzero(letter_lookup)
    ]
    for batch_start in range(0, len(code_points), _MAX_CHARS_PER_BATCH):
        batch = code_points[
            batch_start : batch_start + _MAX_CHARS_PER_BATCH + max(_NGRAM_SIZES)
        ]
        is_letter = letter_lookup[batch]
        char_hashes = arrays.mix64((batch * is_letter).astype(np.uint64))
        letters_before = arrays.lengths_to_offsets(is_letter)
        word_ids = (
            np.searchsorted(
                offsets, np.arange(batch_start, batch_start + len(batch)), "right"
            )
            - 1
        )
        for size in _NGRAM_SIZES:
            hashes = arrays.window_hashes(char_hashes, size)[:_MAX_CHARS_PER_BATCH]
            starts = np.arange(len(hashes))
            inner_letters = (
                letters_before[starts + size - 1] - letters_before[starts + 1]
            )
            is_valid = (inner_letters == size - 2) & (
                letters_before[starts + size] > letters_before[starts]
            )
            yield word_ids[: len(hashes)][is_valid], hashes[is_valid]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language. Word counts are buffered so n-grams are extracted once per word per flush."""
    word_counts: dict[str, list[pa.Table]] = {}
    num_buffered = 0
    for docs in arrays.split_batches(batches):
        for lang in docs["lang"].unique().to_pylist():
            for _, chunks in arrays.chunk_texts(
                docs["text"].filter(pc.equal(docs["lang"], lang))
            ):
                words = arrays.split_words(chunks)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                word_counts.setdefault(lang, []).append(
                    pa.table({"key": words.distinct, "uses": counts})
                )
                if (num_buffered := num_buffered + len(counts)) > _MAX_BUFFERED_WORDS:
                    yield from _word_counts_to_ngrams(word_counts)
                    word_counts, num_buffered = {}, 0
    yield from _word_counts_to_ngrams(word_counts)


def _word_counts_to_ngrams(
    word_counts: dict[str, list[pa.Table]],
) -> Iterator[pa.RecordBatch]:
    def sum_by_key(tables: list[pa.Table]) -> tuple[pa.Array, np.ndarray]:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return sums["key"].combine_chunks(), sums["uses_sum"].to_numpy()

    for lang, tables in word_counts.items():
        words, counts = sum_by_key(tables)
        if ngram_tables := [
            pa.table({"key": ngrams.view(np.int64), "uses": counts[word_ids]})
            for word_ids, ngrams in _hash_ngrams(words)
        ]:
            ngrams, counts = sum_by_key(ngram_tables)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "uses": counts}
            )
