"""Detect and remove benchmark contamination in training documents. Runs entirely in the JVM.

Texts are compared word by word: A-Z is lowercased, and any non-alphanumeric ASCII character is a word separator.
A *window* is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter. Items
whose text is null or contains no words produce no windows.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.llm.frames import (
    text_or_empty,
    select_id_and_text,
    text_key,
    anti_join_docs,
)
from platterlake.sources import storage

WINDOW_WORDS = 10
# Memory threshold for broadcasting the windows. Above it, a bitmap of their hashes is broadcast instead.
BROADCAST_BYTES = 256 << 20

# Java's regex engine matches this explicit character class several times faster than a negated class of separators.
_WORD_CHARS = r"a-z0-9A-Z\x80-\x{10FFFF}"
_ENTRY_BYTES = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, ``spans``, ``n_hit`` and ``item_ids`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``spans`` are the maximal word ranges covered by matching
    windows, as word offsets ``start`` and exclusive ``end``, and ``n_hit`` is their total length. ``item_ids`` are the
    distinct matching items, sorted as strings. An item with a null id still matches but is not listed. A null text
    has no words.

    The n-gram at every document position is hashed and joined to the windows, and matches are verified word by word.
    Windows from short items are probed only where their first word occurs, so they stay cheap even with many distinct
    lengths. Only matches are shuffled, and a document has at most as many matches as windows. If the windows exceed
    ``broadcast_bytes``, positions are prefiltered with a bitmap of that size and then shuffle-joined to the windows.
    Both strategies give the same result.
    """
    windows = storage.materialize(_windows(benchmark, window_words))
    entry_bytes = (
        F.octet_length("window")
        + F.octet_length(F.array_join("items", " " * 16))
        + _ENTRY_BYTES
    )
    lengths, total_bytes = windows.agg(
        F.collect_set("length"), F.sum(entry_bytes)
    ).first()
    max_length = max(lengths, default=window_words)
    num_buckets = max(broadcast_bytes // _ENTRY_BYTES, 1)

    positions = (
        select_id_and_text(docs)
        .select("doc_id", text_key().alias("text_key"), _tokenize().alias("words"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select("*", F.posexplode_outer("words").alias("start", "word"))
    )
    if len(lengths) > 1:
        positions = _with_lengths(positions, windows, max_length, num_buckets)
    else:
        positions = positions.withColumn("tried", F.lit(max_length))
    positions = positions.withColumn("probe", _window_hash(max_length))
    # Keep each document's first position even if it has no match, so that clean documents need no second scan.
    is_first = (F.coalesce("start", F.lit(0)) == 0) & (F.col("tried") == max_length)
    if (total_bytes or 0) <= broadcast_bytes:
        # Slicing by the window's length keeps the n-gram out of the join key, so it is built only where hashes match.
        windows = F.broadcast(windows)
        ngram = _window_text("length")
    else:
        candidates = _prefilter_positions(positions, windows, num_buckets, is_first)
        positions = candidates.withColumn("written", _window_text("tried")).drop(
            "words", "word"
        )
        ngram = F.col("written")
    join_condition = (F.col("probe") == F.col("hash")) & (
        F.struct("tried", ngram) == F.struct("length", "window")
    )

    is_hit = F.col("length").isNotNull()
    matches = positions.join(windows, join_condition, "left").where(is_first | is_hit)
    per_document = matches.groupBy("doc_id", "text_key", "n_words").agg(
        F.count_if(is_first).cast("int").alias("copies"),
        F.collect_set(
            F.when(is_hit, F.sequence("start", F.col("start") + F.col("length") - 1))
        ).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )
    return (
        per_document.withColumn(
            "hit", F.sort_array(F.array_distinct(F.flatten("hits")))
        )
        .withColumns(
            {"spans": _consecutive_ranges("hit"), "n_hit": F.size("hit").cast("bigint")}
        )
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies")))
        .select("doc_id", "text_key", "n_words", "spans", "n_hit", "item_ids")
    )


def remove_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that contain any benchmark window. ``options`` are passed to ``find_contamination``."""
    return anti_join_docs(docs, _find_contaminated_docs(docs, benchmark, options))


def remove_spans(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove matched words and their trailing separators from each document. Clean documents are left unchanged."""
    matches = _find_contaminated_docs(docs, benchmark, options).select(
        F.struct("doc_id", "text_key", "spans").alias("found")
    )
    nested_docs = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    join_condition = F.col("doc_id").eqNullSafe(F.col("found.doc_id")) & (
        text_key() == F.col("found.text_key")
    )
    is_hit = F.col("found").isNotNull()
    words = F.regexp_extract_all("text", F.lit(f"[{_WORD_CHARS}]+[^{_WORD_CHARS}]*"), 0)
    tokenized = nested_docs.join(matches, join_condition, "left").withColumn(
        "words", F.when(is_hit, words)
    )

    hit_indices = F.flatten(
        F.transform(
            "found.spans", lambda span: F.sequence(span["start"], span["end"] - 1)
        )
    )
    clean_words = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("words") - 1), hit_indices),
        lambda i: F.get("words", i),
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^[^{_WORD_CHARS}]*", 0),
        F.array_join(clean_words, ""),
    )
    text = F.when(is_hit, clean_text).otherwise(F.col("text"))
    return tokenized.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, options: dict
) -> DataFrame:
    contaminated = find_contamination(docs, benchmark, **options).where(
        F.col("n_hit") > 0
    )
    return storage.materialize(
        contaminated.select("doc_id", "text_key", "spans").distinct()
    )


def _with_lengths(
    positions: DataFrame, windows: DataFrame, longest: int, cells: int
) -> DataFrame:
    """Explode each position into one row per candidate window length, stored in ``tried``.

    The candidates are ``longest`` and the lengths of shorter windows that may start with the position's word. Words
    are looked up by hash in a broadcast table of at most ``cells`` buckets.
    """

    def bucket(word: Column | str) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(cells))

    grouped = windows.where(F.col("length") < longest).groupBy(
        bucket(F.substring_index("window", " ", 1)).alias("opening")
    )
    lengths_by_bucket = F.broadcast(
        grouped.agg(F.array_append(F.collect_set("length"), longest).alias("lengths"))
    )
    joined = positions.join(
        lengths_by_bucket, bucket("word") == F.col("opening"), "left"
    )
    return joined.select(
        *positions.columns,
        F.explode(F.coalesce("lengths", F.lit([longest]))).alias("tried"),
    )


def _prefilter_positions(
    positions: DataFrame, windows: DataFrame, cells: int, always_keep: Column
) -> DataFrame:
    """Keep positions whose ``probe`` may match a window hash, using a bitmap of at most ``cells`` 64-bit buckets."""

    def bucket(hash_col: str) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(cells))

    bits = F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")
    bitmap = F.broadcast(windows.groupBy(bucket("hash").alias("cell")).agg(bits))
    is_set = F.getbit("bits", F.col("probe").bitwiseAND(63).cast("int")) == 1
    return (
        positions.join(bitmap, bucket("probe") == F.col("cell"), "left")
        .where(always_keep | is_set)
        .drop("cell", "bits")
    )


def _tokenize() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[{_WORD_CHARS}]+"), 0)


def _window_text(length_col: str) -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, length_col), " ")


def _window_hash(longest: int) -> Column:
    """Hash the n-gram of length ``tried`` at ``start``. Later words are set to null, which ``xxhash64`` ignores."""
    words = (
        F.when(F.col("tried") > offset, F.get("words", F.col("start") + offset))
        for offset in range(longest)
    )
    return F.xxhash64(*words)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``hash``, its ``length`` in words and the ``items`` that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _tokenize().alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = (
        items.where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item", F.slice("words", "start", window_words).alias("words"))
    )
    return windows.groupBy(
        F.xxhash64("words").alias("hash"),
        F.size("words").alias("length"),
        F.array_join("words", " ").alias("window"),
    ).agg(F.sort_array(F.collect_set("item")).alias("items"))


def _consecutive_ranges(positions: str) -> Column:
    """Collapse a sorted array into ranges of consecutive integers, each with a ``start`` and exclusive ``end``."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions,
            lambda position, i: ~F.get(positions, i + step).eqNullSafe(position + step),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
