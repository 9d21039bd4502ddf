"""Score documents by their likelihood under a subword unigram model, marginalised over all segmentations.

The subword pieces come from an existing vocabulary, which is never modified. Pieces never span whitespace, so a
document's lattice is the concatenation of its word lattices, and each distinct word in the corpus is scored only once.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.llm import arrays
from platterlake.llm.frames import select_id_and_text
from platterlake.llm.lattice import TEXT_END, WORD_START, Lattice, Vocabulary
from platterlake.sources import storage

# End-of-text token. It cannot collide with a word, because words are never empty.
_END_MARKER = ""
# Total pseudo-count given to the vocabulary's original scores when smoothing the piece counts from training.
_PRIOR_COUNT = 1_000
_LATTICE_BYTES = 1 << 20
_MAX_BUFFERED_WORDS = 1 << 20
_MAX_FREQUENT_WORD_LENGTH = 64
_SUM_COLUMNS = ("n_known", "log_counts", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: str,
    is_training: Column,
    *,
    em_steps: int = 2,
    frequent_words: int = 1 << 18,
) -> DataFrame:
    """Score each document with a subword unigram language model.

    Returns one row per input row, with ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token; null or empty text
    yields only that token. ``n_known`` counts the tokens that occur in the training set, which has ``train_tokens``
    tokens in total. ``base_score`` is a baseline: the log10 probability under a word-level model with add-one smoothing.

    ``score`` is the marginal log10 probability under the pieces of the SentencePiece model ``vocabulary``. Piece
    scores are refitted on the rows where ``is_training`` is true with ``em_steps`` iterations of
    expectation-maximisation (EM). With zero iterations or no training rows, the original scores are used.

    Every word in the corpus is counted and scored. Up to ``frequent_words`` of the most frequent words use a map-side
    lookup, which keeps hot keys out of the join that handles the rest. This setting does not affect the results.
    """
    texts = select_id_and_text(docs, is_training.eqNullSafe(True).alias("is_training"))
    with storage.scratch_folder(docs.sparkSession, "language-model") as scratch:
        partial_counts = texts.drop("doc_id").mapInArrow(
            _count_words, "word string, seen bigint, trained bigint"
        )
        counts = partial_counts.groupBy("word").agg(
            F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
        )
        counts = storage.materialize(counts, f"{scratch}/counts")
        train_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)
        ).first()
        fitted_vocab = fit_pieces(counts, Vocabulary.read(vocabulary), em_steps)
        lexicon = storage.materialize(
            _build_lexicon(counts, fitted_vocab), f"{scratch}/lexicon"
        )

        schema = """
            doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, log_counts double, score double,
            rare_words array<string>"""
        partial_sums = texts.mapInArrow(
            partial(
                _score_frequent_words,
                frequent=_collect_frequent_words(lexicon, frequent_words),
            ),
            schema,
        )
        partial_sums = storage.materialize(
            partial_sums.withColumn("row", F.monotonically_increasing_id()),
            f"{scratch}/partly",
        )
        rare_words = partial_sums.select(
            "row", F.explode("rare_words").alias("word")
        ).join(lexicon.hint("shuffle_hash"), "word")
        rare_sums = rare_words.groupBy("row").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
        )
        totals = partial_sums.join(rare_sums, "row", "left").withColumns(
            {
                name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
                for name in _SUM_COLUMNS
            }
        )
        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
            train_tokens + vocab_size + 1
        )
        return storage.materialize(
            totals.select(
                "doc_id",
                "is_training",
                "n_tokens",
                "n_known",
                F.lit(train_tokens).cast("bigint").alias("train_tokens"),
                base_score.alias("base_score"),
                "score",
            )
        )


def fit_pieces(counts: DataFrame, prior: Vocabulary, steps: int) -> Vocabulary:
    """Refit piece scores with EM on each ``word`` and its ``trained`` count. Only per-piece sums reach the driver."""
    words = counts.where(F.col("trained") > 0).select(_word_with_marker(), "trained")
    fitted = prior
    for _ in range(steps):
        partial_counts = words.mapInArrow(
            partial(_expected_piece_counts, vocabulary=fitted),
            "piece bigint, uses double",
        )
        expected_counts = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        smoothed_counts = _PRIOR_COUNT * np.exp(prior.scores)
        smoothed_counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        fitted = Vocabulary(
            prior.pieces, np.log(smoothed_counts / smoothed_counts.sum())
        )
    return fitted


def _word_with_marker() -> Column:
    return (
        F.when(F.col("word") == _END_MARKER, TEXT_END)
        .otherwise(F.concat(F.lit(WORD_START), "word"))
        .alias("spelled")
    )


def _tokens(texts: pa.Array) -> arrays.EncodedWords:
    words = arrays.split_words(pc.ascii_lower(texts))
    return arrays.EncodedWords(
        pa.concat_arrays(
            [words.distinct, pa.array([_END_MARKER], words.distinct.type)]
        ),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = by_word.aggregate([("seen", "sum"), ("trained", "sum")])
        return (
            sums.select(["word", "seen_sum", "trained_sum"])
            .rename_columns(["word", "seen", "trained"])
            .to_batches()
        )

    buffered = []
    for docs in arrays.split_batches(batches):
        tokens = _tokens(docs["text"])
        training_mask = np.repeat(
            docs["is_training"].to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
        )
        total_counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
        train_counts = np.bincount(
            tokens.codes[training_mask], minlength=len(tokens.distinct)
        )
        buffered.append(
            pa.table(
                {"word": tokens.distinct, "seen": total_counts, "trained": train_counts}
            )
        )
        if sum(map(len, buffered)) > _MAX_BUFFERED_WORDS:
            yield from merge_counts(buffered)
            buffered = []
    if buffered:
        yield from merge_counts(buffered)


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(vocabulary.pieces))
    for words in arrays.split_batches(batches, "spelled", _LATTICE_BYTES):
        piece_counts += Lattice(vocabulary, words["spelled"]).expected_uses(
            words["trained"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts > 0]}
    )


def _build_lexicon(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a lookup table of each word's per-occurrence contribution to a document's ``_SUM_COLUMNS``."""

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in arrays.split_batches(batches, "spelled", _LATTICE_BYTES):
            scores = Lattice(
                vocabulary, words["spelled"]
            ).log_probabilities() / math.log(10)
            yield words.drop_columns("spelled").append_column("score", pa.array(scores))

    words = counts.select("word", "seen", "trained", _word_with_marker())
    return words.mapInArrow(
        score_words, "word string, seen bigint, trained bigint, score double"
    ).select(
        "word",
        "seen",
        (F.col("trained") > 0).cast("bigint").alias("n_known"),
        F.log10(F.col("trained") + 1).alias("log_counts"),
        "score",
    )


def _collect_frequent_words(lexicon: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, using a histogram cutoff to avoid a global sort."""
    short_words = lexicon.where(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    short_words = short_words.withColumn("level", F.floor(F.log2("seen") * 8))
    histogram = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    top_levels = [
        row.level
        for row, cumulative in zip(
            histogram, np.cumsum([row["count"] for row in histogram])
        )
        if cumulative <= max_words
    ]
    return (
        short_words.where(F.col("level").isin(top_levels))
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _score_frequent_words(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each document's partial sums over its frequent words, with the remaining words in ``rare_words``."""
    values = {name: np.append(frequent[name].to_numpy(), 0) for name in _SUM_COLUMNS}
    for docs in arrays.split_batches(batches):
        tokens = _tokens(docs["text"])
        indices = (
            pc.index_in(tokens.distinct, frequent["word"])
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        sums = {
            name: arrays.sums(values[name][indices], tokens.bounds)
            for name in _SUM_COLUMNS
        }
        rare_offsets = arrays.lengths_to_offsets(
            arrays.sums(indices < 0, tokens.bounds)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "is_training": docs["is_training"],
                "n_tokens": np.diff(tokens.bounds),
            }
            | sums
            | {
                "rare_words": arrays.to_list_array(
                    tokens.distinct.take(tokens.codes[indices < 0]), rare_offsets
                )
            }
        )
