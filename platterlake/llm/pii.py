"""Detect and redact PII using weak supervision.

Spans matching one of four strict formats are always treated as PII. Regex, gazetteer and context labelers vote on all
other candidate spans, after the gazetteer is extended with names that follow a title in the corpus.
Expectation-maximisation over the votes of the whole corpus estimates each labeler's accuracy, which converts the
votes into soft labels. These are used to train a span classifier that also has shape and context features.
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.llm import arrays, pii_labelers
from platterlake.llm.frames import select_id_and_text
from platterlake.llm.pii_labelers import (
    COMMON_NAMES,
    KINDS,
    LABELERS,
    Candidate,
    Gazetteer,
    Span,
)
from platterlake.sources import storage

# Prior on labeler accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_EM_STEPS, _DESCENT_STEPS = 50, 200
_TRAIT_BUCKETS, _TRAITS = 1 << 16, 3
# Negative intercept, so a span with no votes, or with votes that cancel out, starts below 50% probability.
_NO_EVIDENCE_LOG_ODDS = -1.0

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("is_base", pa.bool_()),
        ]
    )
)
_EXAMPLES_SCHEMA = pa.schema(
    [
        ("kind", pa.int32()),
        ("votes", pa.list_(pa.int8())),
        ("traits", pa.list_(pa.int32())),
        ("spans", pa.int64()),
    ]
)


@dataclass(frozen=True)
class PiiModel:
    """A fitted PII detector with its span classifier weights. ``accuracy`` has shape (kinds, labelers)."""

    gazetteer: Gazetteer
    accuracy: np.ndarray
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    def spans(self) -> Column:
        """Return a column of the PII spans in ``text``, each with ``kind``, ``start``, ``end`` and ``is_base``.

        Spans are sorted by kind in ``KINDS`` order, then by start. Base spans of different kinds may overlap, but
        classifier spans never overlap another span. Conflicts are resolved by highest score, then longest span, then
        earliest start, then ``KINDS`` order. Long values are never truncated. Null text yields no spans.
        """
        return _apply_text_udf(
            lambda text: self.find(text or ""), _SPANS_TYPE, _SPANS_ARROW_TYPE
        )

    def redacted(self) -> Column:
        """Return ``text`` with each span replaced by a placeholder such as ``[EMAIL]``. Nulls are preserved."""
        return _apply_text_udf(
            lambda text: text and _replace(text, self.find(text)), "string", pa.string()
        )

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        base_spans = pii_labelers.find_base_spans(text)
        scored = [
            (self._log_odds(cand), cand.span)
            for cand in pii_labelers.candidates(text, self.gazetteer)
        ]
        accepted = [
            span
            for log_odds, span in sorted(scored, key=_span_priority)
            if log_odds > 0
        ]
        spans = [(*span, True) for span in base_spans]
        if accepted:
            covered = np.zeros(len(text), bool)
            for span in base_spans:
                covered[span.start : span.end] = True
            for span in accepted:
                if not covered[span.start : span.end].any():
                    covered[span.start : span.end] = True
                    spans.append((*span, False))
        return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))

    def _log_odds(self, candidate: Candidate) -> float:
        kind, votes, features = _featurize_candidate(candidate)
        return (
            _NO_EVIDENCE_LOG_ODDS
            + self.vote_weights[kind] @ votes
            + self.trait_weights[list(features)].sum()
        )


def fit_pii(
    docs: DataFrame,
    *,
    gazetteer: Gazetteer = COMMON_NAMES,
    sample_spans: int = 50_000,
    seed: int = 0,
) -> PiiModel:
    """Fit a PII model on unlabelled documents, extending ``gazetteer`` with ``extract_titled_names``.

    Labeler accuracies are estimated from all documents, aggregated on the executors to one count per vote pattern. The
    classifier is fitted on the driver to at most ``sample_spans`` distinct examples, sampled evenly across patterns.
    If there are no candidate spans, every labeler keeps its prior accuracy.
    """
    gazetteer = gazetteer.extended(*extract_titled_names(docs))
    featurized = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(
            partial(_extract_examples, gazetteer=gazetteer),
            "kind int, votes array<tinyint>, traits array<int>, spans bigint",
        )
    )
    with storage.scratch_folder(docs.sparkSession, "pii") as scratch_dir:
        distinct = featurized.groupBy("kind", "votes", "traits").agg(
            F.sum("spans").alias("spans")
        )
        examples = storage.materialize(distinct, f"{scratch_dir}/examples")
        # Safe to collect: the number of patterns is bounded by the possible vote combinations.
        patterns = examples.groupBy("kind", "votes").agg(
            F.sum("spans").alias("spans"), F.count("*").alias("examples")
        )
        patterns = patterns.toArrow()
        pattern_sizes = F.broadcast(
            docs.sparkSession.createDataFrame(patterns.drop_columns("spans"))
        )
        # Stratify by pattern: the n-th example of each pattern gets a rank of roughly n.
        rank = (
            F.xxhash64(F.lit(seed), "kind", "votes", "traits") / 2.0**64 + 0.5
        ) * F.col("examples")
        sample = (
            examples.join(pattern_sizes, ["kind", "votes"])
            .orderBy(rank)
            .limit(sample_spans)
            .toArrow()
        )
    accuracy = estimate_accuracy(
        patterns["kind"].to_numpy(),
        _vote_matrix(patterns),
        patterns["spans"].to_numpy(),
    )
    return PiiModel(gazetteer, accuracy, *_fit_classifier(sample, accuracy))


def extract_titled_names(
    docs: DataFrame, min_frequency: float = 1e-6
) -> tuple[list[str], list[str]]:
    """Return the given names and surnames that follow a title in the corpus, as in "Dr. Ada Q. Lovelace".

    A name must appear in at least a ``min_frequency`` fraction of these mentions, which bounds each list to
    ``1 / min_frequency`` entries.
    """
    titles = "|".join(pii_labelers.TITLES)
    part = pii_labelers.NAME_PART
    pattern = rf"(?=[A-Z])\b(?:(?:{titles})\.? )++({part} {pii_labelers.INITIALS}{part})(?!\p{{L}})"
    # Prefilter with a substring check, which is much faster than the regex and excludes most texts.
    has_title = reduce(
        or_, (F.col("text").contains(title) for title in pii_labelers.TITLES)
    )
    names = docs.where(has_title).select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern))).alias("name")
    )
    words = F.split(F.lower("name"), " ")
    names = names.where(
        ~F.arrays_overlap(words, F.lit(sorted(pii_labelers.NAME_STOPWORDS)))
    )
    name_parts = names.select(
        F.posexplode(F.array(words[0], F.element_at(words, -1))).alias("end", "word")
    )
    with storage.scratch_folder(docs.sparkSession, "names") as scratch_dir:
        counts = storage.materialize(
            name_parts.groupBy("end", "word").count(), f"{scratch_dir}/counts"
        )
        total_mentions = counts.where(F.col("end") == 0).agg(F.sum("count")).scalar()
        frequent = counts.where(
            F.col("count") >= min_frequency * total_mentions
        ).toArrow()
    given_names, surnames = (
        frequent["word"].filter(frequent["end"].to_numpy() == pos).to_pylist()
        for pos in (0, 1)
    )
    return given_names, surnames


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the PII in ``text`` with placeholders, preserving all rows and other columns."""
    return docs.withColumn("text", model.redacted())


def estimate_accuracy(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy per kind, excluding abstentions, from the agreement between labelers.

    Assumes that labeler errors are independent (Dawid and Skene, 1979) and that no labeler is worse than chance.
    """
    accuracy = np.full((len(KINDS), len(LABELERS)), _PRIOR_ACCURACY)
    counts_by_kind = (kinds == np.arange(len(KINDS))[:, None]) * counts
    for _ in range(_EM_STEPS):
        pii_prob = _soft_labels(kinds, votes, accuracy)[:, None]
        correct = counts_by_kind @ (
            pii_prob * (votes > 0) + (1 - pii_prob) * (votes < 0)
        )
        accuracy = (correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts_by_kind @ (votes != 0) + _PRIOR_VOTES
        )
        accuracy = accuracy.clip(0.5, 0.995)
    return accuracy


def _span_priority(scored: tuple[float, Span]) -> tuple:
    log_odds, span = scored
    return -log_odds, span.start - span.end, span.start, KINDS.index(span.kind)


def _soft_labels(
    kinds: np.ndarray, votes: np.ndarray, accuracy: np.ndarray
) -> np.ndarray:
    return _sigmoid((votes * _logit(accuracy)[kinds]).sum(axis=1))


def _fit_classifier(
    sample: pa.Table, accuracy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with AdaGrad, regularised towards the plain weighted vote where data is sparse."""
    kinds = sample["kind"].to_numpy()
    votes = _vote_matrix(sample)
    features = arrays.flatten_lists(sample["traits"])[0].reshape(-1, _TRAITS)
    labels = np.where((votes > 0).any(axis=1), _soft_labels(kinds, votes, accuracy), 0)
    sample_weights = 1 + np.log(sample["spans"].to_numpy())
    kind_mask = kinds == np.arange(len(KINDS))[:, None]
    priors = [_logit(accuracy), np.zeros(_TRAIT_BUCKETS)]
    weights = [prior.copy() for prior in priors]
    sum_sq_grads = [1e-6, 1e-6]
    for _ in range(_DESCENT_STEPS):
        log_odds = (
            _NO_EVIDENCE_LOG_ODDS
            + (votes * weights[0][kinds]).sum(axis=1)
            + weights[1][features].sum(axis=1)
        )
        error = sample_weights * (_sigmoid(log_odds) - labels)
        gradients = [
            (kind_mask * error) @ votes,
            np.bincount(features.ravel(), error.repeat(_TRAITS), _TRAIT_BUCKETS),
        ]
        for i, gradient in enumerate(gradients):
            gradient = gradient + weights[i] - priors[i]
            sum_sq_grads[i] = sum_sq_grads[i] + gradient**2
            weights[i] -= 0.3 * gradient / np.sqrt(sum_sq_grads[i])
    return weights[0], weights[1]


def _featurize_candidate(
    candidate: Candidate,
) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """Return the kind index, the labeler votes, and hashed features for word shape, length and preceding word."""
    shape = candidate.value
    for char_class, symbol in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "9")):
        shape = re.sub(char_class, symbol, shape)
    features = (shape[:8], len(candidate.value) // 4, candidate.words_before[-1:])
    hashes = [
        zlib.crc32(ascii((candidate.span.kind, feature)).encode()) % _TRAIT_BUCKETS
        for feature in features
    ]
    return (
        KINDS.index(candidate.span.kind),
        pii_labelers.votes(candidate),
        tuple(hashes),
    )


def _extract_examples(
    batches: Iterator[pa.RecordBatch], gazetteer: Gazetteer
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        candidates = (
            cand
            for text in batch["text"].to_pylist()
            for cand in pii_labelers.candidates(text, gazetteer)
        )
        if counts := Counter(map(_featurize_candidate, candidates)):
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())],
                schema=_EXAMPLES_SCHEMA,
            )


def _apply_text_udf(
    func: Callable, return_type: str, arrow_type: pa.DataType
) -> Column:
    @F.arrow_udf(return_type)
    def personal_data(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for every expression that uses its result.
    return personal_data.asNondeterministic()("text")


def _replace(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, offset = [], 0
    for span in sorted(
        (Span(*span[:3]) for span in spans), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def _vote_matrix(examples: pa.Table) -> np.ndarray:
    return arrays.flatten_lists(examples["votes"])[0].reshape(-1, len(LABELERS))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
