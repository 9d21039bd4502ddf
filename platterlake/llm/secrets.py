"""Detect passwords, keys and tokens in text.

Matches of three fixed formats are always reported. Every other long run of key characters is a candidate, scored by
two character-level Markov models: one for random strings and one for ordinary identifiers and words. A candidate is a
secret if it is much more likely under the random model. The words in a long path or name can outweigh an embedded key,
so candidates classified as ordinary are split into segments and rescored. Offsets are in code points, end-exclusive.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.llm import arrays

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
# Key characters: the standard and URL-safe Base64 alphabets, plus padding.
ALPHABET = string.ascii_letters + string.digits + "+/_-="

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEXADECIMAL = re.compile("[0-9a-f]{16,}")
_SHORTEST_VALUE, _SHORTEST_RUN = 12, 16
# Long segments of a candidate, coarse to fine: path components or assignment sides, then the words of an identifier.
_SEGMENT_PATTERNS = [
    re.compile(f"[^{separators}]{{{_SHORTEST_RUN},}}") for separators in ("/=", "_-")
]

# Symbol 0 represents both start-of-string padding and any character outside the alphabet.
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(code)) + 1 for code in range(256)], np.uint8
)
# Number of preceding characters that each character is conditioned on.
_MARKOV_ORDER = 2
# The lower-order model is weighted by a fixed pseudocount plus a fraction of the context's observed count. Samples
# repeat their words, so even a very frequent context can be followed by an unseen character.
_SMOOTHING, _SMOOTHING_SHARE = 20.0, 0.25
_MAX_CHARS_PER_BATCH = 1 << 20

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value_start: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("value_start", pa.int32()),
        ]
    )
)


class Secret(NamedTuple):
    """A detected secret span.

    For assignments, ``start`` points to the name and ``value_start`` to the value. For other kinds, they are equal.
    """

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using fixed patterns and a likelihood-ratio test.

    ``log_ratios`` holds the log-likelihood ratio (random vs. ordinary) of each character in each context. A candidate
    is a secret if its ratios have a sum of at least ``least_evidence`` and a mean of at least ``least_rate``. The mean
    threshold prevents false positives on long paths with a few unusual characters.
    """

    log_ratios: np.ndarray
    least_evidence: float = 8.0
    least_rate: float = 0.25

    def spans(self) -> Column:
        """Return the secret spans in ``text``, sorted by start offset and then by ``KINDS`` order.

        Each base kind reports its leftmost non-overlapping matches, but different kinds may overlap. A ``random``
        span is added unless base spans cover nearly all of it. Span length is unbounded, and very long texts are
        scanned in chunks. Null or empty texts have no spans. Duplicate rows are scanned separately.
        """

        @F.arrow_udf(_SPANS_TYPE)
        def find_secrets(texts: pa.Array) -> pa.Array:
            return pa.array(self.find(texts), _SPANS_ARROW_TYPE)

        # Mark as nondeterministic so Spark does not re-evaluate the UDF for every expression that uses the result.
        return find_secrets.asNondeterministic()("text")

    def redacted(self) -> Column:
        """Return ``text`` with each secret value replaced by ``[SECRET]``. Nulls are preserved."""

        @F.arrow_udf("string")
        def redact_secrets(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self.find(texts))
            return pa.array(
                [
                    _replace(text, secrets) if secrets else text
                    for text, secrets in pairs
                ],
                pa.string(),
            )

        return redact_secrets.asNondeterministic()("text")

    def find(self, texts: pa.Array) -> list[list[Secret]]:
        """Return the secrets in each text. A byte-level prefilter limits the regexes to possible matches."""
        texts, secrets_by_row = texts.fill_null(""), [[] for _ in range(len(texts))]
        for row in _rows_containing(texts, b":="):
            matches = _ASSIGNMENT_PATTERN.finditer(texts[row].as_py())
            secrets_by_row[row] += [
                Secret("assign", *m.span(), m.start(1))
                for m in matches
                if len(m[1]) >= _SHORTEST_VALUE
            ]
        random_spans = []
        for rows, starts, runs in _find_candidate_runs(texts):
            candidates = list(zip(rows, starts, runs.to_pylist()))
            for row, start, run in candidates:
                for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEXADECIMAL)):
                    spans = (
                        (start + m.start(), start + m.end())
                        for m in pattern.finditer(run)
                    )
                    secrets_by_row[row] += [
                        Secret(kind, span_start, span_end, span_start)
                        for span_start, span_end in spans
                    ]
            random_spans += self._random_spans(candidates, _SEGMENT_PATTERNS)
        for row, group in groupby(sorted(random_spans), key=lambda pair: pair[0]):
            secrets_by_row[row] += _filter_uncovered_spans(
                [secret for _, secret in group], secrets_by_row[row]
            )
        return [
            sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))
            for secrets in secrets_by_row
        ]

    def log_likelihood_ratios(self, values: pa.Array) -> np.ndarray:
        """Return each string's natural log-likelihood ratio of the random model to the ordinary model."""
        ratios = np.zeros(len(values))
        for rows, transition_ids in _transitions(values):
            ratios += np.bincount(rows, self.log_ratios[transition_ids], len(values))
        return ratios

    def is_random(self, values: pa.Array) -> np.ndarray:
        lengths = np.diff(arrays.utf8_bytes(values)[1])
        return self.log_likelihood_ratios(values) >= np.maximum(
            self.least_evidence, self.least_rate * lengths
        )

    def _random_spans(
        self, candidates: list[tuple[int, int, str]], segment_patterns: list[re.Pattern]
    ) -> Iterator[tuple[int, Secret]]:
        """Yield spans for the (row, start, text) candidates classified as random, recursively splitting the rest."""
        predictions = self.is_random(
            pa.array([run for _, _, run in candidates], pa.large_string())
        )
        segments = []
        for (row, start, run), is_random in zip(candidates, predictions.tolist()):
            if is_random:
                yield row, Secret("random", start, start + len(run), start)
            elif segment_patterns:
                segments += [
                    (row, start + m.start(), m[0])
                    for m in segment_patterns[0].finditer(run)
                ]
        if segments:
            yield from self._random_spans(segments, segment_patterns[1:])


def fit_scanner(samples: DataFrame, **thresholds: float) -> SecretScanner:
    """Train both Markov models on ``samples``, which must have ``value`` and ``is_secret`` columns.

    Transitions are counted on the executors, and only the two count tables are collected. Rows with nulls are dropped
    and duplicates are counted separately. If either class has no samples, the scanner only finds base spans.
    """
    labelled_df = samples.select(
        F.col("value").cast("string"), F.col("is_secret").cast("boolean")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_transitions, "cell bigint, uses bigint"
    )
    nonzero_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((2, *[_NUM_SYMBOLS] * (_MARKOV_ORDER + 1)))
    counts.ravel()[nonzero_counts["cell"].to_numpy()] = nonzero_counts[
        "uses"
    ].to_numpy()
    ordinary_counts, random_counts = (
        counts if counts[0].any() and counts[1].any() else np.zeros_like(counts)
    )
    return SecretScanner(
        np.log(
            _smoothed_probabilities(random_counts)
            / _smoothed_probabilities(ordinary_counts)
        )
        .astype(np.float32)
        .ravel(),
        **thresholds,
    )


def redact(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace the secrets in ``text`` with placeholders, keeping all rows and columns."""
    return docs.withColumn("text", scanner.redacted())


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the probability of each symbol given each context, interpolated with the next lower-order model."""
    lower_order_probs = (
        _smoothed_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    context_counts = counts.sum(axis=-1, keepdims=True)
    pseudocounts = _SMOOTHING + _SMOOTHING_SHARE * context_counts
    return (counts + pseudocounts * lower_order_probs) / (context_counts + pseudocounts)


def _transitions(values: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, each character's row index and its flat index in the (context, symbol) transition table."""
    data, offsets = arrays.utf8_bytes(values)
    for batch_start in range(0, len(data), _MAX_CHARS_PER_BATCH):
        positions = np.arange(
            batch_start, min(batch_start + _MAX_CHARS_PER_BATCH, len(data))
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        transition_ids = np.zeros(len(positions), np.int64)
        for lag in range(_MARKOV_ORDER, -1, -1):
            symbols = _BYTE_TO_SYMBOL[data.take(positions - lag, mode="clip")]
            transition_ids = transition_ids * _NUM_SYMBOLS + symbols * (
                positions - lag >= offsets[rows]
            )
        yield rows, transition_ids


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_SYMBOLS ** (_MARKOV_ORDER + 1)), np.int64)
    for batch in batches:
        is_secret = batch["is_secret"].cast(pa.int8()).to_numpy()
        for rows, transition_ids in _transitions(batch["value"]):
            np.add.at(counts, (is_secret[rows], transition_ids), 1)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _rows_containing(texts: pa.Array, characters: bytes) -> list[int]:
    data, offsets = arrays.utf8_bytes(texts)
    is_match = np.logical_or.reduce([data == code for code in characters])
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    return nonempty_rows[
        np.logical_or.reduceat(is_match, offsets[nonempty_rows])
    ].tolist()


def _find_candidate_runs(
    texts: pa.Array,
) -> Iterator[tuple[list[int], list[int], pa.Array]]:
    """Yield the row indices, start offsets and text of all ``ALPHABET`` runs long enough to be a key."""
    chars_consumed = np.zeros(len(texts), np.int64)
    for chunk_rows, chunks in arrays.chunk_texts(texts):
        data, offsets = arrays.utf8_bytes(chunks)
        # True where a byte and the next one are both in the alphabet and belong to the same text.
        run_continues = (in_alphabet := _BYTE_TO_SYMBOL[data] > 0) & np.append(
            in_alphabet[1:], False
        )[: len(data)]
        run_continues[offsets[offsets > 0] - 1] = False
        byte_starts, byte_ends = (
            np.flatnonzero(np.diff(run_continues, prepend=False)).reshape(-1, 2).T
        )
        is_long = byte_ends - byte_starts + 1 >= _SHORTEST_RUN
        byte_starts, lengths = (
            byte_starts[is_long],
            (byte_ends - byte_starts + 1)[is_long],
        )

        continuation_positions = np.flatnonzero(data >> 6 == 2)
        char_offsets, char_starts = (
            positions - np.searchsorted(continuation_positions, positions)
            for positions in (offsets, byte_starts)
        )
        run_rows = chunk_rows[np.searchsorted(offsets, byte_starts, "right") - 1]
        char_starts += (
            chars_consumed[run_rows]
            - char_offsets[np.searchsorted(chunk_rows, run_rows)]
        )
        np.add.at(chars_consumed, chunk_rows, np.diff(char_offsets))
        # Odd indices hold the runs; even indices hold the gaps between them.
        gaps_and_runs = arrays.to_string_array(
            data, np.append(0, np.column_stack([byte_starts, byte_starts + lengths]))
        )
        yield run_rows.tolist(), char_starts.tolist(), gaps_and_runs.take(
            np.arange(1, len(gaps_and_runs), 2)
        )


def _filter_uncovered_spans(
    random_spans: list[Secret], base_spans: list[Secret]
) -> list[Secret]:
    """Keep a text's random spans that have at least ``_SHORTEST_RUN`` characters not covered by base spans."""
    is_covered = np.zeros(random_spans[-1].end, bool)
    for secret in base_spans:
        is_covered[secret.start : secret.end] = True
    return [
        secret
        for secret in random_spans
        if np.count_nonzero(~is_covered[secret.start : secret.end]) >= _SHORTEST_RUN
    ]


def _replace(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], "[SECRET]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
