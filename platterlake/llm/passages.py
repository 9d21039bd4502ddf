"""Represent texts as bags of passages, each with hashed words and word-shape and repetition features."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platterlake.llm import arrays

PASSAGE_WORDS = 64

# Byte classes: lowercase, uppercase, digit, full stop, comma, other symbol and non-ASCII.
_LOWER, _UPPER, _DIGIT, _STOP, _COMMA, _SYMBOL, _BEYOND = _BYTE_KINDS = range(7)
_LENGTH_BINS = 12
# Cardinality of each categorical word feature: first byte class, last byte class, byte class bitmask and length bin.
_FEATURE_SIZES = (len(_BYTE_KINDS), len(_BYTE_KINDS), 16, _LENGTH_BINS)
NUM_FEATURES = sum(_FEATURE_SIZES) + 4


class Bags(NamedTuple):
    """Passages for a batch of texts.

    ``bounds`` holds the offsets of each text's passages, and ``word_bounds`` the offsets of each passage's words.
    ``traits`` is the feature matrix, with one row per passage. ``words`` holds a 32-bit hash of each word, after
    lowercasing and stripping leading and trailing punctuation.
    """

    traits: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @property
    def text_bounds(self) -> np.ndarray:
        """The offsets of each text's words."""
        return self.word_bounds[self.bounds]

    def take(self, indices: np.ndarray) -> "Bags":
        passage_counts = self.bounds[indices + 1] - self.bounds[indices]
        passage_idx = arrays.concat_ranges(self.bounds[indices], passage_counts)
        sizes = self.word_bounds[passage_idx + 1] - self.word_bounds[passage_idx]
        words = self.words[arrays.concat_ranges(self.word_bounds[passage_idx], sizes)]
        return Bags(
            self.traits[passage_idx],
            words,
            arrays.lengths_to_offsets(sizes),
            arrays.lengths_to_offsets(passage_counts),
        )


def extract_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and compute their features.

    The features are word-shape frequencies, repetition rates within the passage and within its text, and passage
    length. A text with no words yields no passages.
    """
    words = arrays.split_words(texts)
    lengths = np.diff(words.bounds)
    doc_idx = arrays.parent_indices(words.bounds)
    offsets = arrays.lengths_to_offsets(-(-lengths // PASSAGE_WORDS))
    num_words = len(doc_idx)
    num_passages = int(offsets[-1])
    passage_idx = (
        offsets[doc_idx]
        + (np.arange(num_words) - words.bounds[doc_idx])
        * np.diff(offsets)[doc_idx]
        // lengths[doc_idx]
    )

    def count_per_passage(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=num_passages)[:, None]

    columns = [
        np.bincount(
            passage_idx * size + feature[words.codes], minlength=num_passages * size
        ).reshape(num_passages, size)
        for feature, size in zip(_word_features(words.distinct), _FEATURE_SIZES)
    ]
    passage_word_keys = np.sort(passage_idx << 32 | words.codes)
    columns.append(
        count_per_passage(passage_word_keys[1:][np.diff(passage_word_keys) == 0] >> 32)
    )
    columns.append(
        count_per_passage(
            passage_idx[1:][(np.diff(words.codes) == 0) & (np.diff(passage_idx) == 0)]
        )
    )
    columns.append(count_per_passage(_repeated_trigrams(words, doc_idx, passage_idx)))
    sizes = count_per_passage(passage_idx)
    features = np.hstack([np.hstack(columns) / sizes, sizes / PASSAGE_WORDS]).astype(
        np.float32
    )

    normalized = words._replace(
        distinct=pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    )
    return Bags(
        features,
        normalized.distinct_hashes().astype(np.uint32)[words.codes],
        arrays.lengths_to_offsets(sizes.ravel()),
        offsets,
    )


def _word_features(words: pa.Array) -> list[np.ndarray]:
    class_lookup = np.full(256, _SYMBOL, np.uint8)
    class_lookup[ord("a") : ord("z") + 1], class_lookup[ord("A") : ord("Z") + 1] = (
        _LOWER,
        _UPPER,
    )
    (
        class_lookup[ord("0") : ord("9") + 1],
        class_lookup[list(b".,")],
        class_lookup[128:],
    ) = (_DIGIT, (_STOP, _COMMA), _BEYOND)
    data, offsets = arrays.utf8_bytes(words)
    classes = class_lookup[data]
    class_flags = (
        arrays.sums(classes == byte_class, offsets) > 0
        for byte_class in (_LOWER, _UPPER, _DIGIT, _SYMBOL)
    )
    bitmask = sum(flag << bit for bit, flag in enumerate(class_flags))
    length_bin = np.minimum(pc.utf8_length(words).to_numpy(), _LENGTH_BINS) - 1
    return [
        feature.astype(np.uint8)
        for feature in (
            classes[offsets[:-1]],
            classes[offsets[1:] - 1],
            bitmask,
            length_bin,
        )
    ]


def _repeated_trigrams(
    words: arrays.EncodedWords, doc_idx: np.ndarray, passage_idx: np.ndarray
) -> np.ndarray:
    """Return the passage index of each word trigram that already occurred earlier in the same text."""
    trigram_hashes = arrays.window_hashes(
        arrays.mix64((doc_idx << 32 | words.codes).astype(np.uint64)), 3
    )
    passage_bits = max(int(passage_idx[-1]) if len(passage_idx) else 0, 1).bit_length()
    sorted_keys = np.sort(
        trigram_hashes >> passage_bits << passage_bits
        | passage_idx[: len(trigram_hashes)].astype(np.uint64)
    )
    return (
        sorted_keys[1:][np.diff(sorted_keys >> passage_bits) == 0]
        & np.uint64((1 << passage_bits) - 1)
    ).astype(np.int64)
