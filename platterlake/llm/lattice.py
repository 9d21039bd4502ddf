"""Subword segmentation lattices and the forward-backward algorithm over them.

Words are treated as byte strings. Every single byte is also a piece (byte fallback), so every word has at least one
segmentation. The recursions run in log space and are vectorised across words.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece

from platterlake.llm import arrays

# Words are prefixed with a space. End of text is encoded as a newline, which cannot occur inside a word.
WORD_START, TEXT_END = " ", "\n"


@dataclass(frozen=True)
class Vocabulary:
    """The subword ``pieces`` that can occur in lowercased words, with their natural-log probabilities in ``scores``."""

    pieces: list[bytes]
    scores: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model, using its scores if they are log-probabilities.

        BPE model scores are only ranks, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 10.0)
        score_by_piece = {bytes([byte]): scores.min() for byte in range(256)} | {
            TEXT_END.encode(): scores.mean()
        }
        for i, score in zip(ids, scores):
            piece = model.id_to_piece(i).replace("▁", WORD_START).encode()
            unprefixed = piece.removeprefix(WORD_START.encode())
            if piece == piece.lower() and unprefixed == b"".join(unprefixed.split()):
                score_by_piece[piece] = score
        raw_scores = np.array(list(score_by_piece.values()))
        return cls(list(score_by_piece), raw_scores - np.logaddexp.reduce(raw_scores))

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "scores": self.scores}

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table by node and byte (0 if no child), and the piece ID ending at each node (-1 if none)."""
        nodes = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        transitions = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        prefixes = list(nodes)[1:]
        transitions[
            [nodes[prefix[:-1]] for prefix in prefixes],
            [prefix[-1] for prefix in prefixes],
        ] = range(1, len(nodes))
        piece_by_node = np.full(len(nodes), -1, np.int32)
        piece_by_node[[nodes[piece] for piece in self.pieces]] = range(len(self.pieces))
        return transitions, piece_by_node


class Lattice:
    """Segmentation lattice for a batch of words, with one arc per occurrence of a piece.

    The sum over segmentations factorises at every boundary that no arc crosses. The resulting segments are
    processed in parallel, so even very long words rarely need many iterations.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self._word_bounds = arrays.utf8_bytes(words)
        self._vocabulary = vocabulary
        self._size = len(data)
        self._first, self._last, self._piece = _find_arcs(
            vocabulary, data, self._word_bounds
        )
        self._weight = vocabulary.scores[self._piece]

        max_arc_end = np.zeros(self._size, np.int64)
        np.maximum.at(max_arc_end, self._first, self._last)
        self._ends = np.flatnonzero(
            np.maximum.accumulate(max_arc_end) == np.arange(self._size)
        )
        self._segment_bounds = np.append(0, self._ends + 1)
        self._segment = arrays.parent_indices(self._segment_bounds)
        depth = np.arange(self._size) - self._segment_bounds[self._segment]
        # Index ``_size`` is a sentinel for the empty prefix, the start state of every segment.
        self._before = np.where(depth[self._first] == 0, self._size, self._first - 1)
        self._forward = self._sweep(self._before, self._last, depth)

    def log_probabilities(self) -> np.ndarray:
        """Return each word's natural-log probability, marginalised over all segmentations."""
        return arrays.sums(
            self._forward[self._ends],
            np.searchsorted(self._segment_bounds, self._word_bounds),
        )

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        backward_depth = self._ends[self._segment] - np.arange(self._size)
        next_pos = np.where(backward_depth[self._last] == 0, self._size, self._last + 1)
        arc_log_probs = (
            self._forward[self._before]
            + self._weight
            + self._sweep(next_pos, self._first, backward_depth)[next_pos]
        )
        posteriors = np.exp(
            arc_log_probs - self._forward[self._ends][self._segment[self._first]]
        )
        occurrences = np.repeat(counts, np.diff(self._word_bounds))[self._first]
        return np.bincount(
            self._piece, posteriors * occurrences, len(self._vocabulary.pieces)
        )

    def _sweep(
        self, source: np.ndarray, target: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Run a forward or backward pass in ``depth`` order, returning the log-sum-exp of all paths to each position."""
        order = np.argsort(depth[target] * self._size + target)
        source = source[order]
        target = target[order]
        weight = self._weight[order]
        arc_offsets = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
        positions = target[arc_offsets[:-1]]
        level_offsets = np.flatnonzero(
            np.diff(depth[positions], prepend=-1, append=-1)
        ).tolist()
        log_sums = np.zeros(self._size + 1)
        for start, end in zip(level_offsets, level_offsets[1:]):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            path_scores = log_sums[source[arcs]] + weight[arcs]
            log_sums[positions[start:end]] = np.logaddexp.reduceat(
                path_scores, arc_offsets[start:end] - arcs.start
            )
        return log_sums


def _find_arcs(
    vocabulary: Vocabulary, data: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each arc's first and last byte index and piece ID, traversing the trie from all positions at once."""
    transitions, piece_by_node = vocabulary.trie
    is_word_end = np.zeros(len(data), bool)
    is_word_end[word_offsets[1:] - 1] = True
    first = last = np.arange(len(data))
    node, arcs = np.zeros(len(data), np.int64), []
    while len(first):
        node = transitions[node, data[last]]
        piece = piece_by_node[node]
        arcs.append((first[piece >= 0], last[piece >= 0], piece[piece >= 0]))
        can_extend = (node > 0) & ~is_word_end[last]
        first = first[can_extend]
        last = last[can_extend] + 1
        node = node[can_extend]
    return tuple(map(np.concatenate, zip(*arcs)))
