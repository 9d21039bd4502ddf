"""A common interface over pretrained tokenizers.

The vocabulary file is read once on the driver and serialized with the tasks, so executors need the tokenizer
library but not the file. No BOS, EOS or other special tokens are added to a text.
"""

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from platterlake.errors import InputError
from platterlake.llm import arrays

# A task clears its cache of encoded words once the cache exceeds this many bytes.
_CACHE_BYTES = 48 << 20
# The tokenizer libraries use over 100 bytes of memory per byte of input text in a single call.
_BYTES_PER_CALL = 64 << 10


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Encodes texts as token ids. Each task lazily builds its own instance of the underlying tokenizer."""

    def __init__(self, path: str):
        self._file = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_file": self._file}

    @abstractmethod
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""

    @abstractmethod
    def stable_boundaries(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count of a text and the ``(character offset, token offset)`` of each stable boundary.

        A boundary is stable if no token can span it and the tokens after it do not depend on the text before it.
        """

    @property
    @abstractmethod
    def reach(self) -> int:
        """The maximum distance, in characters, from the end of a chunk at which truncation can shift a stable boundary."""


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``)."""
    encoders_by_suffix = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}
    if Path(path).suffix not in encoders_by_suffix:
        raise InputError(f"{path} is neither a .json nor a .model vocabulary")
    return encoders_by_suffix[Path(path).suffix](path)


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    for rows in arrays.slices_by_size(
        pc.binary_length(texts).to_numpy() + 8, _BYTES_PER_CALL
    ):
        yield texts[rows].to_numpy(zero_copy_only=False).tolist()


class _JsonEncoder(Encoder):
    _known: pa.Table | None = None

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added(self) -> list[tokenizers.AddedToken]:
        return list(self._tokenizer.get_added_tokens_decoder().values())

    @cached_property
    def _cut_between(self) -> np.ndarray | None:
        """A lookup table of the byte pairs between which a text can be split without changing its token ids.

        The byte-level pre-tokenizer regex has no lookbehind, and no match extends from a visible character into
        whitespace, or from a letter or digit into punctuation. ``None`` for any other tokenizer, where no split
        is assumed to be safe.
        """
        pre_tokenizer = (
            json.loads(self._tokenizer.pre_tokenizer.__getstate__())
            if self._tokenizer.pre_tokenizer
            else {}
        )
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        has_contextual_tokens = any(
            token.lstrip or token.rstrip or token.single_word for token in self._added
        )
        if not is_byte_level or has_contextual_tokens or self._tokenizer.normalizer:
            return None
        can_split = np.zeros((256, 256), bool)
        alphanumeric = (string.ascii_letters + string.digits).encode()
        can_split[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
        # The last byte of any non-ASCII whitespace character is 0x80 to 0x8A, 0x8E, 0x9F, 0xA0, 0xA8, 0xA9 or 0xAF.
        visible_bytes = {*range(0x21, 0x7F), *range(0x8F, 0xC0)} - {
            0x9F,
            0xA0,
            0xA8,
            0xA9,
            0xAF,
        }
        can_split[np.ix_(sorted(visible_bytes), list(b" \n\r\t"))] = True
        for token in self._added:
            token_bytes = list(token.content.encode())
            can_split[token_bytes[:-1], token_bytes[1:]] = False
        return can_split.ravel()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cut_between is None:
            return arrays.flatten_lists(self._encode_each(texts))
        data, text_offsets = arrays.utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._cut_between[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, word_offsets = arrays.flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words through a per-task cache. Most words repeat, so only cache misses are tokenized."""
        if self._known is None or self._known.nbytes > _CACHE_BYTES:
            self._known = pa.table(
                {"word": words[:0], "ids": self._encode_each(words[:0])}
            )
        cache_rows = (
            pc.index_in(words, self._known["word"])
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        misses = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": misses, "ids": self._encode_each(misses)})]
        )
        return self._known["ids"].take(cache_rows).combine_chunks()

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        for batch in _batch_texts(texts):
            # As pre-tokenized input, each text is encoded independently and a token's word id is the index of its text.
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return arrays.to_list_array(
            np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(lengths))
        )

    def stable_boundaries(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Use the start of each pre-tokenizer match: the regex has no lookbehind, and tokens never span matches."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_starts = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
        )
        return len(offsets), [(offsets[i][0], i) for i in word_starts.tolist()]

    @property
    def reach(self) -> int:
        # Matching a contraction needs three characters of lookahead, and truncation can split an added token.
        return max([4, *(len(token.content) for token in self._added)])


class _SentencePieceEncoder(Encoder):
    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._file)

    @cached_property
    def _pieces(self) -> list[str]:
        """The text of each piece, by id. Empty for byte and unknown pieces, which never merge."""
        model = self._processor
        ids = range(model.get_piece_size())
        return [
            "" if model.is_byte(i) or model.is_unknown(i) else model.id_to_piece(i)
            for i in ids
        ]

    @cached_property
    def _joined(self) -> set[str]:
        return {
            piece[i : i + 2] for piece in self._pieces for i in range(len(piece) - 1)
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            ids
            for batch in _batch_texts(texts)
            for ids in self._processor.encode(batch, num_threads=1)
        ]
        return arrays.flatten_lists(pa.array(encoded, pa.list_(pa.uint32())))

    def stable_boundaries(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Use the positions between two characters that are not adjacent in any vocabulary piece."""
        encoded = self._processor.encode(text, return_type="offset_mapping")
        pieces = [self._pieces[i] for i in encoded["ids"]]
        starts = [start for start, _ in encoded["offsets"]]
        return len(pieces), [
            (starts[i], i)
            for i in range(1, len(pieces))
            if starts[i] > starts[i - 1]
            and pieces[i - 1][-1:] + pieces[i][:1] not in self._joined
        ]

    @property
    def reach(self) -> int:
        return max(map(len, self._pieces))
