"""Tokenization with the ``tokenizers`` library, using a per-task cache of token ids by word.

Most tokenizers never emit a token that spans a word and the following space. Splitting texts there
leaves the ids unchanged and, because words repeat, avoids most of the encoding work. Byte-level
tokenizers also split between a letter and punctuation, so "word," and "word." reuse the same entry.
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from stationflow.llm.arrays import (
    binary_column,
    chunks,
    flatten_bytes,
    sizes_to_offsets,
)

# Packed ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNKS_PER_DICTIONARY = 4
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_TEXT = 64

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TokenIds(NamedTuple):
    """A ragged array of token ids, with one row per text."""

    values: np.ndarray
    offsets: np.ndarray


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    if not (directory := os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"Give the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(directory, name)


@dataclass
class Encoder:
    """A caching, batching wrapper around a tokenizer's ``encode`` function.

    If ``by_word`` is set, texts are split into words before spaces, and between an ASCII letter and
    any byte flagged in ``stops``. If tokens map exactly to the input bytes, ``token_bytes`` holds
    each token's byte length, which allows many words to be encoded as one text. The first words
    seen are cached for later batches, up to ``memory_bytes``.
    """

    encode: Callable[[list[str]], Sequence[Sequence[int]]]
    by_word: bool
    token_bytes: np.ndarray | None
    stops: np.ndarray | None = None
    memory_bytes: int = 48 << 20

    def __post_init__(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> Iterator[tuple[slice, TokenIds]]:
        """Yield the token ids of each text, one chunk of rows at a time. Nulls have no tokens."""
        for words, parts in split_texts(texts, self.by_word, self.stops):
            packed_ids = self.pack(words)
            yield from ((part.rows, part.gather(packed_ids)) for part in parts)

    def pack(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only cache misses."""
        indices = self._recall(words)
        new_words = words.filter(is_new := indices < 0)
        indices[is_new] = len(self._known_words) + np.arange(len(new_words))
        new_ids = (
            self._pack(new_words[rows]) for rows in chunks(new_words, _BYTES_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if (
            self._known_words.nbytes + new_words.nbytes + ids.nbytes
            <= self.memory_bytes
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(indices)

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1. The hash table is built on ``words`` only."""
        cache_indices = np.full(len(words) + 1, -1)
        word_indices = (
            pc.index_in(self._known_words, words).fill_null(len(words)).to_numpy()
        )
        cache_indices[word_indices] = np.arange(len(word_indices))
        return cache_indices[:-1]

    def _pack(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        is_joined = np.zeros(len(offsets), bool)
        if self.token_bytes is not None:
            is_joined[1:-1] = _is_word_boundary(data, offsets[1:-1], self.stops)
            is_joined[::_WORDS_PER_TEXT] = False
        rows = self.encode(
            binary_column(data, offsets[~is_joined]).view(pa.string()).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(rows), ID_TYPE)
        if self.token_bytes is None:
            return binary_column(ids, sizes_to_offsets([len(row) for row in rows]))
        return binary_column(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
        )


class SplitTexts(NamedTuple):
    """A slice of a batch, dictionary-encoded as ``codes`` that index the distinct words."""

    rows: slice
    codes: np.ndarray
    offsets: np.ndarray

    def gather(self, packed_ids: pa.Array) -> TokenIds:
        """Assemble each text's token ids from the packed ids of the distinct words."""
        data, byte_offsets = flatten_bytes(packed_ids.take(self.codes))
        return TokenIds(
            data.view(ID_TYPE), byte_offsets[self.offsets] // ID_TYPE.itemsize
        )


def split_texts(
    texts: pa.Array, by_word: bool, stops: np.ndarray | None = None
) -> Iterator[tuple[pa.Array, list[SplitTexts]]]:
    """Dictionary-encode words (or whole texts), yielding each dictionary with its encoded chunks.

    Only a few chunks are processed at a time, so memory use does not grow with Spark's batch size.
    """
    chunk_iter = chunks(texts)
    while slices := list(islice(chunk_iter, _CHUNKS_PER_DICTIONARY)):
        split_chunks = (_split_chunk(texts[rows], by_word, stops) for rows in slices)
        encoded, offsets = zip(*split_chunks, strict=True)
        encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
        codes = (words.indices.to_numpy() for words in encoded)
        yield encoded[0].dictionary, list(map(SplitTexts, slices, codes, offsets))


class Vocabulary(NamedTuple):
    """A ``tokenizers`` JSON definition, serialized with the job so executors need no local file.

    With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    Otherwise they map to their special tokens, which is the library's default.
    """

    definition: str
    specials_as_text: bool = False

    @classmethod
    def from_file(cls, path: str, specials_as_text: bool = False) -> "Vocabulary":
        """Load the definition from a file on the submitting machine."""
        return cls(Path(path).read_text(encoding="utf-8"), specials_as_text)

    def encoder(self) -> Encoder:
        """Build a per-task encoder that does not add special tokens, pad or truncate."""
        set_num_threads(1)
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self.specials_as_text
        encode = partial(library_ids, tokenizer)
        if not _is_byte_level(tokenizer):
            return Encoder(encode, False, None)
        return Encoder(
            encode, True, _token_bytes(tokenizer), _get_stop_bytes(tokenizer)
        )


def library_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode texts directly with the tokenizer, without adding special tokens."""
    return [
        row.ids for row in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def set_num_threads(n_threads: int) -> None:
    """Limit the tokenizer's thread pool so that each task does not use all of a machine's cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(n_threads)


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether this is a lossless byte-level BPE with the standard pre-tokenization regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model := tokenizer.model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id: one per character, or the UTF-8 length for added tokens."""
    vocab = tokenizer.get_vocab()
    lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    lengths[list(vocab.values())] = list(map(len, vocab))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _get_stop_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of non-letter ASCII bytes, except those after a letter in an added token."""
    stops = ~_IS_LETTER & (np.arange(256) < 128)
    for token in tokenizer.get_added_tokens_decoder().values():
        stops[
            list(b"".join(re.findall(rb"(?s)(?<=[A-Za-z]).", token.content.encode())))
        ] = False
    return stops


def _split_chunk(
    texts: pa.Array, by_word: bool, stops: np.ndarray | None
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a chunk's dictionary-encoded words in order, and each text's offsets into them."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        indices = np.flatnonzero(
            data == ord(" ") if stops is None else stops.take(data)
        )
        is_boundary[indices] = _is_word_boundary(data, indices, stops)
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_column(data, bounds).dictionary_encode(), np.searchsorted(
        bounds, text_offsets
    )


def _is_word_boundary(
    data: np.ndarray, indices: np.ndarray, stops: np.ndarray | None
) -> np.ndarray:
    """Flag stop bytes that follow a letter, and spaces known to follow no whitespace or marker."""
    current, prev1, prev2, prev3 = (
        data.take(indices - lag, mode="clip") for lag in range(4)
    )
    # In UTF-8, all non-ASCII whitespace and marker characters start with C2 or E1 to E3.
    is_ambiguous = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_space = (current == ord(" ")) & (prev1 > ord(" ")) & ~is_ambiguous
    return (
        is_space
        if stops is None
        else is_space | (stops.take(current) & _IS_LETTER.take(prev1))
    )
