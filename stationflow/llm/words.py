"""Tokenize batches of texts into 64-bit hashes of words, lines and word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stationflow.llm.arrays import (
    chunks,
    sizes_to_offsets,
    indices_within_rows,
    row_indices,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Hashes(NamedTuple):
    """A ragged array of hashes with one row per text."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> tuple[Hashes, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and byte lengths."""
    return _hash_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(""))))


def split_lines(texts: pa.Array) -> tuple[Hashes, np.ndarray]:
    """Return the hashes and byte lengths of non-empty lines."""
    return _hash_parts(pc.split_pattern(texts.fill_null(""), "\n"))


def shingles(words: Hashes, width: int) -> Hashes:
    """Hash each window of ``width`` words. Shorter texts yield one shingle, empty texts none."""
    padding = width - 1
    # Zero-pad each text so that shingles never cross text boundaries.
    padded = np.zeros(len(words.values) + padding * len(words.offsets), np.uint64)
    padded[np.arange(len(words.values)) + padding * row_indices(words.offsets)] = (
        words.values
    )
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.sizes - padding, words.sizes > 0)
    starts = words.offsets[:-1] + padding * np.arange(len(counts))
    offsets = sizes_to_offsets(counts)
    return Hashes(
        rolling_hashes[np.repeat(starts, counts) + indices_within_rows(offsets)],
        offsets,
    )


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return each text's distinct shingle hashes in ascending order."""
    sets = [
        _deduplicate_hashes(shingles(split_words(texts[rows])[0], width))
        for rows in chunks(texts)
    ]
    values = np.concatenate([chunk.values for chunk in sets])
    return Hashes(
        values, sizes_to_offsets(np.concatenate([chunk.sizes for chunk in sets]))
    )


def _hash_parts(tokens: pa.ListArray) -> tuple[Hashes, np.ndarray]:
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary())
    codes = encoded.indices.to_numpy()
    vocab_bytes = vocab.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab)
    )
    lengths = pc.binary_length(vocab).to_numpy()[codes]
    nonempty_idx = np.flatnonzero(lengths)
    offsets = np.searchsorted(nonempty_idx, tokens.offsets.to_numpy())
    return Hashes(hashes[codes[nonempty_idx]], offsets), lengths[nonempty_idx]


def _deduplicate_hashes(hashes: Hashes) -> Hashes:
    values, offsets = hashes
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return Hashes(values[unique_idx], np.searchsorted(unique_idx, offsets))
