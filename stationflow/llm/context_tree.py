"""Code lengths under prediction by partial matching (PPM), method C with exclusion (Moffat 1990).

A *gram* is a byte n-gram packed into an integer after a leading sentinel 1 bit. Its context (its
parent in the tree) is therefore ``gram >> 8``, and the empty context is 1.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationflow.llm.arrays import CHUNK_BYTES, row_indices, row_sums, run_offsets

MAX_ORDER = 6


class ContextTree(NamedTuple):
    """A static PPM model for one language, with per-context byte and escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from ascending ``grams``, which must include every suffix of each gram.

        After an escape, the shorter context excludes bytes seen in the longer context. Since the
        counts are fixed, this exclusion adjustment is precomputed as part of the escape cost.
        """
        child_offsets = run_offsets(grams >> 8)
        contexts = grams[child_offsets[:-1]] >> 8
        n_children = np.diff(child_offsets)
        totals = row_sums(counts, child_offsets) + n_children
        gram_bits = np.log2(totals[row_indices(child_offsets)] / counts)

        excluded_counts = row_sums(
            counts[np.searchsorted(grams, _drop_oldest_byte(grams))], child_offsets
        )
        backoff_totals = totals[np.searchsorted(contexts, _drop_oldest_byte(contexts))]
        remaining_mass = (backoff_totals - excluded_counts) / backoff_totals
        # Escaping the empty context falls back to a uniform distribution over unseen bytes.
        remaining_mass[0] = max(256 - n_children[0], 1)
        return cls(
            grams, gram_bits, contexts, np.log2(totals / n_children * remaining_mass)
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each gram's last byte, backing off until a context matches."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            indices, gram_found = _search_sorted(self.grams, grams)
            bits[pending[gram_found]] += self.gram_bits[indices[gram_found]]
            pending = pending[~gram_found]
            grams = grams[~gram_found]
            indices, context_found = _search_sorted(self.contexts, grams >> 8)
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
            has_context = grams >> 8 > 1
            pending = pending[has_context]
            grams = _drop_oldest_byte(grams[has_context])
        return bits


class GramWindow(NamedTuple):
    """A dictionary-encoded byte window: distinct ``grams``, ``codes`` and per-text ``offsets``."""

    grams: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def gram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int, max_bytes: int = CHUNK_BYTES
) -> Iterator[GramWindow]:
    """Yield the n-gram ending at each byte, in windows of at most ``max_bytes``.

    Each n-gram includes up to ``order`` preceding bytes from the same text.
    """
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), max_bytes):
        stop = min(start + max_bytes, len(data))
        grams = np.ones(stop - start, np.int64)
        for shift in range(order + 1):
            grams <<= 8
            grams |= padded[start + shift : stop + shift]
        for pos in reversed(range(order)):
            prefix_indices = (
                offsets[(offsets + pos >= start) & (offsets + pos < stop)] + pos - start
            )
            grams[prefix_indices] = _gram_suffix(grams[prefix_indices], pos + 1)
        encoded = pa.array(grams).dictionary_encode()
        window_offsets = np.clip(offsets, start, stop) - start
        yield GramWindow(
            encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), window_offsets
        )


def count_grams(window: GramWindow) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of all lengths that end in a window, and their counts."""
    grams = [window.grams]
    counts = [np.bincount(window.codes)]
    while (has_context := grams[-1] >> 8 > 1).any():
        grams.append(_drop_oldest_byte(grams[-1][has_context]))
        counts.append(counts[-1][has_context])
    distinct_grams, codes = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct_grams, np.bincount(codes, np.concatenate(counts)).astype(np.int64)


def _gram_suffix(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    leading_bit = np.int64(1) << 8 * length
    return grams & (leading_bit - 1) | leading_bit


def _drop_oldest_byte(grams: np.ndarray) -> np.ndarray:
    _, n_bits = np.frexp(grams)
    return _gram_suffix(grams, np.maximum(n_bits // 8 - 1, 0))


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
