"""Language-agnostic text quality features based on characters, words and repetition."""

import string

import numpy as np
import pyarrow as pa

from stationflow.llm.arrays import (
    CHUNK_BYTES,
    chunks,
    flatten_bytes,
    row_indices,
    row_sums,
    run_offsets,
)
from stationflow.llm.words import Hashes, shingles, split_lines, split_words

# Character classes, identified by the first byte of the UTF-8 encoding.
_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r\v\f",
    "newline": b"\n",
    "stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "enclosing": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_KIND = np.array(
    [
        [*(byte in members for members in _KINDS.values()), True].index(True)
        for byte in range(256)
    ]
)


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return :func:`text_statistics` as a matrix with a row per text. Requires at least one text."""
    chunk_stats = (text_statistics(texts[rows]) for rows in chunks(texts))
    return np.concatenate(
        [np.column_stack(list(stats.values())) for stats in chunk_stats]
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named features over each full text. All are 0 for null or empty texts."""
    char_counts = _count_kinds(*flatten_bytes(texts))
    n_chars = char_counts.sum(axis=1)
    (words, lengths), (lines, _) = split_words(texts), split_lines(texts)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(row_sums(values, words.offsets), words.sizes)

    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.offsets] = False
    duplicate_word_ratio, word_concentration = _repetition_metrics(words)
    return {
        "n_chars": n_chars,
        "n_words": words.sizes,
        "n_lines": lines.sizes,
        **{
            f"{kind}_share": _safe_ratio(char_counts[:, i], n_chars)
            for i, kind in enumerate(_KINDS)
        },
        "words_per_line": _safe_ratio(words.sizes, lines.sizes),
        "mean_word_length": mean_per_word(lengths),
        "one_letter_word_share": mean_per_word(lengths == 1),
        "short_word_share": mean_per_word(lengths <= 3),
        "long_word_share": mean_per_word(lengths >= 15),
        "echoed_word_share": mean_per_word(repeats_previous[:-1]),
        "word_concentration": word_concentration,
        "repeated_word_share": duplicate_word_ratio,
        "repeated_phrase_share": _repetition_metrics(shingles(words, 3))[0],
        "repeated_line_share": _repetition_metrics(lines)[0],
    }


def _count_kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count characters by text (rows) and character class (columns)."""
    counts = np.zeros((len(offsets) - 1, len(_KINDS) + 1), np.int64)
    for start in range(0, len(data), CHUNK_BYTES):
        stop = start + CHUNK_BYTES
        flat_indices = row_indices(np.clip(offsets, start, stop)) * counts.shape[1]
        flat_indices += _BYTE_TO_KIND.take(data[start:stop])
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts[:, :-1]


def _repetition_metrics(hashes: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio and Simpson index (probability that two samples match)."""
    # Pack the row index into the high bits so a single sort orders the hashes within every text.
    row_bits = len(hashes.offsets).bit_length()
    rows = row_indices(hashes.offsets).astype(np.uint64)
    runs = run_offsets(np.sort(rows << (64 - row_bits) | hashes.values >> row_bits))
    text_run_offsets = np.searchsorted(runs, hashes.offsets)
    duplicate_ratio = _safe_ratio(
        hashes.sizes - np.diff(text_run_offsets), hashes.sizes
    )
    return duplicate_ratio, _safe_ratio(
        row_sums(np.diff(runs) ** 2, text_run_offsets), hashes.sizes**2
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
