"""Hashed words and shingles match a pure-Python reference implementation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm.arrays import chunks, flatten_bytes
from stationflow.llm.words import shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=30), min_size=1
)


def reference_shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


@given(TEXTS | st.just(EDGE_CASE_TEXTS), st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_overlaps_match_reference(texts, width):
    values, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    hashed = [
        set(values[start:stop])
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    reference = [reference_shingles(text, width) for text in texts]
    assert list(offsets[1:] - offsets[:-1]) == [len(shingles) for shingles in reference]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    ]
    assert overlaps[0] == overlaps[1]


def test_chunks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["skipped", "ab", None, "cd", "x" * 50, "e"])[1:]
    text_chunks = [texts[rows] for rows in chunks(texts, max_bytes=4)]
    assert [bytes(flatten_bytes(chunk)[0]) for chunk in text_chunks] == [
        b"abcd",
        b"x" * 50,
        b"e",
    ]
