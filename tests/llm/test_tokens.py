"""Per-word encoding matches the tokenizers library, and histogram stats match per-document stats."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationflow.llm import token_counts
from stationflow.llm.encoding import Vocabulary, split_texts, resolve_tokenizer_path
from stationflow.llm.queries import BYTE_BPE_FILE, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

TRICKY = st.text(
    "ab'sl1.é漢    \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u3000", max_size=30
)

FRAGMENTS = [
    "<|endoftext",
    "|>",
    "<s",
    "</s",
    "<EOT",
    "<META_",
    "START",
    ">",
    "'",
    "ll",
    " ",
    "\n",
]
SPECIAL_TOKEN_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def token_ids_per_row(encoded_chunks) -> list[list[int]]:
    return [
        row.tolist()
        for _, ids in encoded_chunks
        for row in np.split(ids.values, ids.offsets[1:-1])
    ]


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def coders(request):
    path = resolve_tokenizer_path(request.param)
    return Vocabulary.from_file(path).encoder(), Tokenizer.from_file(path)


@given(
    st.just(EDGE_CASE_TEXTS)
    | st.lists(TRICKY | SPECIAL_TOKEN_TEXTS | st.text(), min_size=1, max_size=6)
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(coders, texts):
    encoder, tokenizer = coders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert token_ids_per_row(encoder(pa.array(texts, pa.string()))) == expected


@pytest.mark.parametrize(("memory_bytes", "times_asked"), [(1 << 20, 1), (0, 3)])
def test_words_are_cached_across_batches_within_memory_limit(memory_bytes, times_asked):
    base_encoder = load_vocabulary().encoder()
    requested_texts = []

    def encode_spy(texts):
        requested_texts.extend(texts)
        return base_encoder.encode(texts)

    encoder = replace(base_encoder, encode=encode_spy, memory_bytes=memory_bytes)
    for texts in (["a heron waits"], ["", "the heron flies off"], ["the heron waits"]):
        assert token_ids_per_row(encoder(pa.array(texts))) == base_encoder.encode(texts)
    assert "".join(requested_texts).count("heron") == times_asked


def test_large_batch_is_fully_encoded_using_multiple_small_dictionaries():
    texts = [f" heron{i}" * 150_000 for i in range(9)] + [None, "", "the end"]
    encoder = load_vocabulary().encoder()
    batch = pa.array(texts)
    dictionaries = [words.to_pylist() for words, _ in split_texts(batch, by_word=True)]
    assert [len(words) for words in dictionaries] == [4, 4, 3]
    repeated_ids = [
        ids * 150_000 for ids in encoder.encode([f" heron{i}" for i in range(9)])
    ]
    assert token_ids_per_row(encoder(batch)) == repeated_ids + encoder.encode(
        ["", "", "the end"]
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = Vocabulary.from_file(
        resolve_tokenizer_path(BYTE_BPE_FILE), specials_as_text=True
    ).encoder()
    assert len(token_ids_per_row(encoder(pa.array(["<|endoftext|>"])))[0]) > 1


def test_count_tokens_handles_edge_cases_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 1000) * 300]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    docs_df = with_conflicting_columns(make_documents(spark, texts), "n_tokens")
    rows = collect_sorted_by_id(
        token_counts.count_tokens(docs_df, load_vocabulary()).drop("text")
    )
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]
    assert (
        token_counts.count_tokens(docs_df.limit(0), load_vocabulary()).collect() == []
    )


def test_histogram_statistics_match_raw_lengths(spark):
    lengths = [0, 0, 1, 7, 7, 7, 4095, 4096, 4097, 50_000]
    lengths_df = spark.createDataFrame(
        [(None,), *((n,) for n in lengths[1:])], "n_tokens int"
    )
    histogram_df = token_counts.length_histogram(
        with_conflicting_columns(lengths_df, "band", "n_docs")
    )
    assert [tuple(row) for row in collect_sorted_by_id(histogram_df, "n_tokens")] == [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(n <= limit for n in lengths) / len(lengths),
            sum(min(n, limit) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in sorted(set(lengths))
    ]

    limits = [0, 5, 7, 4096, 10**6]
    expected_kept_tokens = [sum(min(n, limit) for n in lengths) for limit in limits]
    totals = collect_sorted_by_id(
        token_counts.truncated_totals(histogram_df, limits), "context_limit"
    )
    assert [(row.kept_tokens, row.lost_tokens) for row in totals] == [
        (n, sum(lengths) - n) for n in expected_kept_tokens
    ]
    assert [row.truncated_docs for row in totals] == [8, 7, 4, 2, 0]
    quantiles = collect_sorted_by_id(
        token_counts.length_quantiles(histogram_df, [0, 0.3, 0.5, 0.61, 1]), "share"
    )
    assert [row.n_tokens for row in quantiles] == [0, 1, 7, 4095, 50_000]
    assert token_counts.length_histogram(lengths_df.limit(0)).collect() == []
