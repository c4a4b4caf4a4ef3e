"""Test that fingerprints match a reference implementation and are robust to single-term edits."""

import math
import random
import re
import struct
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from stationflow.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    select_lexicon,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

IDF_BAND = {"min_idf": math.log(4), "max_idf": math.log(40)}


def extract_terms(text: str | None) -> set[str]:
    return set(re.findall(r"\w+", (text or "").lower()))


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    return [*(f"the {generate_text(rng, 150)}" for _ in range(98)), None, ""]


@pytest.fixture(scope="module")
def in_band(texts) -> dict[str, int]:
    doc_freqs = Counter(term for text in texts for term in extract_terms(text))
    return {term: n for term, n in doc_freqs.items() if 4 <= len(texts) / n <= 40}


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return select_lexicon(
        with_conflicting_columns(make_documents(spark, texts), "term", "word", "count"),
        **IDF_BAND,
    )


def test_lexicon_selects_terms_within_idf_band(lexicon, texts, in_band):
    expected = sorted(math.log(len(texts) / n) for n in in_band.values())
    assert sorted(row.idf for row in lexicon.collect()) == pytest.approx(expected)


def test_new_term_changes_one_band_signature_only_if_in_lexicon(
    spark, lexicon, texts, in_band
):
    text = texts[0]
    new_term = min(in_band.keys() - extract_terms(texts[0]))
    variants = [
        text,
        ", ".join(sorted(extract_terms(text) & in_band.keys())).upper(),
        f"{text} " * 2000 + "typo12345",
        f"{text} " * 2000 + new_term,
        texts[1],
    ]
    fingerprints = fingerprint(make_documents(spark, variants), lexicon)
    baseline = fingerprints.filter("doc_id = 0").first().fingerprint
    rows = collect_sorted_by_id(
        fingerprints.withColumn(
            "near", fingerprint_similarity(F.lit(baseline), F.col("fingerprint"))
        )
    )
    band_signatures = [row.fingerprint.split("/")[0].split(":") for row in rows]
    assert (
        band_signatures[:3] == [band_signatures[0]] * 3
        and [row.near for row in rows[:3]] == [1.0] * 3
    )
    signature_pairs = list(zip(band_signatures[0], band_signatures[3], strict=True))
    assert len(signature_pairs) == 64 and sum(a != b for a, b in signature_pairs) == 1
    n_signatures = sum(map(bool, rows[3].fingerprint.split("/")[1].split(":")))
    assert rows[3].near == pytest.approx(1 - 1 / n_signatures) and rows[4].near < 0.1


def reference_fingerprint(text: str | None, lexicon_terms) -> str:
    def chained_hash(*parts: bytes) -> int:
        return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)

    def compute_signatures(terms) -> str:
        term_hashes = [struct.pack("<Q", chained_hash(term.encode())) for term in terms]
        salted_hashes = [
            struct.pack("<Q", chained_hash(term_hash, struct.pack("<i", 42)))
            for term_hash in term_hashes
        ]
        buckets = [[] for _ in range(64)]
        for salted_hash in sorted(
            salted_hashes, key=lambda value: struct.unpack("<q", value)
        ):
            buckets[int(f"{salted_hash[0] % 64:06b}"[::-1], 2)].append(salted_hash)
        return ":".join(
            f"{chained_hash(*bucket) % 2**32:X}" if bucket else "" for bucket in buckets
        )

    terms = extract_terms(text) or {text or ""}
    return (
        f"{compute_signatures(terms & set(lexicon_terms))}/{compute_signatures(terms)}"
    )


def test_fingerprints_match_reference(spark, lexicon, texts, in_band):
    actual = [
        row.fingerprint
        for row in collect_sorted_by_id(
            fingerprint(make_documents(spark, texts), lexicon)
        )
    ]
    assert actual == [reference_fingerprint(text, in_band) for text in texts]


def test_adding_lexicon_term_keeps_similarity_high_with_few_lexicon_terms(
    spark, lexicon, in_band
):
    rare_terms = [f"rare{i}" for i in range(200)]
    texts = [" ".join(rare_terms + sorted(in_band)[:count]) for count in range(12)]
    fingerprints = [
        row.fingerprint
        for row in collect_sorted_by_id(
            fingerprint(make_documents(spark, texts), lexicon)
        )
    ]
    pairs = make_documents(spark, fingerprints[:-1], other=fingerprints[1:])
    rows = pairs.select(fingerprint_similarity(pairs.text, pairs.other)).collect()
    assert all(0.95 < similarity < 1 for (similarity,) in rows)


def similarity_to_first(docs, lexicon) -> list[float]:
    fingerprints = fingerprint(docs, lexicon)
    similarity = fingerprint_similarity(
        F.lit(fingerprints.filter("doc_id = 0").first().fingerprint),
        F.col("fingerprint"),
    )
    return [
        row.near
        for row in collect_sorted_by_id(fingerprints.withColumn("near", similarity))
    ]


@pytest.mark.parametrize("n_copies", [100, 240])
def test_near_duplicates_match_when_at_least_a_third_of_corpus(spark, n_copies):
    rng = random.Random(2)
    words = generate_text(rng, 300).split()
    near_duplicates = [
        " ".join([*words[:n], f"typo{n}", *words[n + 1 :]]) for n in range(n_copies)
    ]
    docs = make_documents(
        spark,
        near_duplicates + [generate_text(rng, 150) for _ in range(300 - n_copies)],
    )
    similarities = similarity_to_first(docs, select_lexicon(docs))
    assert min(similarities[:n_copies]) > 0.9 and max(similarities[n_copies:]) < 0.1


def test_heavily_duplicated_text_is_similar_to_variant_with_different_suffix(spark):
    rng = random.Random(3)
    prefix, suffix, other_suffix = (
        generate_text(rng, n_words) for n_words in (130, 20, 20)
    )
    texts = [f"{prefix} {other_suffix}", *[f"{prefix} {suffix}"] * 100]
    docs = make_documents(spark, texts + [generate_text(rng, 150) for _ in range(199)])
    similarities = similarity_to_first(docs, select_lexicon(docs))
    assert min(similarities[:101]) > 0.5 and max(similarities[101:]) < 0.1


def test_falls_back_to_all_terms_with_too_few_lexicon_terms(spark, lexicon):
    text = "one two three four five six seven eight nine ten"
    variants = [
        text,
        text.upper().replace(" ", ", "),
        f"{text} eleven",
        "quite unrelated words",
    ]
    _, uppercased, longer, unrelated = similarity_to_first(
        make_documents(spark, variants), lexicon
    )
    assert uppercased == 1 and 0.8 < longer < 1 and unrelated == 0


def test_edge_case_rows_get_distinct_fingerprints(spark, lexicon):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS, ids=[None, *range(1, len(EDGE_CASE_TEXTS))]
    )
    docs = with_conflicting_columns(docs, "term", "terms", "idf", "fingerprint")
    rows = collect_sorted_by_id(
        fingerprint(docs.union(docs), lexicon, keys=("doc_id", "terms"))
    )
    fingerprints = [row.fingerprint for row in rows]
    assert len(rows) == len(EDGE_CASE_TEXTS) and {row.terms for row in rows} == {"mine"}
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )


def test_empty_tables(spark):
    docs = make_documents(spark, ["some text"])
    empty_lexicon = select_lexicon(docs.limit(0))
    assert fingerprint(docs.limit(0), empty_lexicon).collect() == []
    assert fingerprint(docs, empty_lexicon).count() == 1
