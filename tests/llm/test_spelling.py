"""Test spelling variant grouping against a brute-force comparison. Misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationflow.llm import automata, spelling
from tests.builders import make_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

WORD_SETS = st.sets(st.text("abé😀", max_size=5), max_size=60)


def are_neighbours(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def reference_groups(counts: dict[str, int]) -> set[tuple]:
    """Return (word, form, root, n, n_near, form_n) for each word by comparing all word pairs."""
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) < 2 and are_neighbours(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    most_frequent = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return {
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    }


def make_vocabulary(spark, counts):
    return make_dataframe(spark, counts.items(), "word string, n long")


def make_dense_counts() -> dict[str, int]:
    rng = random.Random(5)
    words = {
        "".join(rng.choices("abÿ😀", [5, 3, 1, 1], k=rng.randint(0, 8)))
        for _ in range(1500)
    }
    return {word: 2 ** rng.randrange(6) for word in sorted(words)}


@given(WORD_SETS)
def test_minimal_acceptor_has_one_state_per_suffix_set(words):
    prefixes = {
        "",
        *(word[:length] for word in words for length in range(len(word) + 1)),
    }
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert len(automata.minimal_acceptor(words).arcs) == len(suffix_sets)


@given(WORD_SETS, st.booleans())
def test_one_edit_pairs_returns_each_pair_once(words, edits_first):
    neighbour_pairs = [
        pair for pair in combinations(sorted(words), 2) if are_neighbours(*pair)
    ]
    expected = [
        (left, right)
        for left, right in neighbour_pairs
        if not edits_first or left[:1] != right[:1]
    ]
    actual = automata.one_edit_pairs(automata.minimal_acceptor(words), edits_first)
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


@pytest.mark.parametrize("partition_words", [None, 25])
def test_groups_match_brute_force(spark, partition_words):
    counts = make_dense_counts()
    words = with_conflicting_columns(
        make_vocabulary(spark, counts), "form", "root", "prefix", "best", "other"
    )
    rows = spelling.group_variants(words, partition_words=partition_words).collect()
    assert len(rows) == len(counts) and set(rows) == reference_groups(counts)


def test_common_prefix_and_suffix_do_not_cause_partition_skew(spark):
    counts = {f"un{word}ing": n for word, n in make_dense_counts().items()}
    rows = spelling.partition_vocabulary(make_vocabulary(spark, counts), 100).collect()
    assert max(Counter(row[2:] for row in rows).values()) <= 100 < len(counts) / 5


def test_resolves_long_chains_to_root_and_breaks_ties_lexicographically(spark):
    counts = {"a" * length: 2**length for length in range(1, 14)} | {
        "xy": 3,
        "xz": 6,
        "xé": 6,
    }
    rows = {
        row.word: row
        for row in spelling.group_variants(make_vocabulary(spark, counts)).collect()
    }
    assert rows["a"] == ("a", "aa", "a" * 13, 2, 1, 4)
    assert (rows["xy"].form, rows["xz"].form, rows["xé"].root) == ("xz", None, "xé")


def test_extracts_words_from_long_and_edge_case_texts(spark):
    long_word = "ab" * 20_000
    texts = [
        *EDGE_CASE_TEXTS,
        "Colour COLOUR,colour9color ÉCOLE École tiny",
        f"{long_word} {long_word}s",
    ]
    texts += ["filler " * 100_000 + "colour colour colour"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "word", "n"
    )
    words = spelling.count_words(
        spelling.word_occurrences(docs.union(docs).union(docs))
    )
    counts = {"colour": 18, "color": 3, "École": 6, "filler": 300_000, "endoftext": 6}
    counts |= dict.fromkeys(
        [long_word, long_word + "s", "spaces", "break", "inside"], 3
    )
    assert set(spelling.group_variants(words).collect()) == reference_groups(counts)


def test_normalize_spelling_preserves_case_and_surrounding_text(spark):
    roots = [("colr", "colour"), ("color", "colour"), ("colour", "colour")]
    variants = make_dataframe(spark, roots, "word string, root string")
    filler = "filler " * 100_000
    expected_by_input = {text: text for text in EDGE_CASE_TEXTS} | {
        filler + "colr": filler + "colour"
    }
    expected_by_input["Color, COLR9colr\n cOLOUR colors"] = (
        "Colour, COLOUR9colour\n cOLOUR colors"
    )
    docs = with_conflicting_columns(
        make_documents(
            spark, [*expected_by_input] * 2, [None] * 2 * len(expected_by_input)
        ),
        "row",
        "roots",
    )
    result = spelling.normalize_spelling(docs, variants)
    assert result.columns == docs.columns
    expected = [
        (None, text, "mine", "mine", "mine") for text in expected_by_input.values()
    ]
    assert Counter(result.collect()) == Counter(expected * 2)
    assert spelling.normalize_spelling(docs.limit(0), variants).collect() == []


def test_empty_table_has_no_words(spark):
    words = spelling.count_words(spelling.word_occurrences(make_documents(spark, [])))
    assert spelling.group_variants(words).collect() == []
