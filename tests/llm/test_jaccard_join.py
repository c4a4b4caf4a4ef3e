"""Test that the Jaccard join finds exactly the same pairs and groups as a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm import jaccard_join, signature_tree
from stationflow.llm.arrays import sizes_to_offsets
from stationflow.llm.jaccard_join import (
    TileSize,
    near_duplicate_groups,
    find_similar_pairs,
)
from stationflow.llm.shingle_profiles import Similarity, profile_shingles
from stationflow.llm.words import Hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.llm.test_words import reference_shingles


def meets_jaccard_threshold(a: frozenset, b: frozenset, percent: int = 80) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def reference_groups(sets: list[frozenset], percent: int = 80) -> list[int]:
    groups = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if groups[i] != groups[j] and meets_jaccard_threshold(
            sets[i], sets[j], percent
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


def as_hashes(sets: list) -> Hashes:
    values = np.array([token for tokens in sets for token in sorted(tokens)], np.uint64)
    return Hashes(values, sizes_to_offsets([len(tokens) for tokens in sets]))


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def make_overlapping_texts() -> list:
    """Build duplicates, a similarity chain, borderline pairs, edited variants and shared-prefix texts."""
    rng = random.Random(1)
    base = make_numbered_words(1000, 1100).split()
    variants = []
    for _ in range(120):
        words = base[rng.randint(0, 8) : rng.randint(85, 100)]
        for position in rng.sample(range(len(words)), rng.randint(0, 3)):
            words[position] = f"x{rng.randint(0, 2)}"
        variants.append(" ".join(words))
    chain = [make_numbered_words(start, start + 50) for start in range(0, 100, 5)]
    borderline = [
        make_numbered_words(200, 254),
        make_numbered_words(200, 244),
        make_numbered_words(300, 354),
        make_numbered_words(300, 343),
    ]
    shared_prefix = [
        f"{make_numbered_words(400, 460)} {make_numbered_words(n * 50, n * 50 + n % 12)}"
        for n in range(100, 140)
    ]
    short = [
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a b c d e",
        "a b c d",
        "z " * 9,
        "z " * 99,
    ]
    texts = [
        *variants,
        *chain,
        *borderline,
        *shared_prefix,
        *short,
        *EDGE_CASE_TEXTS * 2,
        *chain[:1] * 30,
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(0, 9), min_size=1), st.booleans()),
        min_size=1,
    ),
    st.sampled_from([30, 50, 80, 100]),
    st.booleans(),
)
@settings(deadline=None)
def test_signature_tree_finds_each_similar_pair_once(rows, percent, is_self_join):
    sets = [tokens for tokens, _ in rows]
    is_left = np.array([is_self_join or side for _, side in rows])
    batches = signature_tree.find_similar_sets(as_hashes(sets), is_left, percent)
    actual = [
        (*sorted((a, b)), n)
        for batch in batches
        for a, b, n in zip(*batch, strict=True)
    ]
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
        and (is_left.all() or is_left[a] != is_left[b])
    ]


def test_inner_nodes_prune_most_pairs(monkeypatch):
    sets = [range(100 * (n // 2), 100 * (n // 2) + 20 + n % 2) for n in range(1000)]
    random.Random(1).shuffle(sets)
    comparison_counts = []
    original_prune = signature_tree._prune

    def prune_spy(lefts, rights, left, *args):
        comparison_counts.append(len(left))
        return original_prune(lefts, rights, left, *args)

    monkeypatch.setattr(signature_tree, "_prune", prune_spy)
    edges = signature_tree.find_similar_sets(as_hashes(sets), np.ones(1000, bool), 80)
    assert len(set(signature_tree.find_component_roots(1000, edges))) == 500
    assert sum(comparison_counts) < 5000


@pytest.mark.parametrize(
    ("similarity", "tile_size"),
    [(Similarity(), TileSize(sets=16)), (Similarity(2, 90), TileSize())],
)
def test_groups_match_brute_force(spark, similarity, tile_size):
    texts = make_overlapping_texts()
    sets = [reference_shingles(text, similarity.width) for text in texts]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "shard", "set", "n_shingles", "component_id"
    )
    rows = collect_sorted_by_id(near_duplicate_groups(docs, similarity, tile_size))
    assert [row.n_shingles for row in rows] == [len(shingles) for shingles in sets]
    assert [row.component_id for row in rows] == reference_groups(
        sets, similarity.percent
    )


def test_pairs_and_members_match_brute_force(spark):
    texts = make_overlapping_texts()
    sets = [reference_shingles(text) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    members, pairs = find_similar_pairs(
        make_documents(spark, texts), tile_size=TileSize(shingles=2000)
    )
    assert [row.set_id for row in collect_sorted_by_id(members)] == set_ids
    assert sorted(map(tuple, pairs.collect())) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(set_ids)), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]


def test_shingle_counts_handle_multiple_shards_and_long_texts(spark):
    texts = [*make_overlapping_texts(), make_numbered_words(10**6, 10**6 + 300_000)]
    sets = [reference_shingles(text) for text in texts]
    profiles = profile_shingles(make_documents(spark, texts), Similarity(), n_shards=7)
    seen, repeated = set(), set()
    for shingles in sets:
        repeated |= seen & shingles
        seen |= shingles
    for row, shingles in zip(collect_sorted_by_id(profiles), sets, strict=True):
        # Occasional hash collisions map two shingles to one token, which can only lower the count.
        assert (
            0.9999 * len(shingles - repeated) <= row.n_own <= len(shingles - repeated)
        )
        assert row.n_shingles == len(shingles)


def test_large_near_duplicate_cluster_needs_no_tile_pairs(spark, monkeypatch):
    unsettled_counts = []
    original_tile_pairs = jaccard_join._tile_pairs

    def tile_pairs_spy(neighbours, *args):
        unsettled_counts.append(neighbours.filter("NOT is_settled").count())
        return original_tile_pairs(neighbours, *args)

    monkeypatch.setattr(jaccard_join, "_tile_pairs", tile_pairs_spy)
    docs = make_documents(
        spark, [f"{make_numbered_words(0, 60)} visitor{n}" for n in range(3000)]
    )
    groups = near_duplicate_groups(docs, tile_size=TileSize(sets=100))
    assert [row.component_id for row in groups.collect()] == [
        0
    ] * 3000 and unsettled_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [
        make_numbered_words(0, 50),
        make_numbered_words(0, 51),
        "twice",
        "twice",
        "twice",
        None,
        None,
        "twice",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [4, 3, 7, 7, 8, 1, 2, None]), "row", "n_first"
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated)] == [
        None,
        1,
        2,
        3,
        7,
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_groups_match_brute_force_when_only_hot_keys_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUSIEST_KEYS", 3)
    texts = make_overlapping_texts() + [make_numbered_words(5000, 5020)] * 300
    actual = collect_sorted_by_id(
        near_duplicate_groups(make_documents(spark, texts), tile_size=TileSize(sets=16))
    )
    expected = reference_groups(
        [frozenset(reference_shingles(text, 5)) for text in texts]
    )
    assert [row.component_id for row in actual] == expected
