"""Tests for approximate nearest-neighbour search with projection forests against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationflow.llm import queries, vector_search
from stationflow.llm.projection_forest import Forest
from stationflow.llm.vector_search import ForestSettings, build_index, recall, search
from tests.llm.corpus import with_conflicting_columns


def make_embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def test_recall_on_full_shard_of_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(16_000, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    df = make_embeddings(spark, vectors)
    index = build_index(df)
    queries_df = df.filter("vec_id % 100 = 0")
    exact_df = search(index, queries_df, slack=math.inf)

    expected = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest = enumerate(np.argsort(distances)[1:11], start=1)
        expected += [
            (query_id, rank, n, pytest.approx(distances[n], 1e-12))
            for rank, n in nearest
        ]
    assert sorted(map(tuple, exact_df.collect())) == expected
    assert 0.9 <= recall(search(index, queries_df), exact_df) < 1


def reference_candidates(
    forest: Forest, query: np.ndarray, search_radius: float
) -> set[int]:
    """Return members of every leaf whose crossed margins are within the radius, by brute force."""
    n_leaves = forest.thresholds.shape[1]
    projections = forest.directions @ query
    nodes, costs = n_leaves + np.arange(n_leaves), 0
    for level in reversed(range(projections.shape[1])):
        margins = projections[:, [level]] - forest.thresholds[:, nodes // 2]
        nodes, costs = nodes // 2, costs + margins**2 * ((margins > 0) != nodes % 2)
    leaf_sizes = np.diff(np.arange(n_leaves + 1) * len(forest.vectors) // n_leaves)
    return set(forest.members[(costs <= search_radius**2).repeat(leaf_sizes, axis=1)])


def test_queue_search_finds_clustered_neighbours_with_few_candidates():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    forest = Forest.from_bytes(
        Forest.grow(np.arange(4000), vectors, 16, 16, seed=1).to_bytes()
    )
    hits, candidate_counts = 0, []
    for query in vectors[::100]:
        candidates, radius = forest.candidates(query, 10, slack=0.6)
        approx_ids, exact_ids = (
            forest.rerank(query, indices, 10)[0]
            for indices in (candidates, np.arange(4000))
        )
        hits += len(set(approx_ids) & set(exact_ids))
        assert set(candidates) == reference_candidates(
            forest, query, 0.6 * radius / math.sqrt(32)
        )
        candidate_counts.append(len(candidates))
    assert hits >= 0.97 * 400 and np.mean(candidate_counts) < len(vectors) / 10


def recall_against_numpy(results_df, ids, vectors) -> float:
    result_pairs = {(row.query_id, row.vec_id) for row in results_df.collect()}
    hits = []
    for query_idx in np.flatnonzero(ids % 100 == 0):
        order = np.lexsort((ids, np.linalg.norm(vectors - vectors[query_idx], axis=1)))
        hits += [
            (ids[query_idx], ids[idx]) in result_pairs
            for idx in order[order != query_idx][:10]
        ]
    return np.mean(hits)


def test_clustered_queries_prune_most_shards_without_replicating_forests_per_block(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    row_counts = []
    original_visit = vector_search._visit
    vectors = rng.normal(size=(200, 32)).repeat(60, axis=0) + rng.normal(
        0, 0.1, (12_000, 32)
    )

    def visit_spy(index, visits, *args):
        row_counts.append((index.count(), visits.count()))
        return original_visit(index, visits, *args)

    monkeypatch.setattr(vector_search, "_visit", visit_spy)
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 2)
    df = make_embeddings(spark, vectors)
    index = build_index(df, ForestSettings(rows_per_shard=500, trees=8))
    results_df = search(index, df.filter("vec_id % 100 = 0"))
    assert recall_against_numpy(results_df, np.arange(12_000), vectors) >= 0.97
    (n_shards, n_queries), (n_forests, n_visits) = row_counts
    assert (
        n_forests == n_shards >= 32
        and n_queries == 120
        and n_visits < n_shards * 120 / 5
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    results_df = queries.nearest_embeddings(spark, sample_dir)
    ids = np.array(table["vec_id"])
    vectors = np.array(table["embedding"])
    assert recall_against_numpy(results_df, ids, vectors) >= 0.9


def test_ties_between_duplicate_vectors_break_by_lowest_id_across_shards(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, vectors)
    index = build_index(df, ForestSettings(rows_per_shard=200, trees=4))
    results_df = search(index, df.filter("vec_id IN (0, 3, 600)"), 3)
    shard_sizes = [len(Forest.from_bytes(row.forest).ids) for row in index.collect()]
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 250
    assert [row.vec_id for row in sorted(results_df.collect())] == [
        3,
        6,
        9,
        0,
        6,
        9,
        0,
        3,
        6,
    ]


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    edge_cases = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 1, 1],
        [1, 1],
    ]
    valid_vectors = [[1, 1], [1, 1], [4, 5], [4, 5], [9, 9], [-2, 5]]
    ids = [*range(10, 17), None, 0, 0, 2, 2, 2, 1]
    df = with_conflicting_columns(
        make_embeddings(spark, edge_cases + valid_vectors, ids),
        "shard",
        "block",
        "score",
        "dimensions",
    )
    index = build_index(df)
    results_df = search(index, df.filter("vec_id NOT IN (1, 2) OR vec_id IS NULL"))
    assert sorted(map(tuple, results_df.collect())) == [(0, 1, 1, 5.0), (0, 2, 2, 5.0)]
    assert search(index, df.limit(0)).collect() == []
    assert search(build_index(df.limit(0)), df).collect() == []
