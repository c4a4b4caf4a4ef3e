"""Approximate nearest neighbours by Euclidean distance, for tables of ``vec_id`` and ``embedding``.

The trees' shared top levels (:mod:`routing`) partition the space into cells. Each cell is one shard,
or several if oversized, and each shard has its own :mod:`projection_forest`. A query first estimates
a search radius from its own cell, then probes only the cells within that radius. In both passes,
each forest is sent to a single task, which streams that shard's queries in batches.

Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite value,
are excluded from both index and queries. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.arrays import list_column, run_offsets
from stationflow.llm.projection_forest import Forest, split_at_medians
from stationflow.llm.routing import Router, project
from stationflow.operators.lookup import Lookup
from stationflow.operators.reshape import union_all
from stationflow.sources.storage import materialize

# Rows sampled per cell to fit the shared top levels. There are at most 16,384 cells.
SAMPLED_ROWS_PER_CELL = 32
_MAX_SHARED_LEVELS = 14

_MAX_COMPONENTS_PER_SHARD = 8 << 20
_SCOUTING_SLACK = 0.1
_QUERIES_PER_BLOCK = 128

_SHARD = ["dimensions", "cell", "part"]
_INDEX = "dimensions int, cell long, part long, splits array<double>, forest binary"
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Shard size and tree parameters. Very high-dimensional vectors result in smaller shards."""

    rows_per_shard: int = 16_384
    trees: int = 32
    leaf_size: int = 16
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rows_per_shard, self.trees, self.leaf_size - 1) < 1:
            raise ValueError(
                "A forest needs rows, a tree, and leaves of two vectors at least"
            )


def build_index(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Build the vector index. The result has one row per shard and can be stored like any table."""
    valid_df = _filter_valid_vectors(df)
    shards_needed = F.greatest(
        F.count("*") / settings.rows_per_shard,
        F.sum("dimensions") / _MAX_COMPONENTS_PER_SHARD,
    )
    router = _fit_router(valid_df, *valid_df.agg(F.count("*"), shards_needed).first())

    def build_forest(key: tuple, shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        vectors = _embedding_matrix(shard)
        forest = Forest.grow(
            ids, vectors, settings.trees, settings.leaf_size, settings.seed
        )
        values = (
            *key,
            router.thresholds[router.above(key[1].as_py())],
            forest.to_bytes(),
        )
        return pa.table(
            [[value] for value in values], names=[*_SHARD, "splits", "forest"]
        )

    routed = valid_df.withColumn("cell", _route_to_cell(router))
    shard_counts = Lookup(
        routed.groupBy("cell").agg(F.ceil(shards_needed).alias("n_parts")), ["cell"]
    )
    shards = (
        shard_counts.attach(routed)
        .withColumn("part", _hash_partition())
        .groupBy(_SHARD)
    )
    return materialize(shards.applyInArrow(build_forest, _INDEX), "forests")


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, slack: float = 0.6
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    The score is the exact distance in double precision, with ties broken by the smaller id. A query
    never matches its own id. ``slack`` controls the widest split margin the search will cross
    (:meth:`Forest.candidates`), and infinity makes the search exact. The default gives recall above
    0.9 even on unstructured vectors, though these require probing every shard. Duplicate ids in the
    index or queries are deduplicated, keeping the minimum distance.
    """
    if k < 1 or not slack > 0:
        raise ValueError("The number of neighbours and the slack must be positive")
    router = _load_router(index)

    def plan_probes(forest: Forest | None, batch: pa.RecordBatch) -> pa.RecordBatch:
        radii = np.full(len(batch), math.inf)
        if forest is not None and slack < math.inf:
            radii[:] = [
                forest.candidates(q, k + 1, _SCOUTING_SLACK)[1]
                for q in _embedding_matrix(batch)
            ]
        rows, cells = router.cells_near(batch["embedding"], radii)
        probe_columns = {
            "radius": radii,
            "cells": list_column(cells, run_offsets(rows)),
        }
        return pa.record_batch(
            {name: batch[name] for name in query_columns} | probe_columns
        )

    def search_shard(forest: Forest | None, batch: pa.RecordBatch) -> pa.RecordBatch:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        query_data = (
            batch["vec_id"].to_numpy(),
            _embedding_matrix(batch),
            batch["radius"].to_numpy(),
        )
        for query_id, query, radius in (
            zip(*query_data, strict=True) if forest is not None else ()
        ):
            candidates, _ = forest.candidates(query, k + 1, slack, radius)
            ids, distances = forest.rerank(query, candidates, k + 1)
            results.append((np.full(len(ids), query_id), ids, distances))
        columns = map(np.concatenate, zip(*results, strict=True))
        return pa.record_batch(list(columns), names=["query_id", "vec_id", "score"])

    valid_df = _filter_valid_vectors(queries)
    query_columns = valid_df.columns
    shard_counts = Lookup(
        index.groupBy("cell").agg((F.max("part") + 1).alias("n_parts")), ["cell"]
    )
    routed = shard_counts.attach(
        valid_df.withColumn("cell", _route_to_cell(router)), "left"
    )
    schema = f"{valid_df.schema.toNullable().toDDL()}, radius double, cells array<long>"
    probe_plan = _visit(
        index,
        routed.withColumn("part", F.zeroifnull(_hash_partition())),
        plan_probes,
        schema,
    )
    cell_probes = shard_counts.attach(
        probe_plan.select(*query_columns, "radius", F.explode("cells").alias("cell"))
    )
    shard_probes = cell_probes.withColumn(
        "part", F.expr("explode(sequence(0L, n_parts - 1))")
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        _visit(index, shard_probes, search_shard, _FOUND)
        .filter("query_id != vec_id")
        # Spark also applies this limit before the shuffle, so each task shuffles only its top k.
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= k)
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of exact nearest neighbours found in ``results``, or 1 if none exist."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _fit_router(valid_df: DataFrame, n_rows: int, shards_needed: float) -> Router:
    """Fit a router deep enough that each cell holds about one shard."""
    depth = min(
        math.ceil(math.log2(max(shards_needed, 1))),
        (n_rows // 2).bit_length(),
        _MAX_SHARED_LEVELS,
    )
    if not depth:
        return Router(np.zeros(1))

    @F.arrow_udf("array<double>")
    def project_batch(embeddings: pa.Array) -> pa.Array:
        offsets = depth * np.arange(len(embeddings) + 1)
        return list_column(project(embeddings, depth).ravel(), offsets)

    hash_bucket = F.pmod(F.xxhash64("vec_id", "embedding"), n_rows)
    sample = valid_df.filter(hash_bucket < SAMPLED_ROWS_PER_CELL << depth).distinct()
    projections = pc.list_flatten(
        sample.select(project_batch("embedding")).toArrow()[0]
    ).to_numpy()
    padded = np.resize(projections, (max(len(projections) // depth, 1 << depth), depth))
    return Router(split_at_medians(padded.T)[0])


def _load_router(index: DataFrame) -> Router:
    splits_by_cell = dict(index.select("cell", "splits").distinct().collect())
    router = Router(np.zeros(1 << max(map(len, splits_by_cell.values()), default=0)))
    for cell, splits in splits_by_cell.items():
        router.thresholds[router.above(cell)] = splits
    return router


def _route_to_cell(router: Router) -> Column:
    @F.arrow_udf("long")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.cells_of(embeddings))

    return assign_cells("embedding")


def _hash_partition() -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col("n_parts"))


def _visit(
    index: DataFrame,
    visits: DataFrame,
    work: Callable[[Forest | None, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``work`` with each shard's forest (None if missing) and each batch of its queries."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forests = {}
        for batch in batches:
            shard_keys = np.rec.fromarrays([batch[name].to_numpy() for name in _SHARD])
            for start, stop in pairwise(run_offsets(shard_keys)):
                shard_key = shard_keys[start].item()
                if serialized := batch["forest"][start].as_py():
                    forests = {shard_key: Forest.from_bytes(serialized)}
                    start = start + 1
                for i in range(start, stop, _QUERIES_PER_BLOCK):
                    yield work(
                        forests.get(shard_key),
                        batch[i : min(i + _QUERIES_PER_BLOCK, stop)],
                    )

    combined = union_all([visits, index.drop("splits")]).repartition(*_SHARD)
    return combined.sortWithinPartitions(*_SHARD, F.isnull("forest")).mapInArrow(
        process_partition, schema
    )


def _embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
