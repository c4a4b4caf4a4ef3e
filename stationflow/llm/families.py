"""Partitioning of large families of sets that almost match, such as instances of one template.

Shingles that occur in exactly the same sets form a *bundle*. This compresses a template instance to
one bundle per slot plus one for the boilerplate, and preserves all overlaps. With bundles ordered
rarest first, a pair is assigned to the *path* of its first few shared bundles. A set is replicated
to every path that skips no more of its shingles than the threshold allows. Large paths are extended
while that reduces replication in the tile join, so tiles of unrelated instances are never compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.arrays import chunks, sizes_to_offsets, indices_within_rows
from stationflow.llm.words import Hashes, shingle_sets
from stationflow.operators.lookup import BUSIEST_KEYS, Lookup
from stationflow.operators.reshape import union_all
from stationflow.sources.storage import materialize

# Extending a path must cut replication below this ratio, so the iteration count is logarithmic.
_MIN_GAIN_RATIO = 0.75

_MEMBER_COLUMNS = ("row_key", "set", "n_shingles", "root")


def bundle_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return a row per ``row_key`` and ``bundle``, with ``weight`` and shingle offset ``n_before``.

    All sets end in a zero-weight sentinel bundle, which ends a pair's path if they share no more.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                sets = shingle_sets(batch["text"][rows], width)
                row_keys = np.repeat(batch["row_key"][rows].to_numpy(), sets.sizes)
                yield pa.record_batch(
                    {"row_key": row_keys, "shingle": sets.values.view(np.int64)}
                )

    shingles = materialize(
        texts.mapInArrow(explode_shingles, "row_key long, shingle long"), "shingles"
    )
    bundle_lookup = _build_aggregate_lookup(
        shingles,
        "shingle",
        "count(*) AS n_holders",
        "shiftrightunsigned(bit_xor(xxhash64(row_key)), 1) AS bundle",
    )
    bundles = (
        bundle_lookup.attach(shingles).groupBy("row_key", "n_holders", "bundle").count()
    )
    sentinels = texts.selectExpr(
        "row_key", "NULL AS n_holders", "0L AS bundle", "0L AS count"
    )
    rarest_first = Window.partitionBy("row_key").orderBy(
        F.asc_nulls_last("n_holders"), "bundle"
    )
    n_before = (F.sum("count").over(rarest_first) - F.col("count")).alias("n_before")
    weight = F.col("count").alias("weight")
    return materialize(
        bundles.union(sentinels).select("row_key", "bundle", weight, n_before),
        "bundles",
    )


def collect_bundles(bundles: DataFrame) -> DataFrame:
    """Collect a ``bundles`` array per ``row_key``, to be shuffled in place of the text."""
    bundle_list = F.expr("sort_array(collect_list(struct(bundle, weight))) AS bundles")
    return bundles.groupBy("row_key").agg(bundle_list)


def sets_of(rows: pa.Table) -> Hashes:
    """Expand bundles into sets with the same sizes and overlaps as the original shingle sets."""
    bundles, weights = (
        field.to_numpy()
        for field in rows["bundles"].combine_chunks().flatten().flatten()
    )
    positions = indices_within_rows(sizes_to_offsets(weights)).astype(np.uint64)
    tokens = np.repeat(bundles.astype(np.uint64), weights) + positions
    return Hashes(tokens, sizes_to_offsets(rows["n_shingles"].to_numpy()))


def split_families(
    sets: DataFrame, bundles: DataFrame, percent: int, tile_fraction: Column
) -> DataFrame:
    """Assign new anchors so that any two matching sets share either an anchor or a ``root``.

    ``sets`` has ``row_key``, ``set``, ``n_shingles`` and each set's current component ``root``.
    ``tile_fraction`` is the fraction of a tile that a set occupies.
    """
    initial = sets.selectExpr(
        *_MEMBER_COLUMNS, "0L AS parent", "0L AS n_passed", "0L AS n_skipped"
    )
    members, final = _extend_paths(initial, bundles, percent, tile_fraction), []
    while not (candidates := members.filter("may_gain")).isEmpty():
        candidates = candidates.withColumn("parent", F.col("path"))
        extended = _extend_paths(candidates, bundles, percent, tile_fraction)
        copy_budget = candidates.select("parent", F.col("n_copies") * _MIN_GAIN_RATIO)
        savings = extended.selectExpr("parent", "-n_copies AS saved").union(copy_budget)
        gain_lookup = _build_aggregate_lookup(
            savings, "parent", "sum(saved) > 0 AS pays"
        )
        final += [
            members.filter("NOT may_gain"),
            gain_lookup.attach(candidates).filter("NOT pays"),
        ]
        members = materialize(
            gain_lookup.attach(extended).filter("pays").drop("pays"), "paths"
        )
    anchored = (
        part.select("anchor", "set", "n_shingles", "root") for part in [*final, members]
    )
    return materialize(union_all(anchored).distinct(), "neighbours")


def _extend_paths(
    members: DataFrame, bundles: DataFrame, percent: int, tile_fraction: Column
) -> DataFrame:
    """Extend each ``parent`` path by one bundle, keeping the paths that may contain a match.

    Uses the same positional filter as prefix tokens: the smaller set's ``reach`` must be at least
    its own size, and the other set's at least the size of the smallest such set.
    """
    reach = f"(n_shingles - n_skipped) * {100 + percent} div {percent} - n_shingles"
    extended = (
        members.join(bundles, "row_key")
        .filter("n_before >= n_passed")
        .selectExpr(
            *_MEMBER_COLUMNS,
            "parent",
            "xxhash64(parent, bundle) AS path",
            "n_skipped + n_before - n_passed AS n_skipped",
            "n_before + weight AS n_passed",
            "weight",
        )
        .filter(f"100 * (n_shingles - n_skipped) >= {percent} * n_shingles")
        .withColumn("reach", F.expr(reach))
    )
    min_size = "min(n_shingles) FILTER (WHERE reach >= n_shingles) AS smallest"
    filtered = (
        _build_aggregate_lookup(extended, "path", min_size)
        .attach(extended)
        .filter("reach >= smallest")
    )
    # Estimate a set's fan-out to longer paths, assuming its next bundles have this one's weight.
    fan_out = f"(reach - smallest) * {percent} div ({100 + percent} * greatest(weight, 1)) + 1"
    candidates = filtered.withColumn("n_onward", F.expr(fan_out)).drop(
        "weight", "reach", "smallest"
    )
    candidates = materialize(candidates, "paths")
    return _find_unresolved_paths(candidates, tile_fraction).attach(candidates)


def _find_unresolved_paths(members: DataFrame, tile_fraction: Column) -> Lookup:
    """Return a lookup of multi-root paths, with replication factor ``n_copies`` and ``may_gain``.

    The ``anchor`` is a hash of the min and max row keys, so nearly identical paths are merged.
    """
    by_root = members.groupBy("path", "root").agg(
        F.count("*").alias("n_rows"),
        F.sum(tile_fraction).alias("n_tiles"),
        F.sum("n_onward").alias("n_onward"),
        F.min("row_key").alias("first"),
        F.max("row_key").alias("last"),
    )
    n_copies = F.ceil(F.sum("n_tiles") - F.max("n_tiles"))
    paths = by_root.groupBy("path").agg(
        F.count("*").alias("n_roots"),
        F.sum("n_rows").alias("n_rows"),
        n_copies.alias("n_copies"),
        (F.sum("n_onward") < F.sum("n_rows") * n_copies * _MIN_GAIN_RATIO).alias(
            "may_gain"
        ),
        F.xxhash64(F.min("first"), F.max("last")).alias("anchor"),
    )
    return Lookup(
        paths.filter("n_roots > 1").drop("n_roots"), ["path"], BUSIEST_KEYS, "n_rows"
    )


def _build_aggregate_lookup(df: DataFrame, key: str, *aggregates: str) -> Lookup:
    aggregated = df.groupBy(key).agg(
        F.count("*").alias("n_rows"), *map(F.expr, aggregates)
    )
    return Lookup(aggregated, [key], BUSIEST_KEYS, counted_in="n_rows")
