"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
width is a single shingle. Blank texts, null texts and rows with a null id have no shingles and
match nothing. Every row is a separate document, even if its id is duplicated. Shingles are compared
by their 64-bit hashes.

1. Identical sets are deduplicated to one representative, so exact duplicates add no further cost.
2. Sets that share a prefix token (:mod:`shingle_profiles`) form a candidate *neighbourhood*. It is
   keyed by its first set, the *anchor*, so a group's many tokens map to only a few neighbourhoods.
3. Signature trees (:mod:`signature_tree`) join the sets in each neighbourhood. Large neighbourhoods
   are partitioned into *tiles* of bounded size, and each task joins the trees of one or two tiles.
4. If that needs many tile pairs, the sets are compressed and partitioned further by their shared
   shingles (:mod:`families`), so a text's replication does not grow with its neighbourhood.

Digests, tokens and anchors can be arbitrarily skewed. Per-key values are aggregated first and then
attached with a lookup, so rows with a hot key are never shuffled by that key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stationflow.llm import families
from stationflow.llm.shingle_profiles import Similarity, profile_shingles
from stationflow.llm.signature_tree import find_component_roots, find_similar_sets
from stationflow.llm.words import Hashes
from stationflow.operators.components import connected_components
from stationflow.operators.lookup import BUSIEST_KEYS, Lookup
from stationflow.sources.storage import materialize

# About 1/N of one tile's sets are pivots, replicated to all of a neighbourhood's tiles to link them.
_PIVOTS_IN = 8

_SET = "struct<doc_id: long, row_key: long>"
_ROOTS = f"anchor long, set {_SET}, n_shingles long, root {_SET}"
_PAIRS = f"left {_SET}, right {_SET}, n_common long, jaccard double"


@dataclass(frozen=True)
class TileSize:
    """Approximate limits on the sets and shingles per signature tree. Does not affect results."""

    sets: int = 1024
    shingles: int = 400_000

    def tiles_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of tiles needed by the sets matching ``condition``."""
        n_sets = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.least(
            F.ceil(F.greatest(n_sets / self.sets, n_shingles / self.shingles)), n_sets
        )

    def share(self) -> Column:
        """Return the fraction of a tile that a set occupies."""
        shingle_fraction = F.least(F.col("n_shingles") / self.shingles, F.lit(1))
        return F.greatest(shingle_fraction, F.lit(1 / self.sets))


class SimilarPairs(NamedTuple):
    """All matches of a similarity join, without enumerating pairs of exact duplicates.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the
    same set. ``pairs`` has the ``left_id`` and ``right_id`` of each matching pair of distinct sets,
    smaller id first, with their ``n_common`` shingles and ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_size: TileSize = TileSize(),
) -> SimilarPairs:
    """Find all matching pairs of distinct sets. Output is quadratic in mutual near-duplicates."""

    def find_pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by("set")
        sets = similarity.sets_of(table)
        batches = find_similar_sets(
            sets, table["is_left"].to_numpy(), similarity.percent
        )
        left, right, overlap = np.concatenate([np.zeros((3, 0), int), *batches], axis=1)
        columns = {
            "left": table["set"].take(np.minimum(left, right)),
            "right": table["set"].take(np.maximum(left, right)),
            "n_common": overlap,
            "jaccard": overlap / (sets.sizes[left] + sets.sizes[right] - overlap),
        }
        return pa.table(columns)

    profiles, sets, neighbours, texts = _prepare_join_inputs(docs, similarity)
    unsettled = neighbours.withColumn("is_settled", F.lit(False))
    pairs = (
        _tile_pairs(unsettled, texts, tile_size)
        .applyInArrow(find_pairs, _PAIRS)
        .distinct()
    )
    return SimilarPairs(
        _assign_set_ids(profiles, sets),
        pairs.selectExpr(
            "left.doc_id left_id", "right.doc_id right_id", "n_common", "jaccard"
        ),
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Tasks emit only a component root per set, never pairs. Each tile of a neighbourhood is first
    self-joined along with a few shared pivots. Sets connected to the most common root are *settled*
    and need no comparison with each other, so large near-duplicate groups take linear time.
    Every remaining set is then compared with its whole neighbourhood, so no match is missed.
    """
    profiles, sets, neighbours, texts = _prepare_join_inputs(docs, similarity)
    n_tiles = tile_size.tiles_for(F.lit(True)).alias("n_tiles")
    tile_counts = _build_lookup(
        _aggregate_by_key(neighbours, "anchor", n_tiles), "anchor"
    )
    tiles = _tiles_with_pivots(tile_counts.attach(neighbours), texts)
    roots = materialize(
        _find_tile_roots(tiles, similarity.sets_of, similarity.percent), "roots"
    )

    if not (
        multi_tile := tile_counts.table.filter("n_tiles > 1").select("anchor")
    ).isEmpty():
        flagged = _mark_settled(
            Lookup(multi_tile, ["anchor"], BUSIEST_KEYS).attach(roots)
        )
        roots = _link_across_tiles(roots, flagged, texts, similarity, tile_size)

    members = _assign_set_ids(
        profiles, _resolve_roots(sets, roots).withColumn("set", F.col("root"))
    )
    return members.withColumnRenamed("set_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Rows with the same id and text are deduplicated. Rows with no match are all kept.
    """
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    root_counts = groups.groupBy("doc_id").agg(
        F.expr("count_if(doc_id = component_id) AS n_first")
    )
    duplicate_lookup = Lookup(root_counts.filter("n_first != 1"), ["doc_id"])
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = (
        duplicate_lookup.attach(rows, "left").filter("n_first IS NULL").select("row.*")
    )
    if (repeated_ids := duplicate_lookup.table.filter("n_first > 1")).isEmpty():
        return unique_rows
    repeated_rows = Lookup(repeated_ids, ["doc_id"]).attach(rows).select("row.*")
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))


def _prepare_join_inputs(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, ...]:
    """Return the row profiles, one ``set`` per digest, the sets per anchor and the text per row."""
    row_key = F.monotonically_increasing_id().alias("row_key")
    profiles = materialize(
        profile_shingles(docs, similarity).select("*", row_key), "profiles"
    )
    candidates = profiles.filter("digest IS NOT NULL")
    set_key = F.expr("struct(min(doc_id) AS doc_id, min(row_key) AS row_key) AS set")
    sets = materialize(_aggregate_by_key(candidates, "digest", set_key), "sets")

    representatives = candidates.join(sets.select("set", "set.row_key"), "row_key")
    neighbours = materialize(
        _build_neighbourhoods(representatives, similarity.percent), "neighbours"
    )
    return profiles, sets, neighbours, candidates.select("row_key", "text")


def _find_tile_roots(
    tiles: GroupedData, get_sets: Callable[[pa.Table], Hashes], percent: int
) -> DataFrame:
    """Join the sets within each group and assign each its component ``root``, preferring pivots."""

    def assign_roots(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_pivot", "descending"), ("set", "ascending")])
        edges = find_similar_sets(get_sets(table), table["is_left"].to_numpy(), percent)
        roots = table["set"].take(find_component_roots(len(table), edges))
        return table.select(["anchor", "set", "n_shingles"]).append_column(
            "root", roots
        )

    return tiles.applyInArrow(assign_roots, _ROOTS)


def _link_across_tiles(
    roots: DataFrame,
    flagged: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    tile_size: TileSize,
) -> DataFrame:
    """Add the roots found by comparing unsettled sets across tiles.

    If they fit in one tile, it is replicated to the rest. Otherwise the neighbourhood is a family.
    """
    percent = similarity.percent
    is_family = tile_size.tiles_for(~F.col("is_settled")) > 1
    family_flags = _build_lookup(
        _aggregate_by_key(flagged, "anchor", is_family.alias("is_family")), "anchor"
    )
    direct_pairs = _tile_pairs(
        family_flags.attach(flagged).filter("NOT is_family"), texts, tile_size
    )
    roots = roots.union(_find_tile_roots(direct_pairs, similarity.sets_of, percent))
    if family_flags.table.filter("is_family").isEmpty():
        return roots

    roots = materialize(roots.filter("set != root"), "roots")
    members = (
        family_flags.attach(flagged)
        .filter("is_family")
        .select("set", "n_shingles", "set.row_key")
    )
    members = materialize(_resolve_roots(members.distinct(), roots), "related")
    bundles = families.bundle_shingles(
        texts.join(members, "row_key", "semi"), similarity.width
    )
    neighbours = _mark_settled(
        families.split_families(members, bundles, percent, tile_size.share())
    )
    family_pairs = _tile_pairs(neighbours, families.collect_bundles(bundles), tile_size)
    return roots.union(_find_tile_roots(family_pairs, families.sets_of, percent))


def _resolve_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in each ``set``'s connected component of known roots."""
    components = connected_components(roots.selectExpr("set AS a", "root AS b"))
    joined = sets.join(components.withColumnRenamed("node", "set"), "set", "left")
    return joined.withColumn("root", F.coalesce("root", "set"))


def _assign_set_ids(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``set_id``. Rows without a digest use their own id."""
    set_ids = _build_lookup(
        sets.selectExpr("digest", "n_rows", "set.doc_id AS set_id"), "digest"
    )
    candidates = set_ids.attach(profiles.filter("digest IS NOT NULL"))
    singletons = profiles.filter("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS set_id"
    )
    return candidates.select(singletons.columns).union(singletons)


def _aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("n_rows"), *aggregates)


def _build_lookup(aggregated: DataFrame, key: str) -> Lookup:
    return Lookup(aggregated, [key], BUSIEST_KEYS, counted_in="n_rows")


def _build_neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``anchor``, ``set`` and ``n_shingles`` rows such that matching sets share an anchor.

    Uses positional filtering (Xiao et al. 2008): two sets can overlap only from their first shared
    token onwards, which caps the other set's size at the token's ``reach``. The smaller set's reach
    must be at least its own size, and the other set's at least the size of the smallest such set.
    """
    reach = f"(n_shingles - n_own - place) * {100 + percent} div {percent} - n_shingles AS reach"
    exploded = sets.selectExpr(
        "set", "n_shingles", "n_own", "posexplode(prefix) AS (place, token)"
    )
    postings = exploded.selectExpr("token", "set", "n_shingles", reach)
    tokens = _aggregate_by_key(
        postings,
        "token",
        F.expr("min(set.row_key) FILTER (WHERE reach >= n_shingles) AS anchor"),
        F.expr("min(n_shingles) FILTER (WHERE reach >= n_shingles) AS smallest"),
    )
    shared_tokens = _build_lookup(
        tokens.filter("n_rows > 1 AND anchor IS NOT NULL"), "token"
    )
    candidates = shared_tokens.attach(postings).filter("reach >= smallest")
    return candidates.select("anchor", "set", "n_shingles").distinct()


def _tiles_with_pivots(neighbours: DataFrame, texts: DataFrame) -> GroupedData:
    is_pivot = (
        f"set.row_key = anchor OR pmod(xxhash64(set), n_tiles * {_PIVOTS_IN}) = 0"
    )
    tiles = (
        "if(is_pivot, sequence(0, n_tiles - 1), array(pmod(xxhash64(set), n_tiles)))"
    )
    return (
        _join_texts(neighbours, texts)
        .withColumns({"is_pivot": F.expr(is_pivot), "is_left": F.lit(True)})
        .withColumn("tile", F.explode(F.expr(tiles)))
        .groupBy("anchor", "tile")
    )


def _mark_settled(roots: DataFrame) -> DataFrame:
    """Flag the sets connected to their neighbourhood's most common root as ``is_settled``."""
    root_counts = roots.groupBy("anchor", "root").count()
    most_common = F.max(F.struct("count", "root"))["root"].alias("core")
    top_roots = root_counts.groupBy("anchor").agg(
        most_common, F.sum("count").alias("n_rows")
    )
    by_set = (
        _build_lookup(top_roots, "anchor")
        .attach(roots)
        .groupBy("anchor", "set", "n_shingles")
    )
    return materialize(
        by_set.agg(F.expr("bool_or(root = core) AS is_settled")), "settled"
    )


def _tile_pairs(
    neighbours: DataFrame, texts: DataFrame, tile_size: TileSize
) -> GroupedData:
    """Pair each tile of unsettled sets with itself and every other tile in its neighbourhood."""
    is_settled = F.col("is_settled")
    tile_counts = _aggregate_by_key(
        neighbours,
        "anchor",
        tile_size.tiles_for(~is_settled).alias("n_open"),
        tile_size.tiles_for(is_settled).alias("n_settled"),
    )
    tile = "if(is_settled, n_open + pmod(xxhash64(set), n_settled), pmod(xxhash64(set), n_open))"
    partners = "sequence(0, n_open - 1 + if(is_settled, 0, n_settled))"
    with_counts = _build_lookup(tile_counts.filter("n_open > 0"), "anchor").attach(
        neighbours
    )
    return (
        _join_texts(with_counts, texts)
        .withColumn("is_pivot", is_settled)
        .selectExpr("*", f"{tile} AS tile", f"explode({partners}) AS partner")
        .selectExpr(
            "*",
            "tile <= partner AS is_left",
            "sort_array(array(tile, partner)) AS pair",
        )
        .groupBy("anchor", "pair")
    )


def _join_texts(neighbours: DataFrame, texts: DataFrame) -> DataFrame:
    return neighbours.withColumn("row_key", F.col("set.row_key")).join(texts, "row_key")
