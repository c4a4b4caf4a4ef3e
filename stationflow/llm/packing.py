"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into groups of bounded size, and each group is bin-packed with best-fit
decreasing (Ding et al. 2024). Nearly full sequences are final. Underfull sequences are promoted up
a merge tree and repacked as single items with those from other groups, until one group remains.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    indices_within_rows,
    row_indices,
)
from stationflow.llm.encoding import TokenIds, Vocabulary
from stationflow.sources.storage import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long, group long, fill long"


@dataclass(frozen=True)
class Packing:
    """Packing settings: the sequence length and the shape of the merge tree.

    A sequence is final once its fill ratio reaches ``nearly_full``. At each level, ``fan_in``
    groups merge into one, and their underfull sequences are promoted as one row each. A sequence
    with no room for even the shortest sequence of any group can never merge and is not promoted.
    """

    capacity: int = 1024
    nearly_full: float = 0.99
    pieces_per_group: int = 65_536
    fan_in: int = 8

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.pieces_per_group:
            raise ValueError(
                "Packing needs capacity >= 1 and 2 <= fan_in <= pieces_per_group"
            )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` and ``length`` in the document's
    tokens, and its token ``ids`` as little-endian unsigned 32-bit integers. Only a document's first
    piece can be shorter than ``capacity``. A null or empty text yields just the EOS token. Each row
    is treated as a separate document, even if its id is null or duplicated.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in batches:
            for rows, ids in encode(batch["text"]):
                yield _split_batch(batch["doc_id"][rows], ids, eos_id, capacity)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, packing: Packing = Packing()) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from offset 0.

    Planning uses only ``doc_id``, ``piece`` and ``length``; other columns are joined back at the
    end. Ties in length are broken deterministically by id, so the plan does not depend on the
    partitioning. Raises ``ValueError`` if a length is null, negative or above the capacity.
    """
    keyed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("piece_key"), F.struct("*").alias("row")
    )
    materialized = materialize(keyed, "pieces")
    has_valid_length = F.col("row.length").between(0, packing.capacity)
    n_pieces, n_valid = materialized.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if n_valid < n_pieces:
        raise ValueError(f"Every piece needs a length from 0 to {packing.capacity}")

    n_groups = max(math.ceil(n_pieces / packing.pieces_per_group), 1)
    piece_hash = F.xxhash64("row.doc_id", "row.piece", "row.length")
    pending = materialized.select(
        F.col("piece_key").alias("item"),
        F.col("row.length").cast("long").alias("length"),
        piece_hash.alias("draw"),
        F.pmod(piece_hash, n_groups).alias("group"),
    )
    levels, node_offset = [], 0
    while n_groups > 1:
        placements = materialize(_pack_level(pending, packing, node_offset), "places")
        levels.append(placements)
        pending = _promote_underfull_sequences(placements, packing)
        node_offset = node_offset + n_groups
        n_groups = math.ceil(n_groups / packing.fan_in)
    plan = _pack_level(pending, packing, node_offset)
    for placements in reversed(levels):
        plan = _resolve_placements(placements, plan)
    plan = plan.withColumnRenamed("item", "piece_key")
    return materialized.join(plan, "piece_key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``lengths``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first in the tightest-fitting bin."""
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    largest_first = np.argsort(-sizes, kind="stable")
    for item, size in zip(
        largest_first.tolist(), sizes[largest_first].tolist(), strict=True
    ):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _split_batch(
    doc_ids: pa.Array, encoded: TokenIds, eos_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
    n_full, remainder = np.divmod(np.diff(encoded.offsets), capacity)
    piece_offsets = sizes_to_offsets(n_full + 1)
    doc_idx = row_indices(piece_offsets)
    piece_idx = indices_within_rows(piece_offsets)
    first_length = remainder[doc_idx] + 1
    lengths = np.where(piece_idx == 0, first_length, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": first_length + piece_idx * capacity - lengths,
        "length": lengths,
        "ids": binary_column(ids, sizes_to_offsets(lengths)),
    }
    return pa.record_batch(columns)


def _pack_level(items: DataFrame, packing: Packing, node_offset: int) -> DataFrame:
    """Bin-pack each group's items: pieces at the leaf level, whole sequences at higher levels.

    ``fill`` holds the sequence's total length on one item per sequence and is null on the rest.
    """

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("item", "ascending")])
        lengths = rows["length"].to_numpy()
        node_id = node_offset + rows["group"][0].as_py()
        bins, offsets = best_fit_decreasing(lengths, packing.capacity)
        _, first_items = np.unique(bins, return_index=True)
        bin_lengths = np.bincount(bins, lengths).astype(np.int64)
        columns = {
            "item": rows["item"],
            "sequence_id": (node_id << 32) + bins,
            "offset": offsets,
            "group": rows["group"],
            "fill": pa.array(
                bin_lengths[bins], mask=first_items[bins] != np.arange(len(rows))
            ),
        }
        return pa.table(columns)

    return items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def _promote_underfull_sequences(placements: DataFrame, packing: Packing) -> DataFrame:
    """Return each underfull sequence that can still be merged as one item in its parent group."""
    underfull = placements.filter(
        F.col("fill") < packing.nearly_full * packing.capacity
    )
    (min_fill,) = underfull.agg(F.zeroifnull(F.min("fill"))).first()
    return underfull.filter(F.col("fill") + min_fill <= packing.capacity).selectExpr(
        "sequence_id AS item",
        "fill AS length",
        "sequence_id AS draw",
        f"group div {packing.fan_in} AS group",
    )


def _resolve_placements(placements: DataFrame, parent_plan: DataFrame) -> DataFrame:
    """Resolve each item's final sequence and offset from where promoted sequences were placed."""
    remapping = parent_plan.selectExpr(
        "item AS sequence_id", "sequence_id AS target", "offset AS shift"
    )
    return placements.join(remapping, "sequence_id", "left").select(
        "item",
        F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )
