"""Build per-document shingle profiles for prefix filtering from corpus-wide shingle counts.

Similar documents share most of their shingles, so a document with too many unique shingles cannot
have a match. This prunes most of a corpus. For the rest, with shingles ordered from rare to common,
any match must share one of the first few: the *prefix* (Chaudhuri et al. 2006).

Documents are hash-partitioned into shards. Each shard pre-aggregates its shingle counts and
shuffles them to buckets, which sum them and return the totals for repeated shingles. This avoids
task skew, even if a passage appears in a third of all documents. For counting, each hash is reduced
to a *token*: its bucket plus 32 bits. Token collisions only inflate counts, so no match is missed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import (
    list_column,
    sizes_to_offsets,
    row_indices,
    row_sums,
    run_offsets,
)
from stationflow.llm.words import Hashes, shingle_sets

_BYTES_PER_SHARD = 6 << 20
_MIN_BYTES_PER_SHARD = 1 << 20

_TOKEN_COUNTS_SCHEMA = "shard long, bucket long, tokens array<int>, counts array<int>"
_PROFILE_SCHEMA = """
    doc_id long, n_shingles long, n_own long, digest binary, prefix array<long>, text string
"""


@dataclass(frozen=True)
class Similarity:
    """The minimum Jaccard similarity, in ``percent``, over ``width``-word shingles for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and percent must be from 1 to 100"
            )

    def sets_of(self, rows: pa.Table) -> Hashes:
        """Return the shingle set of each row's ``text``."""
        return shingle_sets(rows["text"].combine_chunks(), self.width)


def profile_shingles(
    docs: DataFrame, similarity: Similarity, n_shards: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``n_own`` (shingles known to be unique).

    Match candidates also get a ``digest`` of their shingle set, their ``prefix`` tokens excluding
    the unique ones, and their ``text``. By default, the number of shards is derived from the total
    text size.
    """
    n_shards = n_shards or _choose_shard_count(docs)

    def assign_shards() -> DataFrame:
        shard = F.pmod(F.xxhash64("doc_id", "text"), n_shards).alias("shard")
        return docs.select(
            shard, F.col("doc_id").cast("long"), F.col("text").alias("text")
        )

    def count_tokens(rows: pa.Table) -> pa.Table:
        return _count_shard_tokens(
            _hashes_to_tokens(similarity.sets_of(rows), n_shards), rows["shard"][0]
        )

    def profile_shard(rows: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        sets = similarity.sets_of(rows)
        tokens = _hashes_to_tokens(sets, n_shards)
        return _build_profiles(
            rows,
            sets,
            tokens,
            _lookup_corpus_counts(tokens, corpus_counts),
            similarity.percent,
        )

    shard_counts = (
        assign_shards()
        .groupBy("shard")
        .applyInArrow(count_tokens, _TOKEN_COUNTS_SCHEMA)
    )
    corpus_counts = shard_counts.groupBy("bucket").applyInArrow(
        _merge_token_counts, _TOKEN_COUNTS_SCHEMA
    )
    cogrouped = assign_shards().groupBy("shard").cogroup(corpus_counts.groupBy("shard"))
    return cogrouped.applyInArrow(profile_shard, _PROFILE_SCHEMA)


def _choose_shard_count(docs: DataFrame) -> int:
    (n_bytes,) = docs.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + 16))
    ).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    min_shards = min(2 * cores, n_bytes // _MIN_BYTES_PER_SHARD + 1)
    return max(math.ceil(n_bytes / _BYTES_PER_SHARD), min_shards)


def _hashes_to_tokens(sets: Hashes, n_buckets: int) -> np.ndarray:
    return (sets.values % np.uint64(n_buckets << 32)).view(np.int64)


def _count_shard_tokens(tokens: np.ndarray, shard: pa.Scalar) -> pa.Table:
    """Count occurrences of each distinct token in a shard, returning one row per bucket."""
    sorted_tokens = np.sort(tokens)
    token_offsets = run_offsets(sorted_tokens)
    distinct_tokens = sorted_tokens[token_offsets[:-1]]
    bucket_offsets = run_offsets(distinct_tokens >> 32)
    columns = {
        "shard": pa.repeat(shard, len(bucket_offsets) - 1),
        "bucket": distinct_tokens[bucket_offsets[:-1]] >> 32,
        "tokens": list_column(distinct_tokens.astype(np.int32), bucket_offsets),
        "counts": list_column(np.diff(token_offsets).astype(np.int32), bucket_offsets),
    }
    return pa.table(columns)


def _merge_token_counts(tallies: pa.Table) -> pa.Table:
    """Replace a bucket's per-shard counts with corpus totals, dropping tokens that occur once."""
    tokens, counts, offsets = _flatten_token_counts(tallies)
    codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(codes, counts), np.iinfo(np.int32).max).astype(
        np.int32
    )[codes]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "shard": tallies["shard"],
        "bucket": tallies["bucket"],
        "tokens": list_column(tokens[shared_indices], offsets),
        "counts": list_column(totals[shared_indices], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _lookup_corpus_counts(tokens: np.ndarray, corpus_counts: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each of a shard's tokens."""
    if not len(corpus_counts):
        return np.ones(len(tokens), np.int32)
    low_bits, totals, offsets = _flatten_token_counts(corpus_counts)
    shared = corpus_counts["bucket"].to_numpy()[
        row_indices(offsets)
    ] << 32 | low_bits.view(np.uint32)
    indices = pc.index_in(pa.array(tokens), pa.array(shared)).fill_null(len(shared))
    return np.append(totals, 1)[indices.to_numpy()]


def _build_profiles(
    rows: pa.Table, sets: Hashes, tokens: np.ndarray, totals: np.ndarray, percent: int
) -> pa.Table:
    n_unique = row_sums(totals == 1, sets.offsets).astype(np.int64)
    prefix_lengths = sets.sizes * (100 - percent) // 100 + 1 - n_unique
    is_candidate = (
        (prefix_lengths > 0) & (sets.sizes > 0) & rows["doc_id"].is_valid().to_numpy()
    )
    digests = [None] * len(rows)
    prefixes = [None] * len(rows)
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(sets.offsets[row], sets.offsets[row + 1])
        tokens_by_frequency = tokens[doc_slice][
            np.lexsort((tokens[doc_slice], totals[doc_slice]))
        ]
        prefixes[row] = tokens_by_frequency[n_unique[row] :][: prefix_lengths[row]]
        digests[row] = xxhash.xxh3_128_digest(sets.values[doc_slice])
    columns = {
        "doc_id": rows["doc_id"],
        "n_shingles": sets.sizes,
        "n_own": n_unique,
        "digest": pa.array(digests, pa.binary()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "text": pc.if_else(is_candidate, rows["text"], None),
    }
    return pa.table(columns)


def _flatten_token_counts(
    tallies: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens, counts = (
        pc.list_flatten(tallies[name]).to_numpy() for name in ("tokens", "counts")
    )
    return (
        tokens,
        counts,
        sizes_to_offsets(pc.list_value_length(tallies["tokens"]).to_numpy()),
    )
