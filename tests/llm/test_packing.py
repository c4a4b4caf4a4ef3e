"""Test that packing places every token exactly once, in few sequences, for any merge tree shape."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationflow.llm.encoding import ID_TYPE, resolve_tokenizer_path
from stationflow.llm.packing import (
    Packing,
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from stationflow.llm.queries import BYTE_BPE_FILE, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def validated_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, then return the token counts."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_chunks(spark, lengths: list):
    columns = {
        "doc_id": range(len(lengths)),
        "piece": [0] * len(lengths),
        "length": lengths,
    }
    return spark.createDataFrame(pa.table(columns))


def test_best_fit_prefers_tightest_bin_over_first_fit():
    bins, offsets = best_fit_decreasing(np.array([1, 6, 8, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 0, 0, 6])


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    sizes = random.Random(seed).choices(range(1, 51), k=300)
    bin_loads = []
    bins, offsets = best_fit_decreasing(np.array(sizes), 50)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        if not any(load + sizes[item] <= 50 for load in bin_loads):
            bin_loads.append(0)
        best_load = max(load for load in bin_loads if load + sizes[item] <= 50)
        assert (bins[item], offsets[item]) == (bin_loads.index(best_load), best_load)
        bin_loads[bins[item]] += sizes[item]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(random.Random(1), 5000),
    ]
    pieces = split_into_pieces(
        with_conflicting_columns(make_documents(spark, texts), "piece", "ids"),
        load_vocabulary(),
        2,
        16,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "group", "row", "piece_key"),
        Packing(16),
    )
    rows = sorted(packed.collect(), key=lambda row: (row.doc_id, row.piece))
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    validated_sequence_lengths(rows, 16)

    ids_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        assert row.length > 0 and row.group == row.row == "mine"
        ids = np.frombuffer(ids_by_sequence[row.sequence_id], ID_TYPE)[row.offset :][
            : row.length
        ]
        ids_by_doc[row.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    assert list(ids_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]


def test_merging_residuals_reduces_sequence_count_for_small_groups(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 12) for _ in range(2000)]
    pieces = make_chunks(spark, lengths)
    config = Packing(100, pieces_per_group=50, fan_in=4)
    packed_rows = pack_pieces(pieces, config).collect()
    unmerged = pack_pieces(
        pieces, Packing(100, nearly_full=0, pieces_per_group=50, fan_in=50)
    )
    assert sorted(row.doc_id for row in packed_rows) == list(range(2000))
    n_merged = len(validated_sequence_lengths(packed_rows, 100))
    n_unmerged = len(validated_sequence_lengths(unmerged.collect(), 100))
    assert n_merged < 1.06 * sum(lengths) / 100 < 1.1 * sum(lengths) / 100 < n_unmerged
    assert set(pack_pieces(pieces.repartition(5), config).collect()) == set(packed_rows)


def test_all_underfull_sequences_in_group_are_merge_candidates(spark):
    lengths = [60, 99, 46, 77, 90, 38, 31, 90, 63, 100, 59, 54, 90, 99, 100, 90]
    packed = pack_pieces(
        make_chunks(spark, lengths), Packing(100, pieces_per_group=4, fan_in=4)
    )
    sequence_lengths = sorted(validated_sequence_lengths(packed.collect(), 100))
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) == 13
        and sequence_lengths[0] + sequence_lengths[1] > 100
    )


def test_pieces_too_large_to_combine_get_separate_sequences(spark):
    packed = pack_pieces(
        make_chunks(spark, [6] * 200), Packing(10, pieces_per_group=40, fan_in=5)
    )
    assert validated_sequence_lengths(packed.collect(), 10) == [6] * 200


def test_packs_documents_with_duplicate_and_null_ids(spark):
    docs = make_documents(spark, ["same"] * 4, ids=[1, 1, None, None])
    packed = pack_pieces(split_into_pieces(docs, load_vocabulary(), 2, 4), Packing(4))
    assert validated_sequence_lengths(packed.collect(), 4) == [4, 4]
    assert (
        pack_pieces(split_into_pieces(docs.limit(0), load_vocabulary(), 2, 4)).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 11])
def test_null_or_oversized_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 0 to 10"):
        pack_pieces(make_chunks(spark, [1, length]), Packing(10))
