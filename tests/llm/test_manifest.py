"""Test manifests and proofs against an in-memory Merkle tree. The altered rows are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationflow.llm import manifest
from stationflow.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    add_inclusion_proofs,
    verify_documents,
)
from stationflow.llm.multiproof import TOP_TREE, ProofPaths
from tests.builders import make_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's proof: its left and right sibling digests per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions, strict=True):
            siblings, offset = sibling_groups[position // fan_out], position % fan_out
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    subtrees = [
        reference_merkle_tree([*map(leaf_of, group)], fan_out) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row[0], leaf_of(row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def collect_proofs(result) -> Counter:
    rows = result.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return Counter((*row[:4], tuple(map(tuple, row.proof))) for row in rows)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)
    rows_per_source = {
        "hot": 257,
        "full": 16,
        "over": 17,
        "": 1,
        None: 2,
        "\uffff": 3,
        "😀": 1,
        "Z": 27,
    }
    rows_per_source |= {f"small {i}": 1 + i % 2 for i in range(9)}
    sources = [
        source for source, n_rows in rows_per_source.items() for _ in range(n_rows)
    ]
    ids = rng.sample(range(-50, 2000), len(sources))
    rows = [
        (doc_id, source, rng.choice(["en", "-", None]), rng.choice([3, None]), text)
        for doc_id, source, text in zip(
            ids, sources, EDGE_CASE_TEXTS * len(ids), strict=False
        )
    ]
    duplicate_id_rows = [
        (5000, "twins", "en", 1, text) for text in ("b", "a", "a", "long " * 300_000)
    ]
    return [*rows, *duplicate_id_rows, (None, "twins", None, None, None)]


@pytest.fixture(scope="module")
def built(spark):
    return build_manifest(make_dataframe(spark, make_edge_case_rows(), SCHEMA))


@pytest.mark.parametrize(("fan_out", "leaves_per_partition"), [(16, 1024), (3, 10)])
def test_proofs_match_reference_merkle_tree(uncoalesced, fan_out, leaves_per_partition):
    docs = with_conflicting_columns(
        make_dataframe(uncoalesced, make_edge_case_rows(), SCHEMA),
        "leaf",
        "tree",
        "width",
        "root",
    )
    tree = build_manifest(docs.repartition(5), fan_out=fan_out)
    leaves = with_conflicting_columns(tree.leaves, "root", "partition", "row")
    with_proofs = add_inclusion_proofs(tree, leaves, leaves_per_partition)
    expected = reference_proofs(make_edge_case_rows(), fan_out)
    assert (
        collect_proofs(with_proofs) == Counter(expected) and tree.root == expected[0][3]
    )


def test_saved_manifest_generates_proofs_for_subset_of_leaves(built, workspace):
    built.save(workspace, "manifest")
    loaded = Manifest.load(workspace, "manifest")
    with_proofs = add_inclusion_proofs(
        loaded, loaded.leaves.filter("doc_id % 11 = 0"), 100
    )
    expected = [
        row
        for row in reference_proofs(make_edge_case_rows())
        if row[0] is not None and row[0] % 11 == 0
    ]
    assert collect_proofs(with_proofs) == Counter(expected)
    roots = with_proofs.select(
        manifest.compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).distinct()
    assert roots.collect() == [(built.root,)]


def test_multiproof_fetches_only_non_derivable_nodes():
    proof_paths = ProofPaths(
        [(1, 0, 0), (1, 0, 1), (1, 0, 3)], {1: 7, TOP_TREE: 2}, fan_out=2
    )
    assert proof_paths.missing() == [(1, 0, 2), (1, 2, 1), (TOP_TREE, 0, 0)]


def test_multiproofs_are_deduplicated_per_partition_and_empty_for_full_corpus(built):
    fetched = manifest.build_multiproofs(built, built.leaves, 128).collect()
    assert len(set(fetched)) == len(fetched) < len(make_edge_case_rows()) / 2
    assert manifest.build_multiproofs(built, built.leaves).isEmpty()


def test_verification_detects_any_field_change_without_false_positives(spark, built):
    rows = make_edge_case_rows()
    original = next(row for row in rows if row[4] == "")
    changes = {
        "doc_id": 9999,
        "source": "other",
        "lang": "",
        "n_chars": 4,
        "text": None,
    }
    altered = [
        tuple((dict(zip(FIELDS, original)) | {field: value}).values())
        for field, value in changes.items()
    ]
    altered.append((5000, "twins", "en", 1, "long " * 300_000 + "."))
    docs = with_conflicting_columns(
        make_dataframe(spark, rows + altered, SCHEMA), "present", "proof", "verified"
    )
    result = verify_documents(built, docs).collect()
    assert Counter(r.leaf for r in result if r.verified) == Counter(map(leaf_of, rows))
    failed_rows = [row for row in result if not row.verified]
    assert Counter(row.doc_id for row in failed_rows) == Counter(
        row[0] for row in altered
    )
    assert all((row.folded_root is None) == (row.doc_id == 9999) for row in failed_rows)


def test_diff_reports_added_removed_and_altered_rows(spark, built):
    rows = make_edge_case_rows()
    deleted = rows[0]
    edited = rows[1]
    moved = next(row for row in rows if row[1] == "")
    removed_rows = [deleted, edited, moved, (5000, "twins", "en", 1, "a")]
    added_rows = [
        (*edited[:4], "other"),
        (moved[0], "A", *moved[2:]),
        rows[-1],
        rows[-1],
    ]
    unchanged_rows = (Counter(rows) - Counter(removed_rows)).elements()
    new_manifest = build_manifest(
        make_dataframe(spark, [*unchanged_rows, *added_rows], SCHEMA)
    )
    assert set(manifest.diff_manifests(built, new_manifest).collect()) == {
        (deleted[0], "removed", 1, 0),
        (edited[0], "altered", 1, 1),
        (moved[0], "altered", 1, 1),
        (5000, "removed", 1, 0),
        (None, "added", 0, 2),
    }
    assert manifest.diff_manifests(built, built).isEmpty()
    diff_to_empty = manifest.diff_manifests(
        built, build_manifest(make_dataframe(spark, [], SCHEMA))
    ).collect()
    assert sum(row.n_removed for row in diff_to_empty) == len(rows)


def test_incremental_update_matches_full_rebuild(spark, built, workspace):
    rows = make_edge_case_rows()
    full_source_ids = [row[0] for row in rows if row[1] == "full"]
    deleted_ids = [*full_source_ids, rows[5][0], rows[5][0], rows[1][0], 777_777]
    upserts = [(rows[1][0], "A", None, None, ""), (None, None, "en", 1, None)]
    upserts += [
        (5000, "twins", "en", 1, "long " * 300_001),
        *[(-999, "hot", "en", 1, "a")] * 2,
    ]
    built.save(workspace, "manifest")
    updated = manifest.update_manifest(
        Manifest.load(workspace, "manifest"),
        with_conflicting_columns(
            make_dataframe(spark, upserts, SCHEMA), "id", "leaf", "source_key"
        ),
        make_dataframe(spark, [(doc_id,) for doc_id in deleted_ids], "doc_id long"),
    )
    stale_ids = {*deleted_ids, *(row[0] for row in upserts)}
    expected = reference_proofs(
        [row for row in rows if row[0] not in stale_ids] + upserts
    )
    assert collect_proofs(add_inclusion_proofs(updated, updated.leaves)) == Counter(
        expected
    )
    assert (
        manifest.update_manifest(built, make_dataframe(spark, [], SCHEMA)).root
        == built.root
    )


def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark):
    row = (1, None, "en", 2, "é!")
    docs = make_dataframe(spark, [row], SCHEMA)
    leaf = digest("1:1-2:en1:23:é!")
    assert verify_documents(build_manifest(docs), docs).collect() == [
        (1, leaf, leaf, leaf, [], leaf, True)
    ]
    empty = build_manifest(docs.limit(0))
    assert empty.root is None and verify_documents(empty, docs.limit(0)).collect() == []
