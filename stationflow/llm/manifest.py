"""Merkle tree manifest: a root digest for a corpus and an inclusion proof for each row.

Every row is a leaf. Within a source, leaves are sorted by ``doc_id`` and hashed in consecutive
groups of ``fan_out`` (the last group may be smaller), level by level, until only the source's
subroot remains. The subroots, sorted by source with nulls first, are combined into the root in the
same way. All digests are SHA-256 in lowercase hex, and parents hash those hex strings.

Texts are only hashed, never shuffled. Proofs are built per partition of leaves (:mod:`multiproof`),
so each partition fetches only the few nodes at its boundaries, and proofs are not shuffled either.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.llm.multiproof import TOP_TREE, ProofPaths
from stationflow.llm.numbering import null_safe_join_key, number_rows
from stationflow.operators.lookup import BUSIEST_KEYS, Lookup
from stationflow.operators.reshape import union_all
from stationflow.sources.storage import materialize
from stationflow.sources.tables import Workspace

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_PARTITION = 1024

_NODE_KEY_COLUMNS = ["tree", "level", "position"]
_LEAF_POSITION_COLUMNS = ["leaf", "leaf_no", "tree", "position", "width"]
_PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<before: string, after: string>>"
)
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_ARROW_SCHEMA = pa.schema(
    {"subroot": pa.string(), "root": pa.string(), "proof": pa.list_(_PROOF_STEP_TYPE)}
)


@dataclass(frozen=True)
class Manifest:
    """The node tables and metadata of a corpus's Merkle tree.

    ``leaves`` holds each row's ``doc_id``, ``source_key``, digest (``leaf``), global index
    (``leaf_no``) and ``position`` among the ``width`` leaves of its source's ``tree``.
    ``interior`` holds the ``digest`` of every other node, keyed by ``tree``, ``level`` and
    ``position``. ``root`` is ``None`` for an empty corpus.
    """

    leaves: DataFrame
    interior: DataFrame
    root: str | None
    n_sources: int
    fan_out: int
    fields: Sequence[str]

    def save(self, workspace: Workspace, name: str) -> None:
        """Save the manifest, overwriting any existing one with the same name."""
        metadata = dict(vars(self))
        for table in ("interior", "leaves"):
            workspace.write(f"{name}/{table}", metadata.pop(table))
        workspace.describe(f"{name}/interior", **metadata)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "Manifest":
        """Load a manifest, raising an error with its name if it is missing or partially written."""
        metadata = workspace.description(f"{name}/interior", f"the manifest '{name}'")
        return cls(
            workspace.read(f"{name}/leaves"),
            workspace.read(f"{name}/interior"),
            **metadata,
        )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if it is null."""
    texts = [F.col(name).cast("string") for name in fields]
    prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = 16
) -> Manifest:
    """Build a Merkle tree over ``fields`` of all rows, independent of row order and partitioning.

    Nulls and empty strings hash differently. Null ids sort first, rows with the same id are ordered
    by digest, and each duplicate row gets its own leaf. Other columns are not hashed.
    """
    if fan_out < 2:
        raise ValueError("A node must have room for at least two children")
    return _build_merkle_tree(_hash_rows(docs, fields), fields, fan_out)


def update_manifest(
    manifest: Manifest, upserts: DataFrame, deletes: DataFrame | None = None
) -> Manifest:
    """Return a manifest with upserts and deletes applied, without reading unchanged texts.

    Rows in ``upserts`` replace all leaves with the same ``doc_id``, and existing leaves whose id is
    in ``deletes`` are removed. Null counts as one id, and deleting an unknown id is a no-op. The
    result equals :func:`build_manifest` on the updated corpus, and the old manifest stays valid.
    """
    new_leaves = materialize(_hash_rows(upserts, manifest.fields), "changes")
    key = null_safe_join_key("doc_id").alias("id")
    ids = union_all(
        df.select(key) for df in (new_leaves, deletes) if df is not None
    ).distinct()
    outdated = Lookup(ids.withColumn("is_outdated", F.lit(True)), ["id"])
    unchanged = outdated.attach(manifest.leaves.select("*", key), "left").filter(
        "is_outdated IS NULL"
    )
    return _build_merkle_tree(
        unchanged.select(new_leaves.columns).union(new_leaves),
        manifest.fields,
        manifest.fan_out,
    )


def build_multiproofs(
    manifest: Manifest,
    leaves: DataFrame,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> DataFrame:
    """Return the minimal set of nodes needed to prove each ``partition`` of the given leaves."""
    tree_shape = manifest.n_sources, manifest.fan_out

    def find_missing_nodes(key: tuple, group: pa.Table) -> pa.Table:
        rows = [
            (key[0].as_py(), *node)
            for node in _build_proof_paths(group, *tree_shape).missing()
        ]
        row_type = pa.struct(
            dict.fromkeys(["partition", *_NODE_KEY_COLUMNS], pa.int64())
        )
        return pa.Table.from_struct_array(pa.array(rows, row_type))

    positions = leaves.select(
        _leaf_partition(leaves_per_partition), "tree", "position", "width"
    )
    schema = "partition long, tree long, level long, position long"
    requests = materialize(
        positions.groupBy("partition").applyInArrow(find_missing_nodes, schema),
        "wanted",
    )
    # Every partition needs the nodes near the root, so the join must avoid skew on these hot keys.
    nodes = (
        _leaves_to_nodes(manifest.leaves).drop("width").unionByName(manifest.interior)
    )
    fetched = nodes.join(
        requests.groupBy(_NODE_KEY_COLUMNS).count().hint("shuffle_hash"),
        _NODE_KEY_COLUMNS,
    )
    return Lookup(fetched, _NODE_KEY_COLUMNS, BUSIEST_KEYS, counted_in="count").attach(
        requests
    )


def add_inclusion_proofs(
    manifest: Manifest,
    leaves: DataFrame,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to some or all of the manifest's ``leaves``.

    A proof has one step per hash on the path to the root. Each step holds the concatenated sibling
    digests ``before`` and ``after`` the node. The proof is empty for a single-leaf corpus.
    """
    tree_shape = (manifest.n_sources, manifest.fan_out)
    leaves = leaves.drop(*_PROOF_ARROW_SCHEMA.names)

    def expand_multiproof(group: pa.Table, multiproof: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group["row"])
        known_digests = dict(
            zip(_leaf_nodes(rows), rows["leaf"].to_pylist(), strict=True)
        )
        *key_columns, digests = (
            multiproof.select([*_NODE_KEY_COLUMNS, "digest"]).to_pydict().values()
        )
        known_digests.update(zip(zip(*key_columns, strict=True), digests, strict=True))
        proofs = pa.Table.from_pylist(
            list(_build_proof_paths(rows, *tree_shape).expand(known_digests)),
            _PROOF_ARROW_SCHEMA,
        )
        return proofs.append_column("row", group["row"])

    leaf_structs = leaves.select(
        _leaf_partition(leaves_per_partition), F.struct("*").alias("row")
    )
    multiproofs = build_multiproofs(manifest, leaves, leaves_per_partition).groupBy(
        "partition"
    )
    schema = StructType.fromDDL(_PROOF_SCHEMA).add(leaf_structs.schema["row"])
    with_proofs = (
        leaf_structs.groupBy("partition")
        .cogroup(multiproofs)
        .applyInArrow(expand_multiproof, schema)
    )
    return with_proofs.select("row.*", *_PROOF_ARROW_SCHEMA.names)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, without needing the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify the current content of each row against the manifest.

    Returns ``doc_id``, the recorded ``leaf``, ``subroot``, ``root`` and ``proof``, the
    ``folded_root`` recomputed from the current content, and ``verified`` (whether the roots match).
    If several leaves share the id, one with a matching digest is used, falling back to the first.
    For an unknown id, ``verified`` is false and all digest and proof columns are null.
    """

    def get_first_leaf_per_key(key: Column, name: str) -> DataFrame:
        first_leaf = F.min_by(F.struct(*_LEAF_POSITION_COLUMNS), "leaf_no").alias(name)
        return manifest.leaves.groupBy(key).agg(first_leaf).hint("merge")

    current = docs.select("doc_id", leaf_digest(manifest.fields).alias("present"))
    matched = (
        current.join(
            get_first_leaf_per_key(F.col("leaf").alias("present"), "equal"),
            "present",
            "left",
        )
        .withColumn("id", null_safe_join_key("doc_id"))
        .join(
            get_first_leaf_per_key(
                null_safe_join_key("doc_id").alias("id"), "namesake"
            ),
            "id",
            "left",
        )
        .select("doc_id", "present", F.coalesce("equal", "namesake").alias("place"))
    )
    rows = materialize(matched.select("doc_id", "present", "place.*"), "presented")
    with_proofs = add_inclusion_proofs(manifest, rows.filter("leaf IS NOT NULL"))
    return (
        union_all([with_proofs, rows.filter("leaf IS NULL")])
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("present"), F.col("proof"))
        )
        .select("doc_id", "leaf", *_PROOF_ARROW_SCHEMA.names, "folded_root")
        .withColumn("verified", F.expr("(folded_root = root) IS TRUE"))
    )


def diff_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ between two corpora, using only their manifests.

    ``change`` is ``added``, ``removed``, or ``altered`` if rows were both removed and added.
    ``n_removed`` and ``n_added`` count those rows, including duplicates. Null ids form one group.
    Unlike :func:`verify_documents`, this also detects deleted rows. The leaves of a source whose
    subroot is unchanged are not shuffled.
    """
    if tuple(before.fields) != tuple(after.fields):
        raise ValueError("Manifests of different fields cannot be compared")
    sides = {-1: before, 1: after}
    interior = union_all(
        manifest.interior.withColumn("side", F.lit(sign))
        for sign, manifest in sides.items()
    )
    leaves = union_all(
        manifest.leaves.withColumn("side", F.lit(sign))
        for sign, manifest in sides.items()
    )

    def count_net_changes(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys).agg(F.sum("side").alias("surplus")).filter("surplus != 0")
        )

    subroots = interior.filter(f"tree = {TOP_TREE} AND level = 0")
    changed_subroots = subroots.join(count_net_changes(subroots, "digest"), "digest")
    candidates = Lookup(
        changed_subroots.selectExpr("side", "position tree"), ["side", "tree"]
    ).attach(leaves)
    change = "CASE 0 WHEN n_removed THEN 'added' WHEN n_added THEN 'removed' ELSE 'altered' END"
    counts = (
        "sum(greatest(-surplus, 0)) AS n_removed",
        "sum(greatest(surplus, 0)) AS n_added",
    )
    changes_by_id = (
        count_net_changes(candidates, "doc_id", "leaf")
        .groupBy("doc_id")
        .agg(*map(F.expr, counts))
    )
    return changes_by_id.selectExpr(
        "doc_id", f"{change} AS change", "n_removed", "n_added"
    )


def _hash_rows(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    source_key = null_safe_join_key("source").alias("source_key")
    return docs.select("doc_id", source_key, leaf_digest(fields).alias("leaf"))


def _build_merkle_tree(
    hashes: DataFrame, fields: Sequence[str], fan_out: int
) -> Manifest:
    """Build the per-source trees and the top tree from the leaf digests."""
    sort_keys = ["source_key", "doc_id", "leaf"]
    numbered = number_rows(materialize(hashes, "hashes"), sort_keys, "leaf_no")
    range_aggs = F.expr("min(leaf_no) start"), F.expr("count(*) width")
    source_ranges = numbered.groupBy("source_key").agg(*range_aggs)
    sources = Lookup(number_rows(source_ranges, ["start"], "tree"), ["source_key"])
    leaves = sources.attach(numbered).withColumn("position", F.expr("leaf_no - start"))
    n_sources, max_width = sources.table.agg(
        F.count("*"), F.zeroifnull(F.max("width"))
    ).first()

    leaf_level, *upper_levels = _build_levels(
        _leaves_to_nodes(leaves), max_width, fan_out
    )
    subroots = union_all([leaf_level, *upper_levels]).filter("width = 1")
    top_tree_exprs = (
        f"{TOP_TREE}L tree",
        "0L level",
        "tree position",
        f"{n_sources}L width",
        "digest",
    )
    top_levels = _build_levels(
        materialize(subroots.selectExpr(*top_tree_exprs), "subroots"),
        n_sources,
        fan_out,
    )
    (root,) = top_levels[-1].agg(F.max("digest")).first()
    interior = union_all([*upper_levels, *top_levels]).select(
        *_NODE_KEY_COLUMNS, "digest"
    )
    indexed_leaves = leaves.select("doc_id", "source_key", *_LEAF_POSITION_COLUMNS)
    return Manifest(indexed_leaves, interior, root, n_sources, fan_out, fields)


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        "tree", "0L AS level", "position", "width", "leaf AS digest"
    )


def _build_levels(
    leaf_level: DataFrame, max_width: int, fan_out: int
) -> list[DataFrame]:
    """Build all levels of the given trees bottom-up, stopping each tree when its width is 1."""
    levels = [leaf_level]
    parent_exprs = (
        f"position div {fan_out} AS parent",
        f"(width + {fan_out - 1}) div {fan_out} AS width",
    )
    digest = "sha2(array_join(sort_array(collect_list(struct(position, digest))).digest, ''), 256)"
    while max_width > 1:
        children = levels[-1].filter("width > 1")
        groups = children.groupBy(
            "tree", F.expr("level + 1 AS level"), *map(F.expr, parent_exprs)
        )
        parents = groups.agg(F.expr(f"{digest} AS digest")).withColumnRenamed(
            "parent", "position"
        )
        levels.append(materialize(parents, "level"))
        max_width = -(-max_width // fan_out)
    return levels


def _leaf_partition(leaves_per_partition: int) -> Column:
    return F.expr(f"leaf_no div {leaves_per_partition}").alias("partition")


def _leaf_nodes(leaves: pa.Table) -> list[tuple[int, int, int]]:
    leaf_keys = zip(
        leaves["tree"].to_pylist(), leaves["position"].to_pylist(), strict=True
    )
    return [(tree, 0, position) for tree, position in leaf_keys]


def _build_proof_paths(leaves: pa.Table, n_sources: int, fan_out: int) -> ProofPaths:
    widths = dict(
        zip(leaves["tree"].to_pylist(), leaves["width"].to_pylist(), strict=True)
    )
    return ProofPaths(_leaf_nodes(leaves), widths | {TOP_TREE: n_sources}, fan_out)
