"""Merkle multiproofs for a partition of leaves, built in one task (Aumasson and Endignoux 2018).

As in the Octopus algorithm, the leaf-to-root paths are merged. Nodes on the paths can be
recomputed, so only their siblings are fetched, once each no matter how many proofs share them.
"""

import hashlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Id of the tree whose leaves are the roots of the per-source trees, which are numbered from 0.
TOP_TREE = -1

# Node key: (tree id, level above the leaves, position within the level).
Node = tuple[int, int, int]


class SiblingGroup(NamedTuple):
    """Sibling nodes and their parent. A subroot is copied into the top tree without rehashing."""

    members: list[Node]
    parent: Node
    is_hashed: bool


class ProofPaths:
    """Leaf-to-root paths for a set of leaves. ``widths`` maps each tree to its leaf count."""

    def __init__(
        self, leaves: list[Node], widths: Mapping[int, int], fan_out: int
    ) -> None:
        self._leaves = leaves
        self._widths = widths
        self._fan_out = fan_out
        positions: dict[int, set[int]] = {}
        for tree, _, position in leaves:
            positions.setdefault(tree, set()).add(position)
        positions[TOP_TREE] = set(positions)
        self._runs = [
            group
            for tree, tree_positions in positions.items()
            for group in self._climb(tree, tree_positions)
        ]

    def missing(self) -> list[Node]:
        """Return the minimal set of extra nodes needed to recompute the root from the leaves."""
        derivable = {*self._leaves, *(group.parent for group in self._runs)}
        return [
            node
            for group in self._runs
            for node in group.members
            if node not in derivable
        ]

    def expand(self, known_digests: Mapping[Node, str]) -> Iterator[dict]:
        """Yield ``subroot``, ``root`` and ``proof`` per leaf, from leaf and missing-node digests."""
        digests = dict(known_digests)
        for members, parent, is_hashed in self._runs:
            joined = "".join(digests[node] for node in members)
            digests[parent] = (
                hashlib.sha256(joined.encode()).hexdigest() if is_hashed else joined
            )

        root = self._runs[-1].parent
        proofs: dict[Node, list[tuple[str, str]]] = {root: []}
        for members, parent, is_hashed in reversed(self._runs):
            sibling_digests = [digests[node] for node in members]
            for i, node in enumerate(members):
                step = ("".join(sibling_digests[:i]), "".join(sibling_digests[i + 1 :]))
                proofs[node] = [step, *proofs[parent]] if is_hashed else proofs[parent]
        for leaf in self._leaves:
            subroot = digests[TOP_TREE, 0, leaf[0]]
            yield {"subroot": subroot, "root": digests[root], "proof": proofs[leaf]}

    def _climb(self, tree: int, positions: set[int]) -> Iterator[SiblingGroup]:
        level, width, fan_out = 0, self._widths[tree], self._fan_out
        while width > 1:
            positions = {position // fan_out for position in positions}
            for parent in sorted(positions):
                children = range(parent * fan_out, min((parent + 1) * fan_out, width))
                yield SiblingGroup(
                    [(tree, level, child) for child in children],
                    (tree, level + 1, parent),
                    True,
                )
            level, width = level + 1, -(-width // fan_out)
        if tree != TOP_TREE:
            yield SiblingGroup([(tree, level, 0)], (TOP_TREE, 0, tree), False)
