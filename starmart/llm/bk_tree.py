"""BK-trees over 64-bit fingerprints (Burkhard and Keller, "Some approaches to best-match file searching", 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance ``d`` from
a node only needs to follow edges from ``d - radius`` to ``d + radius``. Each tree consists of two flat arrays so it can
be stored in ordinary columns. Construction and search run level by level, vectorized across all fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import concat_ranges

BITS = 64

_SLOTS_PER_NODE = BITS + 1


@dataclass(frozen=True)
class BKTree:
    """A BK-tree rooted at node 0. ``edges[i]`` encodes the edge to node ``i + 1`` as ``65 * parent_index + distance``.

    Nodes are numbered in breadth-first order, so ``edges`` is sorted and each node's children are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from one or more distinct signed fingerprints, as if inserted in the given order."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while len(pending):
            slots = parents * _SLOTS_PER_NODE + hamming_distances(
                pending, nodes[parents]
            )
            # The first fingerprint in each slot becomes the child node; the rest descend into its subtree.
            new_edges, first_indices, child_offsets = np.unique(
                slots, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child_offsets, first_indices)
            nodes = np.concatenate([nodes, pending[first_indices]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs with a Hamming distance of at most ``radius``."""
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = [(query_idx[:0], node_idx[:0])]
        while len(query_idx):
            distances = hamming_distances(queries[query_idx], self.nodes[node_idx])
            matches.append(
                (query_idx[distances <= radius], node_idx[distances <= radius])
            )
            start = np.searchsorted(
                self.edges,
                node_idx * _SLOTS_PER_NODE + np.maximum(distances - radius, 0),
            )
            stop = np.searchsorted(
                self.edges,
                node_idx * _SLOTS_PER_NODE + np.minimum(distances + radius, BITS),
                side="right",
            )
            query_idx = np.repeat(query_idx, stop - start)
            node_idx = concat_ranges(start + 1, stop - start)
        return tuple(np.concatenate(index_arrays) for index_arrays in zip(*matches))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
