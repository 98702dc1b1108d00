"""BK-trees over 64-bit fingerprints, built and searched in batches with NumPy.

See Burkhard and Keller, "Some approaches to best-match file searching" (1973). A node indexes its
children by their Hamming distance to it. By the triangle inequality, a probe at distance ``d``
from a node can only have matches in the subtrees on edges ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reachline.llm.batches import concat_ranges

_NUM_DISTANCES = 65
_VISITS_PER_STEP = 2**15


@dataclass(frozen=True)
class Forest:
    """BK-trees stored contiguously in flat arrays. Each starts with its root at one of ``offsets``.

    A node's ``parent`` is an index relative to that root, and ``edge`` is its distance to the
    parent, which is 0 only for the root itself.
    """

    fingerprints: np.ndarray
    offsets: np.ndarray
    parent: np.ndarray
    edge: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> "Forest":
        """Build one tree per slice of distinct fingerprints, adding a level to all trees per pass."""
        roots = np.repeat(offsets[:-1], np.diff(offsets))
        parent = roots.copy()
        edge = np.zeros(len(fingerprints), np.int8)
        unplaced = np.flatnonzero(parent != np.arange(len(parent)))
        while len(unplaced):
            edge[unplaced] = np.bitwise_count(
                fingerprints[unplaced] ^ fingerprints[parent[unplaced]]
            )
            edge_keys = parent[unplaced] * _NUM_DISTANCES + edge[unplaced]
            _, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            child = unplaced[first_indices][inverse]
            is_descendant = child != unplaced
            unplaced = unplaced[is_descendant]
            parent[unplaced] = child[is_descendant]
        return cls(fingerprints, offsets, (parent - roots).astype(np.int32), edge)

    def search(
        self, probes: np.ndarray, probe_offsets: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of probe and node indices for all matches within ``radius``.

        The n-th slice of ``probes`` is searched in the n-th tree.
        """
        roots = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        edge_keys = (roots + self.parent) * _NUM_DISTANCES + self.edge
        children = np.argsort(edge_keys)
        edge_keys = edge_keys[children]

        stack = [
            (
                np.arange(len(probes)),
                np.repeat(self.offsets[:-1], np.diff(probe_offsets)),
            )
        ]
        while stack:
            probe_idx, node_idx = stack.pop()
            if len(probe_idx) > _VISITS_PER_STEP:
                stack.append(
                    (probe_idx[_VISITS_PER_STEP:], node_idx[_VISITS_PER_STEP:])
                )
                probe_idx = probe_idx[:_VISITS_PER_STEP]
                node_idx = node_idx[:_VISITS_PER_STEP]
            distance = np.bitwise_count(
                probes[probe_idx] ^ self.fingerprints[node_idx]
            ).astype(np.int64)
            yield probe_idx[distance <= radius], node_idx[distance <= radius]

            min_key = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 1)
            max_key = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(edge_keys, min_key)
            counts = np.searchsorted(edge_keys, max_key, "right") - starts
            if counts.any():
                stack.append(
                    (
                        np.repeat(probe_idx, counts),
                        children[concat_ranges(starts, counts)],
                    )
                )

    def spanning_links(
        self, probes: np.ndarray, probe_offsets: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edges that span the connected components of the matches, using union-find.

        Each fingerprint gets at most one edge, which points to the root of its component.
        """
        values, inverse = np.unique(
            np.concatenate([probes, self.fingerprints]), return_inverse=True
        )
        root = np.arange(len(values))
        for probe_idx, node_idx in self.search(probes, probe_offsets, radius):
            left = inverse[probe_idx]
            right = inverse[len(probes) + node_idx]
            while (is_disjoint := root[left] != root[right]).any():
                left = root[left[is_disjoint]]
                right = root[right[is_disjoint]]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != (compressed := root[root])).any():
                    root = compressed
        non_roots = np.flatnonzero(root != np.arange(len(values)))
        return values[non_roots], values[root[non_roots]]
