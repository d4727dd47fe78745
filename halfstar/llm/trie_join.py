"""Hamming-distance self-join of 64-bit keys using a binary trie.

Nodes are traversed in pairs. A pair and its descendants are pruned once the Hamming distance between
their prefixes exceeds the threshold. Single-child chains are path-compressed into one node.
"""

from __future__ import annotations

import numpy as np

_PAIRS_PER_BATCH = 2**15


class Trie:
    """One trie per group of sorted keys. Each node covers the key indices ``first`` through ``last``.

    A node's keys differ only in their lowest ``free`` bits. If ``free > 0``, its children are ``left`` and ``left + 1``.
    """

    def __init__(self, keys: np.ndarray, group_starts: np.ndarray):
        n = self.n_keys = len(keys)
        # Within a node, exactly one pair of adjacent keys differs in the highest free bit.
        split_points = np.sort(_bit_length(keys[:-1] ^ keys[1:]) * n + np.arange(n - 1))
        first_by_level = [group_starts]
        last_by_level = [np.append(group_starts[1:], n) - 1]
        while len(first_by_level[-1]):
            n_free = _bit_length(keys[first_by_level[-1]] ^ keys[last_by_level[-1]])
            first = first_by_level[-1][n_free > 0]
            last = last_by_level[-1][n_free > 0]
            n_free = n_free[n_free > 0]
            split_idx = (
                split_points[np.searchsorted(split_points, n_free * n + first)] % n
            )
            first_by_level.append(np.column_stack([first, split_idx + 1]).ravel())
            last_by_level.append(np.column_stack([split_idx, last]).ravel())
        self.first = np.concatenate(first_by_level)
        self.last = np.concatenate(last_by_level)
        self.prefix = keys[self.first]
        self.free = _bit_length(self.prefix ^ keys[self.last]).astype(np.uint8)
        self.left = len(group_starts) + 2 * (np.cumsum(self.free > 0) - 1)

    def components(self, max_distance: int) -> np.ndarray:
        """Label each key with the lowest key index in its connected component, within its group.

        Components are merged as edges are found, and node pairs whose keys are already all connected are
        skipped, which avoids enumerating every pair in a dense cluster.
        """
        labels = np.arange(self.n_keys)
        node_labels = self._common_labels(labels)
        left_children = self.left[self.free > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            upper = np.where(self.free[nodes_a] >= self.free[nodes_b], nodes_a, nodes_b)
            lower = nodes_a + nodes_b - upper
            n_free = self.free[upper]
            distance = np.bitwise_count(
                (self.prefix[upper] ^ self.prefix[lower]) >> n_free
            )
            is_candidate = (distance <= max_distance) & (
                node_labels[upper] != node_labels[lower]
            )

            is_edge = is_candidate & (n_free == 0)
            if is_edge.any():
                labels = _merge_components(
                    labels, self.first[upper[is_edge]], self.first[lower[is_edge]]
                )
                node_labels = self._common_labels(labels)
            to_expand = np.flatnonzero(is_candidate & (n_free > 0))
            children = self.left[upper[to_expand]]
            lower = lower[to_expand]
            if 2 * len(children) > _PAIRS_PER_BATCH:
                stack += [(children, lower), (children + 1, lower)]
            elif len(children):
                stack.append(
                    (
                        np.concatenate([children, children + 1]),
                        np.concatenate([lower, lower]),
                    )
                )
        return labels

    def _common_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the label shared by all keys of each node, or a unique negative sentinel if they differ."""
        changes = np.cumsum(np.diff(labels, prepend=0) != 0)
        return np.where(
            changes[self.first] == changes[self.last],
            labels[self.first],
            -1 - np.arange(len(self.first)),
        )


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values).astype(np.int64)


def _merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by each ``src``-``dst`` edge, keeping the lowest label."""
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while ((parents := labels[labels]) != labels).any():
            labels = parents
    return labels
