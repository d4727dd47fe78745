"""Double-array trie of phrases (Aoe 1989), with vectorized construction and traversal.

The transition from a state on a digit leads to ``base[state] + digit``, and is valid if ``check`` holds that state
at that index. Transition rows as wide as the vocabulary would pack poorly, so each word id is split into two digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.batches import group_starts, to_list_array

_ROOT, _NOBODY = 0, -1
# Grow the arrays when a round places less than this fraction of the pending edges.
_MIN_PLACED_SHARE = 0.05


@dataclass(frozen=True)
class PhraseTrie:
    """Double-array trie. ``words`` is its vocabulary, sorted by descending frequency."""

    words: pa.Array
    base: np.ndarray
    check: np.ndarray

    @classmethod
    def build(cls, phrases: pa.Array) -> PhraseTrie:
        """Build a trie from one or more phrases, given as bytes with words separated by single spaces."""
        word_lists = pc.split_pattern(phrases, b" ")
        encoded = word_lists.flatten().dictionary_encode()
        frequency_order = np.argsort(
            -np.bincount(encoded.indices.to_numpy()), kind="stable"
        )
        radix = _radix(len(frequency_order))
        digits = np.divmod(
            np.argsort(frequency_order)[encoded.indices.to_numpy()], radix
        )

        offsets = word_lists.offsets.to_numpy()
        positions = offsets[:-1]
        ends = offsets[1:]
        nodes = np.full(len(phrases), _ROOT)
        edges, n_nodes = [], 1
        while len(positions):
            for digit in digits:
                level_edges, children = np.unique(
                    nodes * radix + digit[positions], return_inverse=True
                )
                edges.append(level_edges)
                nodes = n_nodes + children
                n_nodes = n_nodes + len(level_edges)
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            nodes = nodes[has_next]

        parents, labels = np.divmod(np.concatenate(edges), radix)
        states = np.append(_ROOT, _assign_edge_slots(parents, labels, radix))
        base = np.zeros(states.max() + radix, np.int32)
        check = np.full(states.max() + radix, _NOBODY, np.int32)
        base[states[parents]], check[states[1:]] = states[1:] - labels, states[parents]
        return cls(encoded.dictionary.take(frequency_order), base, check)

    def walk(
        self, words: pa.Array, codes: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the trie from all text positions at once, reading up to ``limits[i]`` words from position ``i``.

        The text is dictionary-encoded: ``codes`` indexes into ``words``. After each word, yield the start
        positions that still match a path in the trie, and their states.
        """
        word_ids = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        digits = np.divmod(word_ids, _radix(len(self.words)))
        starts = np.flatnonzero(limits)
        states = np.full(len(starts), _ROOT, np.int32)
        for depth in range(limits.max(initial=0)):
            next_codes = codes.take(starts + depth, mode="clip")
            is_active = limits.take(starts) > depth
            for digit in digits:
                children = self.base.take(states) + digit.take(next_codes)
                is_active &= self.check.take(children) == states
                states = children
            active_idx = np.flatnonzero(is_active)
            starts = starts.take(active_idx)
            states = states.take(active_idx)
            yield starts, states

    def spell(self, states: np.ndarray) -> pa.Array:
        """Reconstruct the phrase for each state by following parent links to the root."""
        phrase_ids = np.arange(len(states))
        steps = [np.empty((2, 0), np.int64)]
        while len(states):
            parents = self.check[states]
            grandparents = self.check[parents]
            high = parents - self.base[grandparents]
            low = states - self.base[parents]
            steps.append(np.stack([phrase_ids, high * _radix(len(self.words)) + low]))
            phrase_ids = phrase_ids[grandparents != _ROOT]
            states = grandparents[grandparents != _ROOT]
        phrase_ids, word_ids = np.concatenate(steps[::-1], axis=1)
        ordered_words = self.words.take(word_ids[np.argsort(phrase_ids, kind="stable")])
        return pc.binary_join(
            to_list_array(ordered_words, np.bincount(phrase_ids)), b" "
        )


def _radix(n_words: int) -> int:
    """Return a radix that fits every word id in two digits, including the out-of-vocabulary id ``n_words``."""
    return math.isqrt(n_words) + 1


def _assign_edge_slots(
    parents: np.ndarray, labels: np.ndarray, radix: int
) -> np.ndarray:
    """Assign each edge a unique slot ``base + label``, where all edges of a parent (its row) share one base.

    Rows are bucketed by edge count and placed densest first. All rows in a bucket try random bases at once,
    retrying until each is placed without collisions.
    """
    rng = np.random.default_rng(0)
    slots = np.empty_like(labels)
    size_buckets = np.log2(np.bincount(parents)[parents]).astype(int)
    slot_owners = np.array([_ROOT - 2])
    capacity = len(labels)
    for bucket in np.unique(size_buckets)[::-1]:
        pending = np.flatnonzero(size_buckets == bucket)
        while len(pending):
            if len(slot_owners) < capacity + radix:
                slot_owners = np.append(slot_owners, np.full(capacity + radix, _NOBODY))
            rows = parents[pending]
            row_starts = group_starts(rows)
            sizes = np.diff(row_starts, append=len(rows))
            candidates = (
                np.repeat(rng.integers(capacity, size=len(row_starts)), sizes)
                + labels[pending]
            )
            is_free = np.repeat(
                np.logical_and.reduceat(slot_owners[candidates] == _NOBODY, row_starts),
                sizes,
            )
            slot_owners[candidates[is_free]] = rows[is_free]
            is_placed = np.repeat(
                np.logical_and.reduceat(slot_owners[candidates] == rows, row_starts),
                sizes,
            )
            slot_owners[candidates[is_free]] = _NOBODY
            slot_owners[candidates[is_placed]], slots[pending[is_placed]] = (
                rows[is_placed],
                candidates[is_placed],
            )
            if is_placed.mean() < _MIN_PLACED_SHARE:
                capacity += len(pending) // 4 + 1
            pending = pending[~is_placed]
    return slots
