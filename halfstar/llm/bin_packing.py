"""Best-fit-decreasing bin packing of a histogram of sizes.

After an item is placed, its bin remains the best fit for items of the same size until it runs out of
space. Equal-sized items are therefore assigned in bulk, and the running time scales with the number of
distinct sizes and bins rather than the number of items.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

# (size, item count) pairs in descending order of size. Sizes must be positive.
Histogram = Sequence[tuple[int, int]]

# The capacity search stops at a relative tolerance of 2 ** -14.
_PRECISION_BITS = 14


class BinAssignment(NamedTuple):
    """Assignment of the next ``n_items`` items, in descending order of size, to one bin."""

    bin: int
    n_items: int


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    children: list[_Node | None]
    height: int = 1


class BinCapacityTree:
    """An AVL tree of bins, ordered by free space and then by bin id."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin with the given free space."""
        self._root = _insert(self._root, (free_space, bin_id))

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``size`` and return its ``(free_space, bin_id)``, or None if no bin fits."""
        self._root, key = _pop_at_least(self._root, size)
        return key


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _update_height(node: _Node) -> _Node:
    node.height = 1 + max(map(_height, node.children))
    return node


def _rotate(node: _Node, side: int) -> _Node:
    child = node.children[side]
    node.children[side] = child.children[1 - side]
    child.children[1 - side] = _update_height(node)
    return _update_height(child)


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    if abs(left_height - right_height) < 2:
        return _update_height(node)
    side = int(right_height > left_height)
    child = node.children[side]
    if _height(child.children[1 - side]) > _height(child.children[side]):
        node.children[side] = _rotate(child, 1 - side)
    return _rotate(node, side)


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key, [None, None])
    side = int(key > node.key)
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _pop_at_least(
    node: _Node | None, size: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    if node is None:
        return None, None
    side = int(node.key[0] < size)
    node.children[side], key = _pop_at_least(node.children[side], size)
    if key is None and side == 0:
        key = node.key
        if node.children[1] is None:
            return node.children[0], key
        node.children[1], node.key = _pop_at_least(node.children[1], size)
    return _rebalance(node), key


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign each item to the fullest bin that fits it, breaking ties by lowest bin id, or open a new bin.

    An item larger than the capacity gets its own bin.
    """
    tree = BinCapacityTree()
    assignments = []
    n_bins = 0
    for size, n_remaining in histogram:
        while n_remaining:
            free_space, bin_id = tree.pop_tightest(size) or (capacity, n_bins)
            n_bins = max(n_bins, bin_id + 1)
            n_items = min(n_remaining, max(free_space // size, 1))
            assignments.append(BinAssignment(bin_id, n_items))
            n_remaining -= n_items
            if free_space > n_items * size:
                tree.add(free_space - n_items * size, bin_id)
    return assignments


def pack_into_n_bins(histogram: Histogram, n_bins: int) -> list[BinAssignment]:
    """Balance items across at most ``n_bins`` bins, using best-fit decreasing at a near-minimal capacity."""

    def try_pack(capacity: int) -> list[BinAssignment] | None:
        assignments = best_fit_decreasing(histogram, capacity)
        return (
            assignments
            if all(assignment.bin < n_bins for assignment in assignments)
            else None
        )

    lower_bound = _balanced_load(histogram, n_bins) - 1
    tolerance = step = max(lower_bound >> _PRECISION_BITS, 1)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if candidate := try_pack(lower_bound + step):
            best = candidate
        else:
            lower_bound += step
    return best


def _balanced_load(histogram: Histogram, n_bins: int) -> int:
    """Return the mean load of the remaining bins after giving each item larger than that mean its own bin."""
    total = sum(size * n_items for size, n_items in histogram)
    for size, n_items in histogram:
        if size * n_bins <= total:
            break
        total = total - size * n_items
        n_bins = n_bins - n_items
    return max(-(-total // n_bins), 1)
