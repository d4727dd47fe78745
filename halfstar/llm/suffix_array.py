"""Suffix arrays built by iterative prefix ranking, and longest previous factors (Crochemore and Ilie 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


class SuffixArray:
    """A generalized suffix array. Each text ends with a unique separator, so matches cannot span texts.

    Positions index the concatenated texts and separators; ``starts`` holds each text's offset. Suffixes that
    share their first ``depth`` bytes may be in any order, and their match lengths are only lower bounds.
    """

    def __init__(self, texts: Sequence[bytes], depth: float = math.inf):
        ends = np.cumsum([len(text) + 1 for text in texts])
        self.starts = np.append(0, ends[:-1])
        rank = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(
            np.uint32
        ) + len(texts)
        rank[ends - 1] = np.arange(len(texts))

        # Each level ranks suffixes by their first ``span`` symbols. The next sorts by as many ranks as fit in 64 bits.
        self._steps: list[tuple[int, np.ndarray]] = []
        span, max_rank = 1, len(texts) + 255
        while span == 1 or (span <= depth and max_rank < len(rank) - 1):
            n_bits = max_rank.bit_length()
            keys = rank.astype(np.uint64)
            for shift in range(span, 64 // n_bits * span, span):
                keys <<= n_bits
                keys[:-shift] |= rank[shift:]
                self._steps.append((span, rank))
            self.order = np.argsort(keys)
            keys = keys.take(self.order)
            sorted_ranks = np.cumsum(
                np.append(False, keys[1:] != keys[:-1]), dtype=np.uint32
            )
            span = 64 // n_bits * span
            max_rank = int(sorted_ranks[-1])
            rank = np.empty_like(rank)
            rank[self.order] = sorted_ranks

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of distinct suffix positions."""
        length = np.zeros(len(left), np.int64)
        for span, rank in reversed(self._steps):
            length += (rank.take(left + length) == rank.take(right + length)) * span
        return length

    def previous_factors(
        self, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions selected by ``mask``, two earlier source positions for each, and the match lengths.

        The sources are the nearest smaller selected positions on either side in suffix order (-1 with length 0 if
        absent). No earlier selected suffix has a longer match, so the greater length is the longest previous factor.
        """
        positions = self.order[mask[self.order]]
        sources = np.stack(
            [previous_smaller(positions), previous_smaller(positions[::-1])[::-1]]
        )
        lengths = np.zeros_like(sources)
        for source, length in zip(sources, lengths):
            length[source >= 0] = self.common_prefix(
                positions[source >= 0], source[source >= 0]
            )
        return positions, sources, lengths


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the nearest preceding smaller value for each element, or -1 if none. Values must be non-negative."""
    padded = np.append(-1, values).astype(np.int32)
    # Sparse table: level k holds the minimum of the 2 ** k values ending at each index.
    minima = [padded]
    while (span := 2 ** (len(minima) - 1)) * 2 < len(padded):
        minima.append(
            np.append(
                minima[-1][:span], np.minimum(minima[-1][span:], minima[-1][:-span])
            )
        )
    indices = np.arange(len(values))
    for level, level_minima in reversed(list(enumerate(minima))):
        indices -= (level_minima[indices] >= padded[1:]) * 2**level
    return padded[indices].astype(np.int64)
