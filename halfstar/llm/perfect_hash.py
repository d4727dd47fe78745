"""A minimal perfect hash function for 128-bit keys, using about 3.3 bits per key (Limasset et al. 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are rehashed into
a smaller array at the next level. A key's slot is its bit's rank: the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n keys, each a row of two unsigned 64-bit integers, to distinct slots from 0 to n - 1."""

    def __init__(self, words: np.ndarray, level_bits: Sequence[int]):
        self.words = words
        self.level_bits = list(level_bits)
        popcounts = np.bitwise_count(words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            n_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _bit_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so callers must check a fingerprint."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.level_bits):
            word, bit = np.divmod(
                level_offset + _bit_positions(keys[pending], level, n_bits), 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >= 2**63
            slots[pending[is_set]] = (
                self._ones_before[word[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
            level_offset = level_offset + n_bits
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        _mix(_mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(n_bits)
    ).astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
