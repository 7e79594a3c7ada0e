"""A minimal perfect hash function over 128-bit keys, with vectorised construction and lookup.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each level is a bit
array. A key sets its bit in the first level where it has no collision, and its slot is that bit's rank. This
takes about 3.3 bits per key. Keys are not stored, so an unknown key may map to any slot.
"""

from __future__ import annotations

import numpy as np

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.text import lengths_to_offsets

register_pickle_by_value(__name__)

BITS_PER_UNPLACED_KEY = 2


class PerfectHash:
    """Maps n distinct keys, each a row of two unsigned 64-bit integers, one-to-one onto 0 ... n - 1."""

    def __init__(self, level_bits: list[int], bits: bytes) -> None:
        self.level_bits = level_bits
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        self._ranks = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for `keys`, which must be distinct. The result is independent of key order."""
        level_bits, levels = [], []
        while len(keys):
            size = -(-len(keys) * BITS_PER_UNPLACED_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            level_bits.append(size)
            levels.append(np.packbits(is_singleton, bitorder="little").tobytes())
            keys = keys[~is_singleton[positions]]
        return cls(level_bits, b"".join(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if the key is definitely not in the original key set."""
        slots = np.full(len(keys), -1)
        pending, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_bits):
            positions = level_start + _bit_positions(keys[pending], level, size)
            prefix_bits = self._words[positions >> 6] << (63 - (positions & 63)).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (_splitmix64(keys[:, 0] ^ _splitmix64(keys[:, 1] + level)) % size).astype(
        np.int64
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
