"""Minimal perfect hashing of 128-bit keys using a cascade of bit arrays (Limasset et al., 2017).

Each level sets a bit for every collision-free key and passes colliding keys to the next level. A
key's slot is the rank of its bit (the number of set bits before it), so `n` keys map to slots 0 to
`n - 1` using just over three bits per key. The keys themselves are not stored.
"""

from dataclasses import dataclass

import numpy as np

from pricewright.llm.arrays import GOLDEN_GAMMA, mixed, lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as concatenated 64-bit `words` and a word count per level."""

    words: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct keys, given as their unsigned high and low 64 bits."""
        levels = []
        while len(high):
            n_words = -(-_BITS_PER_KEY * len(high) // 64)
            positions = _bit_positions(high, low, len(levels), n_words)
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            collided = ~is_singleton[positions]
            high, low = high[collided], low[collided]
        sizes = np.array([len(level) for level in levels], np.int32)
        return cls(np.concatenate([np.empty(0, np.uint64), *levels]), sizes)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key returns either -1 or another key's slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, level_offset in enumerate(lengths_to_offsets(self.level_sizes)[:-1]):
            positions = _bit_positions(
                high[pending], low[pending], level, int(self.level_sizes[level])
            )
            word_indices = level_offset + (positions >> 6)
            words = self.words[word_indices]
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = (words & masks) > 0
            ranks = word_ranks[word_indices] + np.bitwise_count(words & (masks - 1))
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    salt = np.uint64((level + 1) * int(GOLDEN_GAMMA) % 2**64)
    return (mixed(mixed(high + salt) ^ low) % (64 * n_words)).astype(np.int64)
