"""The log-frequency Bloom filter of Talbot and Osborne (2007)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortlab.llm.words import salted_hash

MAX_LEVEL = 63
_BITS_PER_KEY = 5


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Bloom filter that stores approximate counts on a log scale.

    A key's level is the bit length of its count, stored as entries ``(key, 1)`` to
    ``(key, level)``. Lookups probe successive levels until the first miss. They never
    underestimate, and the probability of an overestimate falls geometrically with its size. All
    bits of an entry are in the same 64-bit word, so each probe needs one memory access.
    """

    words: np.ndarray

    @classmethod
    def build(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
    ) -> LogFrequencyFilter:
        levels = np.frexp(counts)[1]
        bloom = cls(np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64))
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(bloom.words, *bloom._locate(keys, level))
        return bloom

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if the key is not found."""
        levels = np.zeros_like(keys)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_indices, masks = self._locate(keys[active_indices], level)
            active_indices = active_indices[(self.words[word_indices] & masks) == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _locate(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = salted_hash(keys, level)
        word_indices = (hashes >> np.uint64(32)) * np.uint64(
            len(self.words)
        ) >> np.uint64(32)
        masks = np.zeros_like(hashes)
        for bit in range(_BITS_PER_KEY):
            masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
        return word_indices.view(np.int64), masks


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    min_counts = 2.0 ** np.arange(-1, MAX_LEVEL)
    return np.sqrt(min_counts * (2 * min_counts - 1))[levels]
