"""Executor-side parity sketches of shingle sets (Mitzenmacher, Pagh and Pham, 2014).

Each shingle's hash selects a bucket in the sketch and is XORed into it. A shingle common to two
sets updates both sketches identically, so the number of differing buckets is at most the size of
the sets' symmetric difference. Each set has two sketches:

- a wide sketch, whose buckets are 64-bit segments. Its width depends on the set's size band. By the
  pigeonhole principle, two similar sets have a matching segment that can be used as a join key;
- a narrow sketch of single bits, whose Hamming distance filters out most candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlab.llm.words import RaggedArray, hash_words, ranges, salted_hash, shingles

NARROW_WORDS = 32
_SPARE_SEGMENTS = 64


class Segments(NamedTuple):
    """Flattened non-empty segments of wide sketches, with each sketch's length and source set."""

    keys: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    sets: RaggedArray


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over distinct ``width``-word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than ``width`` words is a single shingle, and one with no words never
    matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"cannot link texts by {self}")

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingles(hash_words(texts), self.width).distinct()

    def max_unshared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference that the threshold allows for each set size."""
        return sizes * (100 - self.percent) // self.percent

    def segments(self, texts: pa.Array) -> Segments:
        """Sketch each set in its own size band and in every lower band that could hold a match."""
        sets = self.sets(texts)
        min_bands = _size_band(-(-sets.sizes * self.percent // 100))
        n_bands = (_size_band(sets.sizes) - min_bands + 1) * (sets.sizes > 0)
        set_idx = np.repeat(np.arange(len(texts)), n_bands)
        bands = ranges(min_bands, n_bands)
        sizes = sets.sizes[set_idx]
        hashes = sets.values[ranges(sets.offsets[set_idx], sizes)]

        # A hash's high bits select its segment, so sorted hashes are already in segment order.
        widths = (2 * self.max_unshared(2**bands) + _SPARE_SEGMENTS).astype(np.uint64)
        buckets = (hashes >> np.uint64(32)) * np.repeat(widths, sizes) >> np.uint64(32)
        buckets_by_sketch = RaggedArray.of_sizes(buckets, sizes)
        is_segment_start = buckets_by_sketch.run_starts()
        parities = np.bitwise_xor.reduceat(hashes, np.flatnonzero(is_segment_start))
        lengths = buckets_by_sketch.reduce(is_segment_start)

        # Similar sets can lack a matching non-empty segment only if both fill no more segments than
        # are allowed to differ. These rare sets also get an empty segment as a fallback join key.
        needs_fallback = lengths <= self.max_unshared(sizes)
        parities = np.insert(parities, np.cumsum(lengths)[needs_fallback], 0)
        lengths = lengths + needs_fallback
        return Segments(
            salted_hash(parities, np.repeat(bands, lengths)), lengths, set_idx, sets
        )

    def join_keys(self, segments: Segments, frequencies: np.ndarray) -> RaggedArray:
        """Select the segments to use as join keys for each set, using prefix filtering.

        If two sketches differ in at most ``d`` segments, their rarest matching segment is among the
        ``d + 1`` rarest of each. Segments unique to one set, passed with frequency 0, fill this
        prefix first. As a result, most sets skip the join and boilerplate rarely becomes a key.
        """
        sketches = RaggedArray.of_sizes(segments.keys, segments.lengths)
        n_keys = self.max_unshared(segments.sets.sizes[segments.owners]) + 1
        n_keys -= sketches.reduce(frequencies == 0)
        sketch_idx = sketches.owners
        shared = np.flatnonzero((frequencies > 0) & (n_keys > 0)[sketch_idx])
        ranked = shared[
            np.lexsort((segments.keys[shared], frequencies[shared], sketch_idx[shared]))
        ]
        ranks = ranges(0, np.bincount(sketch_idx[ranked], minlength=len(n_keys)))
        selected = ranked[ranks < n_keys[sketch_idx[ranked]]]
        counts = np.bincount(
            segments.owners[sketch_idx[selected]], minlength=len(segments.sets.sizes)
        )
        return RaggedArray.of_sizes(segments.keys[selected], counts)


def compute_narrow_sketches(sets: RaggedArray) -> np.ndarray:
    """Return a row of ``NARROW_WORDS`` 64-bit words per set, with one bit flipped per shingle."""
    sketches = np.zeros((len(sets.sizes), NARROW_WORDS), np.int64)
    word, bit = np.divmod(sets.values.view(np.int64) % (64 * NARROW_WORDS), 64)
    np.bitwise_xor.at(sketches.ravel(), sets.owners * NARROW_WORDS + word, 1 << bit)
    return sketches


def compute_fingerprints(sets: RaggedArray) -> pa.Array:
    """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
    halves = np.column_stack(
        [sets.reduce(sets.values), sets.reduce(salted_hash(sets.values, 1))]
    )
    return pa.array([row.tobytes() for row in halves], pa.binary())


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band ``b`` of each size, such that ``2 ** (b - 1) < size <= 2 ** b``."""
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)
