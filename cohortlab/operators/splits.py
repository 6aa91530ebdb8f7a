"""Exact-size random splits that are independent of partitioning and row order.

Rows are ranked by the sort key ``(hash, id)``, using a seeded hash of their unique id. Only the
keys at the split boundaries are looked up. Each row is then assigned by comparing its key with
those boundaries, so the input rows are never sorted or shuffled.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

_DIGIT_BITS = 12
SORTABLE_ROWS = 10_000


class RandomOrder:
    """A seeded random ordering of a DataFrame's rows."""

    def __init__(self, df: DataFrame, id_column: str, seed: int):
        self._hash = xxhash64(lit(seed), id_column)
        self._id = col(id_column)
        self._tickets = df.select(self._hash.alias("hash"), self._id.alias("id"))
        self._histogram = _count_hash_prefixes(self._tickets, 64 - _DIGIT_BITS)
        self.n_rows = sum(count for _, count in self._histogram)

    def holdout(self, share: float) -> Column:
        """Return a column that is true for exactly ``ceil(share * n_rows)`` rows."""
        if not 0 <= share <= 1:
            raise ValueError("the held-out share must lie between 0 and 1")
        return self._part([math.ceil(Fraction(str(share)) * self.n_rows)]) == 0

    def folds(self, n_folds: int) -> Column:
        """Assign each row a fold from 1 to ``n_folds``; fold sizes differ by at most one."""
        if n_folds < 2:
            raise ValueError("at least two folds are needed")
        boundaries = [
            math.ceil(Fraction(fold * self.n_rows, n_folds))
            for fold in range(1, n_folds)
        ]
        return self._part(boundaries) + 1

    def _part(self, boundaries: list[int]) -> Column:
        """Return the split index: the number of boundaries at or below the row's 0-based rank."""
        split_index = lit(0)
        for hash_value, row_id in self._tickets_at(
            [rank for rank in boundaries if rank < self.n_rows]
        ):
            is_at_or_after = (self._hash > hash_value) | (
                (self._hash == hash_value) & (self._id >= row_id)
            )
            split_index += is_at_or_after.cast("int")
        return split_index

    def _tickets_at(self, ranks: list[int]) -> list[tuple]:
        """Return the ``(hash, id)`` sort key at each rank, using radix selection.

        Hash prefixes are extended until each rank's bucket is small enough to sort on the driver.
        """
        if not ranks:
            return []
        shift = 64 - _DIGIT_BITS
        locations = [_locate(self._histogram, rank) for rank in ranks]
        while True:
            prefixes = [prefix for prefix, _, _ in locations]
            candidates = self._tickets.where(shiftright("hash", shift).isin(prefixes))
            if shift < _DIGIT_BITS or all(
                size <= SORTABLE_ROWS for _, _, size in locations
            ):
                break
            shift -= _DIGIT_BITS
            histogram = _count_hash_prefixes(candidates, shift)
            locations = [
                _locate(
                    [
                        bucket
                        for bucket in histogram
                        if bucket[0] >> _DIGIT_BITS == prefix
                    ],
                    rank,
                )
                for prefix, rank, _ in locations
            ]
        sort_keys = sorted(candidates.collect())
        return [
            [key for key in sort_keys if key["hash"] >> shift == prefix][rank]
            for prefix, rank, _ in locations
        ]


def _count_hash_prefixes(sort_keys: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(sort_keys.groupBy(shiftright("hash", shift)).count().collect())


def _locate(histogram: list[tuple[int, int]], rank: int) -> tuple[int, int, int]:
    """Return ``(prefix, rank within bucket, size)`` for the bucket containing ``rank``."""
    for prefix, size in histogram:
        if rank < size:
            return prefix, rank, size
        rank -= size
    raise RuntimeError("the rows changed while they were being split")
