from __future__ import annotations

from collections import Counter

import pytest

from cohortlab.operators import splits
from cohortlab.operators.splits import RandomOrder


def held_out(df, share=0.2, seed=42) -> set[int]:
    return {
        row.id for row in df.where(RandomOrder(df, "id", seed).holdout(share)).collect()
    }


@pytest.mark.parametrize(
    ("n_rows", "share", "expected"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (10, 0.2, 2),
        (11, 0.2, 3),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_holdout_size_is_exact(spark, n_rows, share, expected):
    assert len(held_out(spark.range(n_rows), share)) == expected


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    holdout_ids = held_out(df)
    assert holdout_ids == held_out(df.repartition(7))
    assert len(holdout_ids & held_out(df, seed=43)) < 300
    assert 430 < sum(key < 2500 for key in holdout_ids) < 570


def test_refining_oversized_buckets_yields_same_holdout(spark, monkeypatch):
    df = spark.range(30_000)
    holdout_ids = held_out(df)
    monkeypatch.setattr(splits, "SORTABLE_ROWS", 0)
    assert held_out(df) == holdout_ids


@pytest.mark.parametrize("n_rows", [3, 10, 1004])
def test_fold_sizes_differ_by_at_most_one(spark, n_rows):
    df = spark.range(n_rows)
    sizes = Counter(
        fold for (fold,) in df.select(RandomOrder(df, "id", 42).folds(5)).collect()
    )
    counts = [sizes[fold] for fold in range(1, 6)]
    assert sum(counts) == n_rows
    assert max(counts) - min(counts) <= 1


def test_rejects_invalid_share_and_fold_count(spark):
    random_order = RandomOrder(spark.range(5), "id", 42)
    with pytest.raises(ValueError, match="share"):
        random_order.holdout(1.5)
    with pytest.raises(ValueError, match="folds"):
        random_order.folds(1)
