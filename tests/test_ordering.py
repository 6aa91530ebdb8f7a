from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from cohortlab.operators.ordering import (
    TASK_ROWS_SETTING,
    OrderedGroups,
    with_row_number,
)
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import create_small_df
from tests.support import assert_rows, settings

SCHEMA = "key string, seq bigint, amount bigint"


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 5 + [None, "", "é", 'it\'s "x"', *map(str, range(6))]
    seqs = rng.sample(range(-(2**61), 2**61), count)
    return [(rng.choice(keys), seq, rng.randint(-3, 3)) for seq in seqs]


def brute_force_windows(rows: list[tuple]) -> list[tuple]:
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (repr(r[0]), r[1])), key=lambda r: r[0]
    ):
        _, seqs, amounts = zip(*group)
        expected += zip(
            seqs, range(1, len(seqs) + 1), accumulate(amounts), [*seqs[1:], None]
        )
    return expected


def apply_window_functions(groups: OrderedGroups):
    total = groups.running_total(col("amount"))
    next_seq = groups.next_row()["seq"].alias("next")
    return groups.rows.select("seq", groups.row_number(), total, next_seq)


def materialize_rows(spark, rows):
    return materialize(create_small_df(spark, rows, SCHEMA).repartition(5))


@pytest.mark.parametrize("count", [0, 1, 2, 50, 5000])
def test_window_functions_match_brute_force(spark, count):
    rows = generate_skewed_rows(count)
    groups = OrderedGroups(materialize_rows(spark, rows), ["key"], ["seq"])
    assert_rows(apply_window_functions(groups), brute_force_windows(rows))


def test_window_functions_match_brute_force_with_thousands_of_slices(spark):
    rows = generate_skewed_rows(20_000)
    with settings(spark, {TASK_ROWS_SETTING: 2}):
        groups = OrderedGroups(materialize_rows(spark, rows), ["key"], ["seq"])
        assert_rows(apply_window_functions(groups), brute_force_windows(rows))


def test_row_number_spreads_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("'hot' as key", "id * id as seq")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_number(df, "place", ["key"], ["seq"])
        rows = numbered_df.select(
            "place", "seq", spark_partition_id().alias("task")
        ).collect()
    assert all((row.place - 1) ** 2 == row.seq for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 200_000 / 3


def test_partition_sizes_respect_task_row_limit(spark):
    df = spark.range(200_000).selectExpr("id % 3 as key", "id as seq")
    with settings(spark, {TASK_ROWS_SETTING: 5000}):
        numbered_df = with_row_number(df, "place", ["key"], ["seq"]).where("place > 0")
        partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(n for _, n in partition_sizes) <= 5000


def test_row_number_orders_strings_by_code_point(spark):
    terms = ["zz", "Zz", "é", "ｚ", "𝒜", "", "a b", "10", "9"]
    df = create_small_df(spark, [(term,) for term in terms], "term string")
    expected = [(term, row_number) for row_number, term in enumerate(sorted(terms))]
    assert_rows(with_row_number(df, "place", [], ["term"], first=0), expected)
