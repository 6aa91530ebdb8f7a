from __future__ import annotations

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from cohortlab.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    frequency_lookup_join,
    lookup_join,
    tiled_join,
)
from cohortlab.sources.scratch import materialize
from tests.support import assert_rows, settings

N_FACTS = 60_000


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: 1/3 of rows share a hot key, 1/6 an unmatched key and 1/6 null."""
    key = "case id % 6 when 0 then 7 when 1 then 7 when 2 then -1 when 3 then null else id / 9 end"
    return materialize(
        spark.range(N_FACTS, numPartitions=8).selectExpr("id", f"int({key}) as key")
    )


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        spark.range(8000).selectExpr("id div 2 as key", "string(id) as value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 2000, 2**26])
def test_lookup_join_matches_plain_join_at_any_broadcast_limit(
    spark, facts, table, how, limit
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = lookup_join(facts, table, ["key"], how, row_id=["id"])
    assert_rows(joined_df, facts.join(table, "key", how).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("limit", [0, 20_000, 2**26])
def test_frequency_lookup_join_matches_plain_join_at_any_broadcast_limit(
    spark, facts, how, limit
):
    lookup_df = spark.range(4000).selectExpr(
        "id as key", "string(id) as value", "nullif(id % 9, 3) as frequency"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = frequency_lookup_join(facts, lookup_df, ["key"], how, row_id=["id"])
    assert_rows(
        joined_df, facts.join(lookup_df.drop("frequency"), "key", how).collect()
    )


def test_lookup_join_spreads_hot_keys_across_partitions(spark, facts, table):
    overrides = {BROADCAST_LIMIT_SETTING: 2000, "spark.sql.adaptive.enabled": False}
    with settings(spark, overrides):
        joined_df = lookup_join(facts, table, ["key"], "left", row_id=["id"])
        partition_sizes = (
            joined_df.groupBy(spark_partition_id()).agg(count_distinct("id")).collect()
        )
    assert max(n for _, n in partition_sizes) < N_FACTS / 6


def test_tiled_join_matches_plain_join(spark):
    left_df = spark.range(1500).selectExpr(
        "id as a", "nullif(if(id < 900, 0, id % 40), 3) as key"
    )
    right_df = spark.range(600).selectExpr(
        "id as b", "nullif(if(id < 300, 0, id % 50), 3) as key"
    )
    tiled_df = tiled_join(left_df, right_df, ["key"], "a", "b")
    plain_df = left_df.join(right_df, "key")
    assert tiled_df.exceptAll(plain_df).union(plain_df.exceptAll(tiled_df)).isEmpty()


def test_broadcast_size_includes_map_entries(spark):
    maps_df = spark.range(1000).selectExpr(
        "map_from_arrays(sequence(1, 500), sequence(1, 500)) as m"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: 1_000_000}):
        assert not fits_broadcast(maps_df)
        assert fits_broadcast(maps_df.limit(5))


def test_broadcast_size_is_measured_uncompressed(spark):
    compressible_df = materialize(
        spark.range(1000).selectExpr("array(repeat('x', 5000)) as words")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: 1_000_000}):
        assert not fits_broadcast(compressible_df)
        assert fits_broadcast(compressible_df.limit(5))
