from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlab.llm import key_routes
from cohortlab.llm.documents import select_id_and_text
from cohortlab.llm.key_codec import pack, pack_sorted, unpack, unpack_sorted
from cohortlab.llm.key_routes import MAX_FAN_OUT, RoutingHop
from cohortlab.llm.key_table import (
    SHARD_TEXT_SETTING,
    TABLE_LIMIT_SETTING,
    broadcast_in_bundles,
    assign_blocks,
)
from cohortlab.llm.language_model import LanguageModel
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, settings


@pytest.mark.parametrize("hot", [(7, "la " * 100), (None, "la " * 100), (None, None)])
def test_duplicate_rows_are_distributed_across_blocks(spark, hot):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 40)) for doc_id in range(2000)] + [hot] * 1000
    blocks = assign_blocks(select_id_and_text(documents(spark, rows)), 20_000)
    assigned_rows = blocks.collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert max(Counter(row.block for row in assigned_rows).values()) < 250
    assert Counter(blocks.collect()) == Counter(assigned_rows)


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    sorted_numbers = sorted(numbers)
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers
    assert (
        unpack_sorted(pack_sorted(np.array(sorted_numbers, np.uint64))).tolist()
        == sorted_numbers
    )


def test_bundles_contain_each_shard_exactly_once(spark):
    shards = spark.range(7).selectExpr(
        "id as shard",
        "array(rpad(binary(char(id)), 8, x'00')) as arrays",
        "8L as n_bytes",
    )
    bundles = [bundle.value for bundle in broadcast_in_bundles(shards, size=24)]
    assert list(map(len, bundles)) == [3, 3, 1]
    values_by_shard = {
        shard: array.tolist() for bundle in bundles for shard, (array,) in bundle
    }
    assert values_by_shard == {shard: [shard] for shard in range(7)}


@pytest.mark.parametrize("n_shards", [1, 256, 257, 60_000, 6_000_000])
def test_fan_out_is_bounded_for_any_shard_count(n_shards):
    rng = np.random.default_rng(0)
    hop = RoutingHop.first(n_shards)
    max_key = 2**64 - 1
    while hop:
        keys = np.sort(rng.integers(max_key, size=300_000, dtype=np.uint64))
        assert len(hop.send(0, keys)) <= MAX_FAN_OUT
        (_, first_range), *_ = hop.ranges(keys)
        hop, max_key = hop.onward, keys[first_range][-1]
    assert len(RoutingHop(n_shards).ranges(keys[first_range])) == 1


def test_multi_hop_routing_returns_same_rows(spark, monkeypatch):
    rng = random.Random(1)
    docs = documents(
        spark, [(None, None), *((i, generate_text(rng, i)) for i in range(150))]
    )
    training = docs.where("doc_id % 3 > 0")
    expected = LanguageModel.fit(training).score(docs).collect()
    monkeypatch.setattr(key_routes, "MAX_FAN_OUT", 3)
    with settings(spark, {SHARD_TEXT_SETTING: 4000, TABLE_LIMIT_SETTING: -1}):
        model = LanguageModel.fit(training)
        assert RoutingHop.first(model.table.n_shards).onward.onward
        assert_rows(model.score(docs).drop("score"), [row[:-1] for row in expected])
        with settings(spark, {TABLE_LIMIT_SETTING: 2**30}):
            broadcast_scores = model.score(docs).collect()
        assert_rows(model.score(docs), broadcast_scores)
