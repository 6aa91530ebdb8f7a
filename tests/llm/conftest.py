from __future__ import annotations

import pytest

from cohortlab.llm.key_table import SHARD_TEXT_SETTING, TABLE_LIMIT_SETTING
from cohortlab.operators.joins import BROADCAST_LIMIT_SETTING
from tests.support import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run the test with multi-shard tables, once with a broadcast plan and once with a shuffle."""
    limits = {SHARD_TEXT_SETTING: 50_000}
    if request.param == "shuffled":
        limits |= {TABLE_LIMIT_SETTING: -1, BROADCAST_LIMIT_SETTING: -1}
    with settings(spark, limits):
        yield
