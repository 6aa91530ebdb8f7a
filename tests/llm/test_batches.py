from __future__ import annotations

import pyarrow as pa
import pytest

from cohortlab.llm.batches import BATCH_BYTES, BATCH_BYTES_SETTING, use_small_batches
from tests.support import settings


@pytest.mark.parametrize("chosen", [None, 3 * BATCH_BYTES])
def test_uses_small_arrow_batches_unless_size_is_configured(spark, chosen):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(1000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) as text"
    )
    with settings(spark, {BATCH_BYTES_SETTING: chosen or 1}):
        if chosen is None:
            spark.conf.unset(BATCH_BYTES_SETTING)
        use_small_batches(spark)
        (max_batch_bytes,) = max(
            texts.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
    assert max_batch_bytes == pytest.approx(chosen or BATCH_BYTES, rel=0.05)
