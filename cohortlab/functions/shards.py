"""Sharding for two-stage aggregation of per-task summaries.

A very large input has too many splits for a single task to merge all of their sketches. Grouping
by shard first still produces one summary per task, but distributes the merge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, spark_partition_id

N_SHARDS = 64


def task_shard() -> Column:
    """Return a shard ID derived from the row's partition ID.

    Use it only as a grouping key for partial aggregates that are merged afterwards.
    """
    return pmod(spark_partition_id(), lit(N_SHARDS))
