"""Window functions over ordered groups of any size.

A plain window sends a whole group to one task. Here the rows are range-partitioned into slices at
sampled ``(keys, order)`` boundaries and each slice is windowed independently. Only groups that span
a boundary are split, so one small value per boundary is enough to combine the results exactly. A
row's slice depends only on its own values, so task retries are deterministic.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.operators.joins import get_shuffle_partitions
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import typed_literal

TASK_ROWS_SETTING = "spark.cohortlab.rowsPerTask"
DEFAULT_TASK_ROWS = 2_000_000
_MIN_TASK_ROWS = 500
_SAMPLES_PER_SLICE = 32
_SAMPLES_PER_TASK = 1_000_000
# ``monotonically_increasing_id`` stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def fits_one_task(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a group of ``n_rows`` rows is small enough to sort in a single task."""
    return n_rows <= get_max_task_rows(spark)


def with_bucket(
    df: DataFrame,
    output_column: str,
    value: Column,
    edges: Sequence,
    edge_type: DataType,
) -> DataFrame:
    """Add a bucket index column: the number of sorted ``edges`` less than or equal to ``value``.

    This is a binary search with one projection per level, so it stays in generated code.
    """
    bucket = lit(0)
    for level in reversed(range(len(edges).bit_length())):
        pivots = typed_literal(
            edges[2**level - 1 :: 2 ** (level + 1)], ArrayType(edge_type)
        )
        in_upper_half = coalesce((get(pivots, bucket) <= value).cast("int"), lit(0))
        df = df.withColumn(output_column, shiftleft(bucket, 1) + in_upper_half)
        bucket = col(output_column)
    return df.withColumn(output_column, with_pushdown_barrier(bucket))


class OrderedGroups:
    """Window functions over ``df``, grouped by ``keys`` (if any) and sorted by ``order_by``.

    The methods return columns to select from ``self.rows``. Key and sort columns must be short
    strings or numbers, and ``order_by`` must be unique within a group. ``df`` is read several
    times, so it should be materialized. Pass ``sliced=False`` if every group is known to be small.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sliced: bool = True,
    ):
        self._keys = list(keys)
        self._place = struct(*keys, *order_by)
        n_rows = df.count() if sliced else 0
        self._cuts = self._sample_cuts(df, n_rows) if n_rows > 1 else []
        if self._cuts:
            sort_key_type = df.select(*keys, *order_by).schema
            self._cut_array = typed_literal(self._cuts, ArrayType(sort_key_type))
            df = with_bucket(df, "_slice", self._place, self._cuts, sort_key_type)
        self.rows = self._unshuffled = df
        if self._cuts and not fits_one_task(df.sparkSession, n_rows):
            # Use one task per slice, unless the slices are too small to justify the overhead.
            n_tasks = min(len(self._cuts), n_rows // _MIN_TASK_ROWS) + 1
            self.rows = df.repartitionById(n_tasks, "_slice")
        partition_keys = [*keys, "_slice"] if self._cuts else self._keys
        self._window = Window.partitionBy(*partition_keys).orderBy(*order_by)

    def row_number(self) -> Column:
        """Return the 1-based row number within the group."""
        slice_row_number = F.row_number().over(self._window).cast("bigint")
        return (slice_row_number + self._carried(lit(1))).alias("row_number")

    def running_total(self, value: Column) -> Column:
        """Return the inclusive cumulative sum of a non-null integer ``value`` within the group."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (F.sum(value).over(running_window) + self._carried(value)).alias(
            "running_total"
        )

    def next_row(self) -> Column:
        """Return the next row's key and sort columns as a struct, or null for a group's last row."""
        next_key = lead(self._place).over(self._window)
        if self._cuts:
            # Each boundary is also the first row of the next slice.
            upper_bound = get(self._cut_array, "_slice")
            next_key = coalesce(
                next_key, when(self._in_own_group(upper_bound), upper_bound)
            )
        return next_key.alias("next_row")

    def _sample_cuts(self, df: DataFrame, n_rows: int) -> list[dict]:
        """Sample slice boundaries, targeting half the task row limit to allow for sampling error."""
        spark = df.sparkSession
        n_slices = max(
            8 * get_shuffle_partitions(spark), 2 * n_rows // get_max_task_rows(spark)
        )
        n_samples = min(n_rows, n_slices * _SAMPLES_PER_SLICE)
        stride = max(1, n_samples // n_slices)
        sample_df = df.sample(n_samples / n_rows, seed=0).select(
            self._place.alias("place")
        )
        partitioned_df = sample_df.repartitionByRange(
            n_samples // _SAMPLES_PER_TASK + 1, "place"
        )
        numbered_df = partitioned_df.sortWithinPartitions("place").withColumn(
            "number", monotonically_increasing_id()
        )
        boundaries = numbered_df.where(f"number > 0 and number % {stride} = 0")
        return json.loads(
            boundaries.agg(to_json(sort_array(collect_list("place")))).first()[0]
        )

    def _in_own_group(self, boundary: Column) -> Column:
        """Return whether ``boundary`` is non-null and has the current row's group keys."""
        is_same_group = boundary.isNotNull()
        for key in self._keys:
            is_same_group &= boundary[key].eqNullSafe(col(key))
        return is_same_group

    def _carried(self, value: Column) -> Column:
        """Return the sum of ``value`` for the current row's group across all earlier slices."""
        if not self._cuts:
            return lit(0)
        tail_df = self._unshuffled.where(
            self._in_own_group(get(self._cut_array, "_slice"))
        )
        tail_sums = dict(tail_df.groupBy("_slice").agg(F.sum(value)).collect())
        offsets, total, previous_group = [], 0, None
        for index, boundary in enumerate(self._cuts):
            group = [boundary.get(key) for key in self._keys]
            total = tail_sums.get(index, 0) + (total if group == previous_group else 0)
            previous_group = group
            offsets.append(total)
        previous_slice = col("_slice") - 1
        offset = get(typed_literal(offsets, "array<bigint>"), previous_slice)
        return when(
            self._in_own_group(get(self._cut_array, previous_slice)), offset
        ).otherwise(0)


def with_row_number(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per group, sorted by ``order_by`` and starting at ``first``."""
    groups = OrderedGroups(materialize(df), keys, order_by)
    return groups.rows.select(
        *df.columns, (groups.row_number() + (first - 1)).alias(output_column)
    )


def number_sorted_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Prepend a 1-based row number column to a DataFrame that is already sorted."""
    materialized_df = materialize(
        df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS)
    row_index = col("_place") % 2**_ROW_BITS
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = typed_literal(
        list(accumulate(preceding_sizes, initial=1)), "array<bigint>"
    )
    return materialized_df.select(
        (offsets[partition_id] + row_index).alias(output_column), *df.columns
    )
