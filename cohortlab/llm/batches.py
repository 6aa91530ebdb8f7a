"""Helpers for processing a DataFrame's Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from cohortlab.llm.words import iter_text_slices

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
_CHUNK_VALUES = 2048
_FAN_IN = 1024
_PARTIAL_SUMS = "chunk int, source int, total binary"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 2 MiB, unless a limit is already configured.

    Text data quickly reaches Spark's default of 64 MiB. Each running task then holds several times
    that off-heap, in the JVM and its Python worker, even though texts are processed in slices.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def per_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF on slices of about 1 MB, without splitting any text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)(text)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return np.asarray(combined.flatten(), dtype=dtype).reshape(len(combined), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``df`` into an array of ``shape``, updated in place by ``accumulate(total, batch)``.

    Each task sums its own partition. The partial sums are chunked and merged in two stages, in
    partition order, so no single task receives them all and the driver collects only one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        chunks = np.split(
            total.ravel(), range(_CHUNK_VALUES, total.size, _CHUNK_VALUES)
        )
        nonzero_chunks = {
            chunk_id: chunk for chunk_id, chunk in enumerate(chunks) if chunk.any()
        }
        yield _build_partial_sums_batch(nonzero_chunks, TaskContext.get().partitionId())

    def merge_sums(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(buf)
            for buf in partials.sort_by("source")["total"].to_pylist()
        )
        chunk_id = partials["chunk"][0].as_py()
        source_id = partials["source"][0].as_py()
        return pa.table(
            _build_partial_sums_batch({chunk_id: total}, source_id // _FAN_IN)
        )

    partials_df = df.mapInArrow(sum_partition, _PARTIAL_SUMS)
    by_group = partials_df.withColumn("group", expr(f"source div {_FAN_IN}")).groupBy(
        "chunk", "group"
    )
    by_chunk = by_group.applyInArrow(merge_sums, _PARTIAL_SUMS).groupBy("chunk")
    total = np.zeros(shape)
    for chunk_id, _, buf in by_chunk.applyInArrow(merge_sums, _PARTIAL_SUMS).collect():
        total.ravel()[chunk_id * _CHUNK_VALUES : (chunk_id + 1) * _CHUNK_VALUES] = (
            np.frombuffer(buf)
        )
    return total


def _build_partial_sums_batch(
    chunks: dict[int, np.ndarray], source_id: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "chunk": pa.array(list(chunks), pa.int32()),
            "source": pa.array([source_id] * len(chunks), pa.int32()),
            "total": pa.array(
                [chunk.tobytes() for chunk in chunks.values()], pa.binary()
            ),
        }
    )
