"""Single-pass, mergeable means and covariances of numeric vectors.

A set of vectors is summarised by its count ``n``, its ``mean`` and its ``scatter`` matrix, the sum
of the outer products of the deviations from the mean. These summaries merge exactly (Chan, Golub
and LeVeque, 1979) and, unlike raw sums of products, are numerically stable far from the origin.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.shards import N_SHARDS, task_shard
from cohortlab.sources.small import collect_at_most, create_small_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``scatter`` holds the upper triangle in row-major order, and is empty for a single vector.
SUMMARY_SCHEMA = "n bigint, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (upper triangle only) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, column: str, n_features: int) -> Moments:
        """Compute the moments of a column of finite vectors, merging per task, then per shard."""
        per_row = summaries(vectors.withColumn("shard", task_shard()), "shard", column)
        per_task = _merge_adjacent_moments(per_row, n_features)
        by_shard = per_task.repartition("shard").sortWithinPartitions("shard")
        return cls.from_table(_merge_adjacent_moments(by_shard, n_features), n_features)

    @classmethod
    def from_table(cls, moments_df: DataFrame, n_features: int) -> Moments:
        """Collect a small DataFrame of summaries and merge them on the driver."""
        zero_scatter = np.zeros(n_features * (n_features + 1) // 2)
        partials = [
            cls(row.n, np.array(row.mean), np.array(row.scatter or zero_scatter))
            for row in collect_at_most(moments_df, N_SHARDS, "summaries")
        ]
        return cls.pooled([cls(0, np.zeros(n_features), zero_scatter), *partials])

    @classmethod
    def pooled(cls, partials: Sequence[Moments]) -> Moments:
        """Merge partial summaries into a single summary of all their vectors."""
        non_empty = [partial for partial in partials if partial.n]
        if not non_empty:
            return partials[0]
        counts = np.array([partial.n for partial in non_empty])
        (n,), (mean,), (between_scatter,) = _merge_means(
            counts, np.array([p.mean for p in non_empty]), [0]
        )
        return cls(
            int(n),
            mean,
            between_scatter + sum(partial.scatter for partial in non_empty),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        row = (self.n, self.mean.tolist(), self.scatter.tolist())
        return create_small_df(spark, [row], SUMMARY_SCHEMA)

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix (divisor ``n - 1``). Requires ``n >= 2``."""
        return _triangles_to_symmetric(self.scatter, len(self.mean)) / (self.n - 1)


def summaries(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """Convert each vector to a summary with ``n = 1``, retaining ``key``."""
    return vectors.selectExpr(
        key,
        "1L as n",
        f"cast(`{column}` as array<double>) as mean",
        "cast(array() as array<double>) as scatter",
    )


def merge_moments_by_key(
    df: DataFrame, key: str, n_features: int, at_least: int = 1
) -> DataFrame:
    """Merge summaries by non-null ``key``, pre-aggregating within each task before the shuffle.

    Keys with fewer than ``at_least`` summaries are left unmerged, since a few raw vectors take
    less space than their scatter matrix.
    """
    moments_df = df.select(key, "n", "mean", "scatter")
    per_task = _merge_adjacent_moments(
        moments_df.sortWithinPartitions(key), n_features, at_least
    )
    return _merge_adjacent_moments(
        per_task.repartition(key).sortWithinPartitions(key), n_features, at_least
    )


def compute_spectra(moments_df: DataFrame, n_features: int) -> DataFrame:
    """Return key, ``n``, top covariance eigenvalue and trace for each summary with ``n >= 2``."""

    def compute_batch_spectra(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scatter = _triangles_to_symmetric(
                _lists_to_matrix(batch["scatter"], n_features * (n_features + 1) // 2),
                n_features,
            )
            covariance = scatter / (batch["n"].to_numpy() - 1)[:, None, None]
            top_eigenvalue = np.linalg.eigvalsh(covariance)[:, -1]
            trace = np.einsum("kii->k", covariance)
            names = [batch.schema.names[0], "n", "top_variance", "total_variance"]
            yield pa.record_batch(
                [batch[0], batch["n"], pa.array(top_eigenvalue), pa.array(trace)], names
            )

    schema = f"{_key_field_ddl(moments_df)}, n bigint, top_variance double, total_variance double"
    return moments_df.where("n >= 2").mapInArrow(compute_batch_spectra, schema)


def _key_field_ddl(df: DataFrame) -> str:
    return " ".join(df.dtypes[0])


def _merge_adjacent_moments(
    moments_df: DataFrame, n_features: int, at_least: int = 1
) -> DataFrame:
    """Merge adjacent summaries that share a key (the first column).

    Only a batch's last summary is carried over to the next, so a key may have any number of rows.
    """

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in batches:
            if carryover is not None:
                batch = pa.concat_batches([carryover.cast(batch.schema), batch])
            if batch.num_rows:
                merged = _merge_batch(batch, n_features, at_least)
                carryover = merged.slice(merged.num_rows - 1)
                yield merged.slice(0, merged.num_rows - 1)
        if carryover is not None:
            yield carryover

    return moments_df.mapInArrow(
        merge_batches, f"{_key_field_ddl(moments_df)}, {SUMMARY_SCHEMA}"
    )


def _merge_batch(
    batch: pa.RecordBatch, n_features: int, at_least: int
) -> pa.RecordBatch:
    keys = batch[0]
    is_run_start = np.append(
        True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    )
    run_ids = np.cumsum(is_run_start) - 1
    is_group_start = is_run_start | (np.bincount(run_ids)[run_ids] < at_least)
    group_starts = np.flatnonzero(is_group_start)

    n, mean, scatter = _merge_means(
        batch["n"].to_numpy(), _lists_to_matrix(batch["mean"], n_features), group_starts
    )
    has_scatter = batch["n"].to_numpy() > 1
    group_ids = (np.cumsum(is_group_start) - 1)[has_scatter]
    np.add.at(scatter, group_ids, _lists_to_matrix(batch["scatter"], scatter.shape[1]))

    columns = [
        keys.take(group_starts),
        pa.array(n),
        _matrix_to_lists(mean, n > 0),
        _matrix_to_lists(scatter, n > 1),
    ]
    return pa.record_batch(columns, batch.schema.names)


def _merge_means(
    counts: np.ndarray, means: np.ndarray, group_starts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and between-summary scatter of each group of consecutive summaries."""
    group_lengths = np.diff(group_starts, append=len(counts))
    weights = counts[:, None]
    n = np.add.reduceat(counts, group_starts)
    # Subtract each group's first mean so that identical vectors have a scatter of exactly 0.
    offsets = means - np.repeat(means[group_starts], group_lengths, axis=0)
    mean_offsets = np.add.reduceat(offsets * weights, group_starts) / n[:, None]
    deviations = offsets - np.repeat(mean_offsets, group_lengths, axis=0)

    rows, columns = np.triu_indices(means.shape[1])
    scatter = np.zeros((len(n), len(rows)))
    for group_id in np.flatnonzero(group_lengths > 1):
        group_slice = slice(
            group_starts[group_id], group_starts[group_id] + group_lengths[group_id]
        )
        scatter[group_id] = (
            (deviations[group_slice] * weights[group_slice]).T @ deviations[group_slice]
        )[rows, columns]
    return n, means[group_starts] + mean_offsets, scatter


def _lists_to_matrix(list_array: pa.Array, n_columns: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-empty list."""
    return list_array.flatten().to_numpy().reshape(-1, n_columns)


def _matrix_to_lists(matrix: np.ndarray, row_mask: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with empty lists where ``row_mask`` is false."""
    offsets = pa.array(np.append(0, np.cumsum(row_mask)) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix[row_mask].ravel())


def _triangles_to_symmetric(triangles: np.ndarray, n_features: int) -> np.ndarray:
    rows, columns = np.triu_indices(n_features)
    matrices = np.zeros((*triangles.shape[:-1], n_features, n_features))
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices
