"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

Spark deduplicates the vectors and sums their centred outer products. Only that square matrix is
collected, for ``spectrum`` to extract the leading eigenpairs. A further pass measures how close the
whitened covariance is to the identity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
)
from pyspark.sql.types import IntegralType

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.llm.batches import to_list_array, to_matrix, sum_over_partitions
from cohortlab.llm.spectrum import leading_eigenpairs
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import collect_at_most, typed_literal, create_small_df

MAX_DIMENSIONS = 4096
_MAX_ENTRY = 2**62


class Centre(NamedTuple):
    """The mean of ``n`` vectors, stored as ``origin + remainder / n`` so it is exact for integers.

    Subtracting the origin first avoids precision loss, even for vectors far from 0.
    """

    n: int
    origin: np.ndarray
    remainder: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> Centre:
        is_integral = _get_element_type(vectors) == "bigint"
        total = F.sum(col("col").cast("decimal(28, 0)" if is_integral else "double"))
        sums = (
            vectors.select(posexplode("embedding"))
            .groupBy("pos")
            .agg(count("*"), total)
        )
        _, (n, *_), totals = zip(
            *sorted(collect_at_most(sums, MAX_DIMENSIONS, "dimensions"))
        )
        parts = [
            divmod(int(total), n) if is_integral else (total / n, 0.0)
            for total in totals
        ]
        return cls(n, *np.array(parts).T)

    def subtract_from(self, embeddings: pa.Array) -> np.ndarray:
        return (
            to_matrix(embeddings, self.origin.dtype) - self.origin
        ) - self.remainder / self.n

    def deviation(self, embedding: Column | str = "embedding") -> Column:
        """Return the squared distance from the mean, scaled by ``n ** 2``.

        For integer vectors the result is exact, or null on 64-bit overflow.
        """
        dtype = "bigint" if self.origin.dtype == np.int64 else "double"
        origin, remainder = (
            typed_literal(part.tolist(), f"array<{dtype}>") for part in self[1:]
        )

        def scaled_diff(value: Column, i: Column) -> Column:
            return try_subtract(
                try_multiply(value - origin[i], lit(self.n)), remainder[i]
            )

        def add_square(acc: Column, diff: Column) -> Column:
            return try_add(acc, try_multiply(diff, diff))

        return aggregate(
            F.transform(embedding, scaled_diff), lit(0).cast(dtype), add_square
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA model with unit-norm ``components``, one per row, by descending variance."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int) -> WhiteningModel:
        """Fit on the ``embedding`` column using the population covariance (divisor ``n``).

        ``vectors`` must be materialized and non-empty, with valid embeddings of equal length.
        """
        centre = Centre.of(vectors)
        covariance = _covariance(vectors, centre.subtract_from, len(centre.origin))
        variances, components = leading_eigenpairs(covariance, n_components)
        return cls(centre, components, variances, covariance.trace())

    def transform(self, embedding: Column | str = "embedding") -> Column:
        """Return the whitened coordinates of a valid vector of the fitted length."""

        def whiten_batch(embeddings: pa.Array) -> pa.Array:
            return to_list_array(self._whitened(embeddings))

        return arrow_udf(whiten_batch, "array<double>")(embedding)

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the max absolute difference between the whitened covariance and the identity."""
        n_dims = len(self.components)
        return float(
            np.abs(_covariance(vectors, self._whitened, n_dims) - np.eye(n_dims)).max()
        )

    def _whitened(self, embeddings: pa.Array) -> np.ndarray:
        return (
            self.centre.subtract_from(embeddings)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def whiten(vectors: DataFrame, n_components: int = 16) -> DataFrame:
    """Fit a model on the distinct vectors in ``(vec_id, embedding)`` and whiten all rows.

    Returns one row per vector and 1-based ``component``, with the ``whitened`` coordinate and the
    ``explained`` variance ratio. Each row also has the distinct vector count ``n``, the vector's
    ``Centre.deviation`` and the model's ``identity_error``.

    A vector is dropped if it is null or empty, or has an element that is null, non-finite or at
    least ``2 ** 62`` in magnitude. A separate model is fitted for each vector length. Zero-variance
    components cannot be scaled and are omitted, so empty input or a single vector produces no rows.
    Ids are passed through, even if null or duplicated, and other columns are ignored.
    """
    dtype = _get_element_type(vectors)
    embedding = with_pushdown_barrier(col("embedding").cast(f"array<{dtype}>")).alias(
        "embedding"
    )
    in_range = f"forall(embedding, x -> x > -{_MAX_ENTRY} and x < {_MAX_ENTRY})"
    valid_df = vectors.select(col("vec_id").cast("bigint"), embedding).where(in_range)
    distinct_df = materialize(
        valid_df.select("embedding").where("size(embedding) > 0").distinct()
    )
    lengths = distinct_df.select(size("embedding")).distinct()
    result = create_small_df(
        vectors.sparkSession,
        [],
        f"vec_id bigint, component int, n bigint, deviation {dtype}, whitened double, "
        "explained double, identity_error double",
    )
    for (length,) in collect_at_most(lengths, MAX_DIMENSIONS, "vector lengths"):
        train_df, input_df = (
            df.where(size("embedding") == length) for df in (distinct_df, valid_df)
        )
        model = WhiteningModel.fit(train_df, n_components)
        if len(model.components):
            result = result.union(
                _explode_components(input_df, model, model.identity_error(train_df))
            )
    return result


def _explode_components(
    df: DataFrame, model: WhiteningModel, identity_error: float
) -> DataFrame:
    variance_ratios = typed_literal(
        (model.variances / model.total_variance).tolist(), "array<double>"
    )
    deviation = model.centre.deviation()
    coordinates = model.transform()
    projected = df.select(
        "vec_id", deviation.alias("deviation"), coordinates.alias("coordinates")
    )
    return projected.select("*", posexplode("coordinates")).select(
        "vec_id",
        col("pos") + 1,
        lit(model.centre.n),
        "deviation",
        "col",
        variance_ratios[col("pos")],
        lit(identity_error),
    )


def _get_element_type(vectors: DataFrame) -> str:
    element_type = vectors.schema["embedding"].dataType.elementType
    return "bigint" if isinstance(element_type, IntegralType) else "double"


def _covariance(
    vectors: DataFrame, centre_fn: Callable[[pa.Array], np.ndarray], n_dims: int
) -> np.ndarray:
    """Compute the covariance, centring first and removing any residual mean left by rounding."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented = np.column_stack(
            [centre_fn(batch["embedding"]), np.ones(len(batch))]
        )
        acc += augmented.T @ augmented

    sums = sum_over_partitions(
        vectors.select("embedding"), accumulate, (n_dims + 1, n_dims + 1)
    )
    means = sums / sums[-1, -1]
    return means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
