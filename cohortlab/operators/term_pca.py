"""Truncated PCA of a document-term matrix whose covariance matrix is too large to materialize.

The covariance is only applied to a small block of probe vectors. Texts are stored in row blocks,
keyed by ``slab``. Each row block is joined to the probe entries for its terms, and the partial
products are summed by term. These products drive a restarted block Krylov iteration whose vectors
stay in a DataFrame with one row per term. Only their small Gram matrix is collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, get, inline, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlab.functions.numbers import to_sql_double
from cohortlab.functions.text import bag_of_words
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import typed_literal, create_small_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OVERSAMPLING_VECTORS = 9
_MIN_PASSES = 4
_RANK_CUTOFF = 1e-10
_GRAM_PRECISION = 1e-7
_SPECTRUM_SCHEMA = "component int, eigenvalue double, variance_share double"
_LOADINGS_SCHEMA = "term string, component int, loading double"
_SLAB_CELLS = 2**22
_SLAB_TERMS = 2**18
_TEXTS_PER_PRODUCT = 8192
_BLOCK_SCHEMA = pa.schema(
    {
        "slab": pa.int64(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "place": pa.int32(),
        "term": pa.string(),
    }
)


@dataclass(frozen=True)
class TermComponents:
    """PCA result: ``spectrum`` has a row per component, ``loadings`` one per component and term."""

    spectrum: DataFrame
    loadings: DataFrame


def fit_term_components(
    texts: DataFrame,
    id_column: str,
    n_components: int = 3,
    tolerance: float = 2e-4,
    max_passes: int = 200,
) -> TermComponents:
    """Fit PCA, iterating until each eigenvalue's estimated relative error is below ``tolerance``.

    A small residual only shows that an estimate is close to some eigenvalue. To find the largest
    ones, the solver starts from dense random vectors and runs a minimum number of passes. It stops
    once the leading eigenvalues are stable and no oversampling vector could yield a larger one.

    The result is empty if there are fewer than two texts or all texts have the same term counts.
    """
    spark = texts.sparkSession
    matrix = _CountMatrix(texts, id_column)
    if not matrix.total_variance:
        return TermComponents(
            create_small_df(spark, [], _SPECTRUM_SCHEMA),
            create_small_df(spark, [], _LOADINGS_SCHEMA),
        )

    block_size = n_components + _OVERSAMPLING_VECTORS
    vectors_df, offsets = matrix.starting_probes(block_size)
    n_retained, previous_eigenvalues = 0, None
    for n_passes in range(1, max_passes + 1):
        vectors_df = materialize(matrix.with_images(vectors_df, offsets))
        solver = _RayleighRitzSolver(
            _compute_gram_matrix(vectors_df), n_retained, len(offsets), block_size
        )
        if solver.is_exhausted() or (
            n_passes >= _MIN_PASSES
            and solver.has_converged(n_components, tolerance, previous_eigenvalues)
        ):
            break
        previous_eigenvalues = solver.values
        retained, probes = solver.next_vectors()
        n_retained = (retained.shape[1] - 1) // 2
        offsets = solver.gram[0] @ probes
        vectors_df = vectors_df.select(
            "term",
            _multiply_row(retained).alias("kept"),
            _multiply_row(probes).alias("probes"),
        )
    else:
        raise RuntimeError(f"the components did not converge in {max_passes} passes")

    eigenvalues = solver.values[:n_components]
    eigenvalues = np.where(eigenvalues < _RANK_CUTOFF * eigenvalues[0], 0, eigenvalues)
    spectrum = [
        (i, value, value / matrix.total_variance)
        for i, value in enumerate(eigenvalues, 1)
    ]
    loadings = _normalize_loadings(vectors_df, solver.vectors[:, :n_components])
    return TermComponents(create_small_df(spark, spectrum, _SPECTRUM_SCHEMA), loadings)


class _CountMatrix:
    """A document-term matrix materialized as bags of words, with per-term mean and variance."""

    def __init__(self, texts: DataFrame, id_column: str):
        self._bags = materialize(
            texts.select(col(id_column).alias("text_id"), bag_of_words().alias("bag"))
        )
        self._n = n = self._bags.count()
        # Integer arithmetic keeps the variance of a constant column at exactly 0.
        variance_numerator = (
            f"{n}BD * sum(n * n) - cast(sum(n) as decimal(19)) * sum(n)"
        )
        self._columns = materialize(
            self._bags.select(inline("bag"))
            .groupBy("term")
            .agg(
                expr(f"try_divide(sum(n), {n}L) as mean"),
                expr(
                    f"try_divide(double({variance_numerator}), {to_sql_double(n * (n - 1))}) as variance"
                ),
            )
        )
        (self.total_variance,) = self._columns.agg(F.sum("variance")).collect()[0]
        non_empty_bags = self._bags.where("size(bag) > 0").select("bag.term", "bag.n")
        row_blocks = materialize(
            non_empty_bags.mapInArrow(
                _split_into_blocks, from_arrow_schema(_BLOCK_SCHEMA)
            )
        )
        self._slab_texts = row_blocks.where("place is null").select(
            "slab", "places", "counts"
        )
        self._slab_terms = row_blocks.selectExpr(
            "slab as term_slab", "place", "term"
        ).dropna()

    def starting_probes(self, width: int) -> tuple[DataFrame, np.ndarray]:
        """Return the initial probe vectors and their inner products with the column means.

        Probes are dense, pseudo-random and scaled by each term's standard deviation, so they
        overlap with every component. The first is all positive, as the leading component often is.
        """
        noise_exprs = (
            f"xxhash64({i}, term) / {2**63}D + {int(i == 0)}" for i in range(width)
        )
        probes = [f"sqrt(variance) * ({noise})" for noise in noise_exprs]
        vectors_df = self._columns.selectExpr(
            "term", "array(mean) as kept", f"array({', '.join(probes)}) as probes"
        )
        offsets = vectors_df.selectExpr(
            *(f"sum(kept[0] * probes[{i}])" for i in range(len(probes)))
        )
        return vectors_df, np.array(offsets.collect()[0])

    def with_images(self, vectors_df: DataFrame, offsets: np.ndarray) -> DataFrame:
        """Multiply the probes by the covariance matrix and return ``(term, row)``.

        ``row`` concatenates ``kept``, ``probes`` and the resulting products (the probes' images).
        """
        probe_indices, n = range(len(offsets)), self._n
        # Spark underestimates the size of array columns; the merge hints prevent a broadcast join.
        probes = self._slab_terms.join(
            vectors_df.select("term", "probes").hint("merge"), "term"
        )
        product_fields = ", ".join(f"v{i} double" for i in probe_indices)
        term_products = (
            self._slab_texts.groupBy("slab")
            .cogroup(probes.groupBy("term_slab"))
            .applyInArrow(_compute_block_products, f"term string, {product_fields}")
            .groupBy("term")
            .agg(*(expr(f"sum(v{i}) as v{i}") for i in probe_indices))
        )
        images = (
            f"(v{i} - {n}L * kept[0] * offsets[{i}]) / {n - 1}L" for i in probe_indices
        )
        return (
            vectors_df.join(term_products.hint("merge"), "term")
            .withColumn("offsets", typed_literal(offsets.tolist(), "array<double>"))
            .selectExpr(
                "term", f"concat(kept, probes, array({', '.join(images)})) as row"
            )
        )


class _RayleighRitzSolver:
    """Rayleigh-Ritz approximation of the eigenpairs within the current subspace.

    Each term's ``row`` holds its mean, the retained vectors, their images under the covariance,
    the new probes and their images. Vectors are represented here as coefficients of those columns.
    """

    def __init__(self, gram: np.ndarray, n_retained: int, n_probes: int, block: int):
        self.gram, self._block = gram, block
        bounds = np.cumsum([1, n_retained, n_retained, n_probes])
        self._mean, retained, retained_images, probes, probe_images = np.hsplit(
            np.eye(len(gram)), bounds
        )
        basis = np.hstack([retained, probes])
        images = np.hstack([retained_images, probe_images])

        whitening = self._orthonormalizer(basis)
        projected = (basis @ whitening).T @ gram @ (images @ whitening)
        eigenvalues, rotation = np.linalg.eigh((projected + projected.T) / 2)
        ritz_coeffs = (whitening @ rotation)[:, ::-1]
        self.values = eigenvalues[::-1]
        self.vectors = basis @ ritz_coeffs
        self._images = images @ ritz_coeffs

        self._residuals = self._images - self.vectors * self.values
        noise_floor = _GRAM_PRECISION * np.sqrt(np.diag(gram)) @ np.abs(self._residuals)
        norms = self._norms(self._residuals)
        self._errors = np.where(
            norms > np.maximum(noise_floor, _RANK_CUTOFF * self.values[0]), norms, 0
        )

    def is_exhausted(self) -> bool:
        """Return whether the subspace is invariant under the covariance, making estimates exact."""
        return not self._errors.any()

    def has_converged(
        self, n_components: int, tolerance: float, previous_values: np.ndarray
    ) -> bool:
        """Return whether the leading eigenvalues have converged.

        They must be accurate, stable since the previous pass, and no smaller than the upper bound
        of any oversampling eigenvalue. An eigenvalue's error is bounded by its residual norm, or by
        the square of that norm divided by the spectral gap.
        """
        values = self.values[:n_components]
        errors = self._errors[:n_components]
        max_errors = tolerance * np.abs(values) + _RANK_CUTOFF * values[0]
        trailing_bound = (self.values + self._errors)[n_components : self._block].max(
            initial=0
        )
        is_accurate = (errors <= max_errors) | (
            errors**2 <= max_errors * (values - trailing_bound)
        )
        is_stable = len(previous_values) >= len(values) and all(
            values - previous_values[: len(values)] <= max_errors
        )
        return (
            is_accurate.all()
            and is_stable
            and trailing_bound <= values[-1] + max_errors[-1]
        )

    def next_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns to retain (mean, top Ritz vectors, their images) and new probes."""
        max_retained = 2 * self._block
        retained = np.hstack(
            [self._mean, self.vectors[:, :max_retained], self._images[:, :max_retained]]
        )
        unconverged_residuals = self._residuals[:, self._errors > 0][:, : self._block]
        return retained, unconverged_residuals @ self._orthonormalizer(
            unconverged_residuals
        )

    def _norms(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(np.einsum("ij,ij->j", vectors, self.gram @ vectors), 0)
        )

    def _orthonormalizer(self, vectors: np.ndarray) -> np.ndarray:
        """Return the matrix that transforms ``vectors`` into an orthonormal basis of their span."""
        norms = self._norms(vectors)
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            (vectors * scale).T @ self.gram @ (vectors * scale)
        )
        is_independent = eigenvalues > _RANK_CUTOFF * eigenvalues[-1]
        return (
            scale[:, None]
            * eigenvectors[:, is_independent]
            / np.sqrt(eigenvalues[is_independent])
        )


def _as_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _split_into_blocks(bags: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's texts into dictionary-encoded row blocks.

    A block ends with the batch that reaches its limit on non-zero entries or distinct terms. It has
    one row per text, holding term indices (``places``) and ``counts``, and one dictionary row per
    term, holding that term's index (``place``).
    """

    def build_batch(block_id: int, n_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in _BLOCK_SCHEMA
        }
        return pa.record_batch(
            {**null_columns, **columns, "slab": np.full(n_rows, block_id)}
        ).cast(_BLOCK_SCHEMA)

    for block_id, first_batch in enumerate(bags, TaskContext.get().partitionId() << 32):
        terms = first_batch["term"].flatten()[:0]
        n_nonzero = 0
        for batch in chain([first_batch], bags):
            # Dictionary indices follow first appearance, so existing terms keep their indices.
            encoded = pa.concat_arrays(
                [terms, batch["term"].flatten()]
            ).dictionary_encode()
            offsets = np.cumsum([0, *pc.list_value_length(batch["term"]).to_numpy()])
            term_indices = pa.ListArray.from_arrays(
                offsets, encoded.indices[len(terms) :]
            )
            yield build_batch(
                block_id, len(batch), places=term_indices, counts=batch["n"]
            )
            terms = encoded.dictionary
            n_nonzero = n_nonzero + offsets[-1]
            if n_nonzero >= _SLAB_CELLS or len(terms) >= _SLAB_TERMS:
                break
        yield build_batch(block_id, len(terms), place=np.arange(len(terms)), term=terms)


def _compute_block_products(texts: pa.Table, terms: pa.Table) -> pa.Table:
    """Compute ``X.T @ X @ probes`` for one row block's count matrix ``X``, one row per term."""
    terms = terms.sort_by("place")
    probes = _as_matrix(terms["probes"].combine_chunks()).T
    products = np.zeros(probes.shape)
    for batch in texts.to_batches(_TEXTS_PER_PRODUCT):
        text_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["places"])
        )
        term_indices = np.asarray(batch["places"].flatten(), np.intp)
        counts = np.asarray(batch["counts"].flatten(), float)
        for probe, product in zip(probes, products):
            scores = np.bincount(text_indices, counts * probe[term_indices])
            product += np.bincount(
                term_indices, counts * scores[text_indices], len(terms)
            )
    return pa.table(
        {"term": terms["term"], **{f"v{i}": sums for i, sums in enumerate(products)}}
    )


def _compute_gram_matrix(vectors_df: DataFrame) -> np.ndarray:
    """Compute the pairwise inner products of the columns of ``row`` over all terms."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (_as_matrix(batch["row"]) for batch in batches if batch.num_rows)
        products = np.ravel(sum((block.T @ block for block in blocks), 0.0))
        yield pa.record_batch([np.arange(len(products)), products], ["cell", "product"])

    partial_grams = vectors_df.select("row").mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    entries = (
        partial_grams.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    return entries["product"].to_numpy().reshape(math.isqrt(len(entries)), -1)


def _multiply_row(coefficients: np.ndarray) -> Column:
    """Multiply the ``row`` column by a small coefficient matrix."""

    @arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        product = _as_matrix(rows) @ coefficients
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * product.shape[1]
        return pa.ListArray.from_arrays(offsets, product.ravel())

    return multiply("row")


def _normalize_loadings(vectors_df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Return unit-norm loadings, signed so each component's largest in magnitude is positive."""
    loadings = materialize(
        vectors_df.select("term", _multiply_row(coefficients).alias("loadings"))
    )
    signs = loadings.selectExpr(
        *(
            f"sign(max_by(loadings[{i}], abs(loadings[{i}])))"
            for i in range(coefficients.shape[1])
        )
    )
    sign = get(typed_literal(list(signs.collect()[0]), "array<double>"), "pos")
    return loadings.select(
        "term", posexplode("loadings").alias("pos", "loading")
    ).select(
        "term",
        (col("pos") + 1).alias("component"),
        (col("loading") * sign).alias("loading"),
    )
