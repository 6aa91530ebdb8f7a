"""Principal component analysis of a tall table of fixed-width vectors, using unscaled covariance.

Spark aggregates the table into its moments. Only the ``width`` by ``width`` covariance matrix is
decomposed on the driver, and the results are inlined as literals, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    forall,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from cohortlab.functions.numbers import (
    ZERO_TOLERANCE,
    to_sql_double,
    zero_if_negligible,
)
from cohortlab.operators.cohorts import join_roster
from cohortlab.operators.moments import (
    Moments,
    merge_moments_by_key,
    compute_spectra,
    summaries,
)
from cohortlab.sources.small import typed_literal, create_small_df

_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorColumn:
    """An array column that should hold exactly ``width`` finite numbers per row."""

    column: str
    width: int

    def defect(self) -> Column:
        """Return the reason the row's vector is invalid, or null if it is valid."""
        values = col(self.column)
        all_finite = forall(values, lambda value: F.abs(value) < float("inf"))
        return (
            when(values.isNull(), "no values")
            .when(size(values) != self.width, f"not exactly {self.width} values")
            .when(~all_finite.eqNullSafe(True), "a value is missing or not finite")
        )

    def usable(self, df: DataFrame) -> DataFrame:
        return df.where(self.defect().isNull())

    def unusable(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows with a ``reason`` column."""
        return df.withColumn("reason", self.defect()).where("reason is not null")

    def moments(self, df: DataFrame) -> Moments:
        """Compute the moments of the valid rows."""
        return Moments.of(self.usable(df), self.column, self.width)


MARK_SHEETS = VectorColumn("marks", 12)


class PrincipalComponents:
    """Principal components sorted by descending eigenvalue; empty for fewer than two vectors.

    Signs are normalized so each component's largest-magnitude loading (first if tied) is positive.
    Components and features are numbered from 1.
    """

    def __init__(self, spark: SparkSession, vectors: VectorColumn, moments: Moments):
        self._spark = spark
        self._vectors = vectors
        self.moments = moments
        self.covariance = moments.covariance() if moments.n >= 2 else np.zeros((0, 0))
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        self.eigenvalues = np.maximum(eigenvalues[::-1], 0)
        self.loadings = [_normalize_sign(vector) for vector in eigenvectors.T[::-1]]

    @classmethod
    def fit(cls, df: DataFrame, vectors: VectorColumn) -> PrincipalComponents:
        """Fit on the valid rows in a single pass."""
        return cls(df.sparkSession, vectors, vectors.moments(df))

    def means(self) -> DataFrame:
        """Return ``(feature, n_rows, mean)``, which is empty if no rows were fitted."""
        n = self.moments.n
        rows = [
            (feature, n, mean) for feature, mean in enumerate(self.moments.mean, 1) if n
        ]
        return create_small_df(
            self._spark, rows, "feature int, n_rows bigint, mean double"
        )

    def covariances(self) -> DataFrame:
        """Return the covariance of every ordered pair of features."""
        rows = [
            (i + 1, j + 1, _zero_if_negligible(value))
            for (i, j), value in np.ndenumerate(self.covariance)
        ]
        return create_small_df(
            self._spark, rows, "feature_i int, feature_j int, covariance double"
        )

    def components(self) -> DataFrame:
        """Return one row per component and feature with the loading and eigenvalue."""
        rows = [
            (
                i + 1,
                j + 1,
                _zero_if_negligible(loading),
                _zero_if_negligible(self.eigenvalues[i]),
            )
            for (i, j), loading in np.ndenumerate(self.loadings)
        ]
        schema = "component int, feature int, loading double, eigenvalue double"
        return create_small_df(self._spark, rows, schema)

    def scree(self) -> DataFrame:
        """Return eigenvalues (0 if negligible vs. the largest) and cumulative variance ratios."""
        values = self.eigenvalues
        values = np.where(values < ZERO_TOLERANCE * values.max(initial=0), 0, values)
        cumulative = np.cumsum(values)
        rows = [
            (component, value, explained / cumulative[-1] if cumulative[-1] else None)
            for component, (value, explained) in enumerate(zip(values, cumulative), 1)
        ]
        schema = "component int, eigenvalue double, cumulative_share double"
        return create_small_df(self._spark, rows, schema)

    def components_for(self, variance_ratio: float) -> int:
        """Return the minimum number of components (at least 1) that explain ``variance_ratio``."""
        target_variance = (variance_ratio - _TIE_TOLERANCE) * self.eigenvalues.sum()
        return 1 + int(
            np.count_nonzero(np.cumsum(self.eigenvalues)[:-1] < target_variance)
        )

    def scores(self, df: DataFrame, n_components: int) -> DataFrame:
        """Return valid rows with centred scores ``pc1``, ``pc2``, ...; empty without components."""
        centred = self._centred()
        score_exprs = [
            _dot_product_sql(centred, vector) for vector in self.loadings[:n_components]
        ]
        score_exprs += ["double(null)"] * (n_components - len(score_exprs))
        valid_df = self._vectors.usable(df if self.loadings else df.limit(0))
        return valid_df.selectExpr(
            "*", *(f"{expr} as pc{i}" for i, expr in enumerate(score_exprs, 1))
        )

    def residuals(self, df: DataFrame) -> DataFrame:
        """Return valid rows with ``residual``, their squared distance from the first component."""
        pc1_loadings = (
            self.loadings[0] if self.loadings else np.zeros(self._vectors.width)
        )
        errors = (
            f"{value} - pc1 * {to_sql_double(w)}"
            for value, w in zip(self._centred(), pc1_loadings)
        )
        residual_sql = " + ".join(f"({error}) * ({error})" for error in errors)
        return self.scores(df, 1).withColumn("residual", F.expr(residual_sql))

    def _centred(self) -> list[str]:
        column = self._vectors.column
        means = enumerate(self.moments.mean)
        return [f"(get(`{column}`, {i}) - {to_sql_double(mean)})" for i, mean in means]


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(vector)
    return vector * np.sign(
        vector[np.argmax(magnitudes >= magnitudes.max() - _TIE_TOLERANCE)]
    )


def _zero_if_negligible(value: float) -> float:
    return 0.0 if abs(value) <= ZERO_TOLERANCE else float(value)


def _dot_product_sql(values: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{value} * {to_sql_double(weight)}" for value, weight in zip(values, weights)
    )


def mean_center(df: DataFrame, vectors: VectorColumn, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, ``feature``, ``mean`` and ``centered`` per valid row and feature."""
    means = typed_literal(vectors.moments(df).mean.tolist(), "array<double>")
    exploded_df = vectors.usable(df).select(
        *keep_columns, posexplode(vectors.column).alias("pos", "value")
    )
    mean = get(means, "pos")
    return exploded_df.select(
        *keep_columns,
        (col("pos") + 1).alias("feature"),
        mean.alias("mean"),
        zero_if_negligible(col("value") - mean).alias("centered"),
    )


def find_top_outliers(
    residuals: DataFrame, id_column: str, top_n: int, *keep_columns: str
) -> DataFrame:
    """Return the ``top_n`` rows by ``residual`` with ``outlier_rank``, breaking ties by lower id."""
    outliers = residuals.orderBy(desc("residual"), id_column).limit(top_n)
    entry = struct(
        (-col("residual")).alias("badness"), id_column, *keep_columns, "residual"
    )
    return (
        outliers.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("pos", "entry"))
        .selectExpr("pos + 1 as outlier_rank", "entry.*")
        .select(id_column, "outlier_rank", *keep_columns, "residual")
    )


def compute_class_explained_variance(
    roster: DataFrame, sheets: DataFrame, vectors: VectorColumn
) -> DataFrame:
    """Compute the variance explained by each class's own first principal component.

    Only classes with at least two mark sheets are included. Students with many sheets are
    pre-aggregated into one summary row each before the roster join.
    """
    valid_df = vectors.usable(sheets.where("student_id is not null"))
    sheet_moments = summaries(valid_df, "student_id", vectors.column)
    student_moments = merge_moments_by_key(
        sheet_moments, "student_id", vectors.width, at_least=vectors.width
    )
    class_moments = merge_moments_by_key(
        join_roster(roster, student_moments), "class_id", vectors.width
    )
    return compute_spectra(class_moments, vectors.width).selectExpr(
        "class_id",
        "n as n_sheets",
        "top_variance as pc1_variance",
        "total_variance",
        "try_divide(top_variance, total_variance) as pc1_share",
    )
