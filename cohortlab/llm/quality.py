"""Quality scores from kernel ridge regression on random Fourier features (Rahimi and Recht, 2007).

Training uses every labelled row. Only fixed-size aggregates are collected to the driver: the
moments of the statistics, the normal equations and a histogram of scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, stddev_pop

from cohortlab.llm.batches import to_matrix, sum_over_partitions
from cohortlab.llm.text_statistics import STATISTICS
from cohortlab.sources.scratch import materialize

_ROWS_PER_MATMUL = 2048
_SCORE_BIN_EDGES = np.linspace(-0.5, 1.5, 1001)
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian (RBF) kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_rates: np.ndarray

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the calibrated probability of label 1 for a ``text_statistics`` column."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            chunk_scores = [
                self.features(to_matrix(chunk)) @ self.weights
                for chunk in _slice_rows(batch)
            ]
            raw_scores = self.base_rate + np.concatenate(chunk_scores)
            return pa.array(np.interp(raw_scores, self.curve_scores, self.curve_rates))

        return arrow_udf(predict_proba, "double")(statistics)


def train_quality_model(
    examples: DataFrame,
    n_features: int = 512,
    bandwidth: float = 1.25,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a model that predicts ``label`` from ``statistics``, a ``text_statistics`` column.

    The kernel length scale is ``bandwidth`` times the typical distance of a standardised row from
    the mean. Extra columns and rows whose label is not 0 or 1 are ignored, and rows are not
    deduplicated. With only one class, every score equals that label; with no examples, it is 0.5.
    """
    valid_examples = examples.where("label in (0, 1) and statistics is not null")
    train_data = materialize(
        valid_examples.select("statistics", col("label").cast("double"))
    )
    stddev_exprs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    base_rate, stddevs = train_data.agg(avg("label"), array(*stddev_exprs)).first()
    scales = (
        np.fmax(np.array(stddevs, float), _MIN_SPREAD)
        * bandwidth
        * np.sqrt(len(STATISTICS))
    )
    feature_map = FourierFeatures.draw(scales, n_features, seed)
    if base_rate is None:
        return QualityModel(
            feature_map, 0.5, np.zeros(n_features), np.array([0.5]), np.array([0.5])
        )

    def featurize(batch: pa.RecordBatch):
        for chunk in _slice_rows(batch):
            yield feature_map(to_matrix(chunk["statistics"])), np.asarray(
                chunk["label"]
            )

    def update_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for features, labels in featurize(batch):
            acc[:-1] += features.T @ features
            acc[-1] += (labels - base_rate) @ features

    equations = sum_over_partitions(
        train_data, update_equations, (n_features + 1, n_features)
    )
    # Avoid ``inv``, which can deadlock in OpenBLAS after PySpark forks to launch the JVM.
    inverse = np.linalg.pinv(
        equations[:-1] + penalty * np.eye(n_features), hermitian=True
    )
    weights = inverse @ equations[-1]

    def update_histogram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        # Derive leave-one-out scores from each row's leverage, so calibration uses out-of-sample
        # predictions without needing a holdout set.
        for features, labels in featurize(batch):
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            scores = (base_rate + features @ weights - leverage * labels) / (
                1 - leverage
            )
            increments = np.column_stack([np.ones_like(scores), scores, labels])
            np.add.at(acc, np.searchsorted(_SCORE_BIN_EDGES, scores), increments)

    histogram = sum_over_partitions(
        train_data, update_histogram, (len(_SCORE_BIN_EDGES) + 1, 3)
    )
    return QualityModel(feature_map, base_rate, weights, *fit_isotonic_curve(histogram))


def fit_isotonic_curve(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve using the pool adjacent violators algorithm (PAVA).

    Each histogram bin is ``(row count, score sum, label sum)``. Returns the mean score and the
    positive label rate of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in histogram[histogram[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _slice_rows(rows: pa.Array | pa.RecordBatch) -> list:
    return [
        rows.slice(start, _ROWS_PER_MATMUL)
        for start in range(0, len(rows), _ROWS_PER_MATMUL)
    ]
