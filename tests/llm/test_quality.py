"""Tests for the quality model. The low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cohortlab.llm.quality import (
    FourierFeatures,
    fit_isotonic_curve,
    train_quality_model,
)
from cohortlab.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def examples(spark, seed: int, count: int):
    """Generate labelled documents: low-quality text (0) at every third ID, prose (1) otherwise."""
    rng = random.Random(seed)

    def make_text(doc_id: int) -> str:
        words = generate_text(rng, rng.randint(20, 200)).split()
        low_quality_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:3] * 30),
        ]
        return " ".join(words) if doc_id % 3 else rng.choice(low_quality_texts)

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(count)])
    return docs.withColumns(
        {"statistics": text_statistics(), "label": expr("sign(doc_id % 3)")}
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(0, "Go go GO!\nab 12\nab 12"), (1, None), (2, "")])
    (_, actual), *empty_rows = sorted(
        docs.select("doc_id", text_statistics()).collect()
    )
    expected = {
        "upper_case_share": 3 / 21,
        "digit_share": 4 / 21,
        "top_word_share": 1 / 7,
        "stutter_share": 1 / 7,
        "repeated_word_share": 3 / 7,
        "repeated_pair_share": 1 / 6,
        "repeated_line_share": 5 / 21,
    }
    ratios = {name: actual[STATISTICS.index(name)] ** 2 for name in expected}
    assert ratios == pytest.approx(expected)
    assert not np.any([statistics for _, statistics in empty_rows])


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(np.exp(-distances / 2), abs=0.03)


def test_isotonic_fit_pools_adjacent_violators():
    histogram = np.array(
        [[2, 0.0, 1], [0, 0, 0], [2, 0.4, 0], [1, 0.5, 1], [3, 2.7, 2]]
    )
    scores, rates = fit_isotonic_curve(histogram)
    assert scores == pytest.approx([0.1, 0.8])
    assert rates == pytest.approx([0.25, 0.75])


def test_model_matches_ridge_regression_and_classifies_unseen_text(spark):
    train_df = examples(spark, 0, 400)
    model = train_quality_model(train_df)
    statistics, labels = map(
        np.array, zip(*train_df.select("statistics", "label").collect())
    )
    design_matrix = model.features(statistics)
    kernel = design_matrix @ design_matrix.T + 0.1 * np.eye(400)
    expected_weights = (
        design_matrix.T @ np.linalg.pinv(kernel) @ (labels - labels.mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    held_out_rows = examples(spark, 1, 300).select("label", model.score()).collect()
    assert np.mean([(score >= 0.3) == label for label, score in held_out_rows]) > 0.98
    edge_case_rows = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .select(model.score(text_statistics()))
        .collect()
    )
    assert all(0 <= score <= 1 for (score,) in edge_case_rows)


def test_scores_match_brute_force_leave_one_out_calibration(spark):
    noisy_label = expr("if(pmod(hash(doc_id), 5) = 0, 1 - label, label)")
    train_df = examples(spark, 5, 60).withColumn("label", noisy_label)
    model = train_quality_model(train_df)
    rows = train_df.select("statistics", "label", model.score()).collect()
    statistics, labels, scores = map(np.array, zip(*rows))
    kernel = model.features(statistics) @ model.features(statistics).T
    base_rate = labels.mean()

    def fit_predict_ridge(train_mask: np.ndarray) -> np.ndarray:
        inverse = np.linalg.pinv(
            kernel[train_mask][:, train_mask] + 0.1 * np.eye(train_mask.sum())
        )
        return base_rate + kernel[:, train_mask] @ inverse @ (
            labels[train_mask] - base_rate
        )

    loo_scores = np.array(
        [fit_predict_ridge(np.arange(60) != row)[row] for row in range(60)]
    )
    bins = np.ceil(500 * loo_scores)
    pools = [bins == bin_id for bin_id in np.unique(bins)]
    while len(
        violations := np.flatnonzero(
            np.diff([labels[pool].mean() for pool in pools]) < 0
        )
    ):
        pools[violations[0]] |= pools.pop(violations[0] + 1)
    curve = np.array(
        [(loo_scores[pool].mean(), labels[pool].mean()) for pool in pools]
    ).T
    assert scores == pytest.approx(
        np.interp(fit_predict_ridge(labels >= 0), *curve), abs=1e-6
    )


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    noisy_label = expr("if(pmod(hash(doc_id), 5) = 0, 1 - label, label)")
    model = train_quality_model(
        examples(spark, 2, 3000).withColumn("label", noisy_label)
    )
    scored_df = examples(spark, 3, 600).select("label", model.score().alias("chance"))
    means = dict(scored_df.groupBy("label").avg("chance").collect())
    assert means == pytest.approx({0: 0.2, 1: 0.8}, abs=0.05)


@pytest.mark.parametrize(
    ("label", "expected"), [("1", 1.0), ("0", 0.0), ("int(null)", 0.5)]
)
def test_score_is_constant_for_single_class_or_null_labels(spark, label, expected):
    train_df = examples(spark, 4, 5).withColumn("label", expr(label))
    scores = train_df.select(train_quality_model(train_df).score()).collect()
    assert [score for (score,) in scores] == [expected] * 5
