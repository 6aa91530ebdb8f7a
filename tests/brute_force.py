"""Brute-force reference implementations for testing the distributed models."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np


def tokens(text: str | None) -> list[str]:
    return re.findall(r"\w{2,}", (text or "").lower())


def fit_naive_bayes(
    examples: Sequence[tuple], vocabulary: set[str], default: object = None
):
    """Fit naive Bayes on ``(text, label)`` pairs and return a prediction function."""
    class_counts = Counter(label for _, label in examples)
    term_counts = {label: Counter() for label in class_counts}
    for text, label in examples:
        term_counts[label].update(tokens(text))
    totals = {
        label: term_counts[label].total() + len(vocabulary) for label in class_counts
    }

    def predict(text: str | None) -> object:
        known_terms = [term for term in tokens(text) if term in vocabulary]
        scores = {
            label: math.log(class_count / len(examples))
            + math.fsum(
                math.log((term_counts[label][term] + 1) / totals[label])
                for term in known_terms
            )
            for label, class_count in class_counts.items()
        }
        best_labels = (
            label
            for label, score in scores.items()
            if score >= max(scores.values()) - 1e-9
        )
        return min(best_labels, default=default)

    return predict


def entropy(labels: np.ndarray) -> float:
    probabilities = np.unique(labels, return_counts=True)[1] / len(labels)
    return float(-(probabilities * np.log2(probabilities)).sum())


def fit_greedy_tree(points: np.ndarray, labels: np.ndarray, max_depth: int):
    """Fit a decision tree by exhaustive split search and return a prediction function."""
    splits = []
    if max_depth and len(set(labels)) > 1:
        for feature, column in enumerate(points.T):
            values = np.unique(column)
            for threshold in (values[1:] + values[:-1]) / 2:
                children = labels[column <= threshold], labels[column > threshold]
                split_entropy = sum(
                    len(child) * entropy(child) for child in children
                ) / len(labels)
                splits.append((split_entropy, feature, threshold))
    if not splits:
        classes, counts = np.unique(labels, return_counts=True)
        return lambda point: classes[counts.argmax()]

    min_entropy = min(splits)[0]
    feature, threshold = min(
        split[1:] for split in splits if split[0] <= min_entropy + 1e-12
    )
    left_mask = points[:, feature] <= threshold
    left, right = (
        fit_greedy_tree(points[m], labels[m], max_depth - 1)
        for m in (left_mask, ~left_mask)
    )
    return lambda point: (left if point[feature] <= threshold else right)(point)


def is_valid_vector(vector: list | None, width: int) -> bool:
    values = vector or []
    return len(values) == width and all(
        v is not None and math.isfinite(v) for v in values
    )


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute eigenvalues and sign-normalized principal components (one per row) using SVD."""
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    dominant_loadings = components[
        np.arange(len(components)), np.abs(components).argmax(axis=1)
    ]
    return (
        singular_values**2 / (len(matrix) - 1),
        components * np.sign(dominant_loadings)[:, None],
    )
