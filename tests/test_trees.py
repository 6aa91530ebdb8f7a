from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlab.jobs import trees as jobs
from cohortlab.jobs.trees import BUYER_FEATURES, BUYER_LABEL
from cohortlab.operators import encoding, trees
from cohortlab.operators.categorical_trees import CategoricalTree
from cohortlab.operators.ordering import TASK_ROWS_SETTING
from cohortlab.operators.trees import DecisionTree
from cohortlab.plans import trees as queries
from cohortlab.plans import trees_sql
from cohortlab.plans.activity_sql import STUDENT_OVERVIEW
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import create_small_df
from cohortlab.sources.tables import table_path
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    read_rows,
    run_sql,
    settings,
    write_rows,
)

# Textbook "buys computer" dataset: age, income, student, credit rating and purchase label.
TEXTBOOK_DATASET = """\
Youth High No Fair No
Youth High No Excellent No
Middle High No Fair Yes
Senior Medium No Fair Yes
Senior Low Yes Fair Yes
Senior Low Yes Excellent No
Middle Low Yes Excellent Yes
Youth Medium No Fair No
Youth Low Yes Fair Yes
Senior Medium Yes Fair Yes"""

POINTS_SCHEMA = "x double, y double, label string, n_rows bigint"


def test_textbook_dataset_produces_expected_tree(spark, tmp_path):
    rows = [
        (key, *line.split()) for key, line in enumerate(TEXTBOOK_DATASET.splitlines())
    ]
    rows += [
        (20, "Youth", "Medium", "Yes", "Fair", None),
        (21, "Infant", None, "No", "Fair", None),
    ]
    buyers_path = write_rows(tmp_path / "in", "buyers", rows)
    assert_rows(
        jobs.predict_purchases(spark, buyers_path, str(tmp_path)),
        [(20, "YES"), (21, None)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("buyer_id", "reason"),
        [(21, "age 'Infant' is unseen; income is missing")],
    )
    nodes_df = spark.read.parquet(str(tmp_path / "nodes")).selectExpr(
        "node_id",
        "feature",
        "threshold",
        "entropy",
        "class_counts.No",
        "class_counts.Yes",
    )
    expected = [
        (0, "age", 1.5, 0.970951, 4, 6),
        (1, "credit_rating", 0.5, 0.650022, 1, 5),
        (2, "age", 0.5, 1.0, 1, 1),
        (3, None, None, 0.0, 0, 1),
        (4, None, None, 0.0, 1, 0),
        (5, None, None, 0.0, 0, 4),
        (6, "student", 0.5, 0.811278, 3, 1),
        (7, None, None, 0.0, 3, 0),
        (8, None, None, 0.0, 0, 1),
    ]
    assert_rows(nodes_df, expected, tolerance=1e-6)


def test_tree_learns_xor_through_zero_gain_split(spark):
    df = create_small_df(
        spark,
        [(x, 4 * y, str(x != y), 1) for x in (0, 1) for y in (0, 1)],
        POINTS_SCHEMA,
    )
    tree = DecisionTree.fit(df, ["x", "y"], "label")
    assert (tree.root.feature, tree.root.threshold) == ("x", 0.5)
    assert [child.threshold for child in tree.root.children] == [2, 2]
    assert all(row.predicted == row.label for row in tree.predict(df).collect())


def test_adjacent_doubles_can_be_split(spark):
    low = math.nextafter(1, 2)
    df = create_small_df(
        spark, [(low, 0, "a", 1), (math.nextafter(low, 2), 0, "b", 1)], POINTS_SCHEMA
    )
    tree = DecisionTree.fit(df, ["x", "y"], "label")
    assert all(row.predicted == row.label for row in tree.predict(df).collect())


def test_identical_features_yield_single_leaf_with_smallest_tied_label(spark):
    df = create_df(
        spark, "buyers", [(1, "a", "b", "c", "d", "Yes"), (2, "a", "b", "c", "d", "No")]
    )
    model = CategoricalTree.fit(df, BUYER_FEATURES, BUYER_LABEL)
    assert_rows(model.tree.nodes(spark).select("feature", "node_class"), [(None, "No")])


def test_numeric_categories_are_encoded_in_numeric_order(spark):
    df = create_small_df(spark, [(10,), (2,), (2,), (None,)], "size int")
    profiles_df = encoding.count_profiles(df, ["size"])
    codebook = encoding.CodeBook(encoding.build_label_codes(profiles_df, ["size"]))
    assert_rows(
        codebook.encode(df, ["size"], ["size"]), [(10, 1), (2, 0), (2, 0), (None, None)]
    )


@pytest.mark.usefixtures("tight_limits")
def test_large_codebook_falls_back_to_join_with_same_result(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CODES", 2)
    encoded_df = queries.buyer_feature_table(spark, awkward_dir)
    assert_matches_sql(encoded_df, awkward_dir, trees_sql.BUYER_FEATURE_TABLE)


def test_depth_search_matches_separate_fit_per_depth(spark, data_dir, tmp_path):
    result_df = jobs.search_tree_depth(
        spark, table_path(data_dir, "buyers"), str(tmp_path)
    )
    buyers = [row for row in read_rows(data_dir, "buyers") if None not in row]
    if not buyers:
        assert result_df.isEmpty()
        return
    keys, age, income, student, credit, labels = map(np.array, zip(*buyers))
    codes = [
        np.unique(column, return_inverse=True)[1]
        for column in (age, student, credit, income)
    ]
    points = np.transpose(codes)
    is_test = np.isin(
        keys, spark.read.parquet(str(tmp_path / "held_out")).toArrow()["buyer_id"]
    )
    n_test = math.ceil(len(buyers) / 5)
    assert is_test.sum() == n_test

    trials = []
    for depth in range(1, 7):
        predict = brute_force.fit_greedy_tree(points[~is_test], labels[~is_test], depth)
        is_correct = np.array([predict(point) for point in points]) == labels
        accuracies = is_correct[~is_test].mean(), is_correct[is_test].mean()
        trials.append((depth, len(keys) - n_test, n_test, *accuracies))
    best_trial = max(trials, key=lambda trial: trial[-1])
    assert_rows(result_df, [(*trial, trial is best_trial) for trial in trials])


def test_activity_tree_matches_greedy_reference(spark, data_dir):
    _, students = run_sql(
        data_dir,
        f"""SELECT student_id, logins, submissions, login_balance, risk = 'High Risk'
            FROM ({STUDENT_OVERVIEW}) WHERE risk IS NOT NULL""",
    )
    points = np.array([s[1:4] for s in students])
    labels = np.array([s[4] for s in students])
    predict = brute_force.fit_greedy_tree(points, labels, 3)
    assert_rows(
        queries.risk_tree_from_activity(spark, data_dir).drop("leaf_id"),
        [(*student, bool(predict(student[1:4]))) for student in students],
    )


def check_binned_tree(rows, points, labels, slack):
    predict = brute_force.fit_greedy_tree(points, labels, 3)
    predictions, leaf_ids = np.array([[row.predicted, row.leaf_id] for row in rows]).T
    reference_predictions = np.array([predict(point) for point in points])
    assert (
        np.mean(predictions == labels)
        >= np.mean(reference_predictions == labels) - slack
    )
    for leaf_id in set(leaf_ids):
        assert set(predictions[leaf_ids == leaf_id]) == {
            labels[leaf_ids == leaf_id].mean() > 0.5
        }


def test_component_tree_is_at_least_as_accurate_as_greedy_reference(spark, data_dir):
    rows = queries.risk_tree_from_components(spark, data_dir).collect()
    exam_rows = [
        row
        for row in read_rows(data_dir, "exam_marks")
        if brute_force.is_valid_vector(row[2], 12)
    ]
    if not exam_rows:
        assert not rows
        return
    marks = np.array([row[2] for row in exam_rows])
    scores = (marks - marks.mean(axis=0)) @ brute_force.principal_components(marks)[1][
        :3
    ].T
    risks = dict(
        run_sql(data_dir, f"SELECT student_id, risk FROM ({STUDENT_OVERVIEW})")[1]
    )
    assert_rows(
        [row[:5] for row in rows],
        [
            (key, *score, risks[student_id] == "High Risk")
            for (key, student_id, _), score in zip(exam_rows, scores)
            if risks.get(student_id)
        ],
    )
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.high_risk for row in rows])
    check_binned_tree(rows, points, labels, slack=0)


def check_sliced_tree(spark, records):
    """Assert the tree is unchanged when the per-task row limit prevents a single-task sort."""
    df = materialize(create_small_df(spark, records, POINTS_SCHEMA).coalesce(1))
    with settings(spark, {TASK_ROWS_SETTING: 25_000}):
        sliced_tree = DecisionTree.fit(df, ["x", "y"], "label", max_depth=2)
    baseline_tree = DecisionTree.fit(df, ["x", "y"], "label", max_depth=2)
    assert_rows(
        sliced_tree.nodes(spark), baseline_tree.nodes(spark).collect(), tolerance=0
    )


def test_only_values_near_best_split_are_materialized_for_sorting(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(trees, "materialize", materialize_and_count)
    x, y, noise = np.random.default_rng(1).normal(size=(3, 50_000))
    records = [
        (*point, str(label), 1) for *point, label in zip(x, y, x + y + noise > 0.5)
    ]
    check_sliced_tree(spark, records)
    assert 0 < sum(row_counts) < len(records) / 2


@pytest.mark.parametrize("n_classes", [2, 10])
def test_split_search_handles_noise_ties_and_infinite_values(spark, n_classes):
    rng = np.random.default_rng(n_classes)
    x = np.concatenate([rng.standard_cauchy(9000), [0.0] * 900, [math.inf] * 100])
    labels = rng.integers(n_classes, size=len(x))
    weights = rng.integers(1, 4, len(x)).tolist()
    check_sliced_tree(spark, list(zip(x, 2 * x, map(str, labels), weights)))


def test_leaf_assignments_match_training_counts_with_coarse_bins(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_cauchy(size=(900, 2))
    labels = (points[:, 0] > 0.3) & (points[:, 1] < 1) ^ (rng.random(900) < 0.1)
    records = [(*point, bool(label)) for point, label in zip(points, labels)]
    df = create_small_df(spark, records, "x double, y double, label boolean")
    tree = DecisionTree.fit_binned(df, ["x", "y"], "label", max_bins=32)
    check_binned_tree(tree.predict(df).collect(), points, labels, slack=0.04)
    leaves_df = tree.nodes(spark).where("feature is null").select("node_id", "n_rows")
    assert_rows(tree.predict(df).groupBy("leaf_id").count(), leaves_df.collect())
