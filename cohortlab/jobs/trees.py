"""Jobs that fit and apply decision trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlab.functions.grading import HIGH_RISK
from cohortlab.functions.text import relabel
from cohortlab.operators.activity import activity_count_aggs, parse_events
from cohortlab.operators.categorical_trees import (
    CategoricalTree,
    evaluate_accuracy_by_depth,
)
from cohortlab.operators.encoding import count_profiles, build_label_codes
from cohortlab.operators.evaluation import flag_best_trials
from cohortlab.operators.joins import lookup_join
from cohortlab.operators.pca import MARK_SHEETS, PrincipalComponents
from cohortlab.operators.scorecards import grade_records, scored
from cohortlab.operators.splits import RandomOrder
from cohortlab.operators.trees import DecisionTree
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import materialize
from cohortlab.sources.tables import read_table

# Order matters: ties between equally good splits go to the earlier feature.
BUYER_FEATURES = ("age", "student", "credit_rating", "income")
BUYER_LABEL, BUYS = "buys_computer", "Yes"
BUYER_COLUMNS = (*BUYER_FEATURES, BUYER_LABEL)


def learn_buyer_codes(spark: SparkSession, buyers: str, output: str) -> DataFrame:
    """Label-encode the categories in complete, labelled buyer records and write ``codes``."""
    profiles_df = count_profiles(read_table(spark, buyers, "buyers"), BUYER_COLUMNS)
    return OutputFolder(output).write(
        "codes", build_label_codes(profiles_df, BUYER_COLUMNS)
    )


def train_purchase_tree(
    spark: SparkSession, buyers: str, model: str, depth: int = 3
) -> CategoricalTree:
    """Fit the purchase tree on complete, labelled buyer records and save it with its encodings."""
    buyers_df = read_table(spark, buyers, "buyers")
    classifier = CategoricalTree.fit(buyers_df, BUYER_FEATURES, BUYER_LABEL, depth)
    classifier.save(model)
    return classifier


def score_buyers(
    spark: SparkSession, buyers: str, model: str, output: str
) -> DataFrame:
    """Apply a saved tree and write each buyer's class and purchase probability to ``scores``."""
    classifier = CategoricalTree.load(spark, model, BUYER_FEATURES)
    scores_df = classifier.predict(
        read_table(spark, buyers, "buyers"), "buyer_id"
    ).select(
        "buyer_id", "predicted", classifier.tree.leaf_share(BUYS).alias("yes_share")
    )
    return OutputFolder(output).write("scores", scores_df)


def predict_purchases(
    spark: SparkSession, buyers: str, output: str, depth: int = 3
) -> DataFrame:
    """Fit the purchase tree and predict whether each unlabelled buyer will buy.

    Writes ``codes``, ``nodes`` and ``predictions``. Buyers with a missing or unseen value go to
    ``quarantine``, and their prediction is null.
    """
    model = train_purchase_tree(spark, buyers, output, depth)
    buyers_df = read_table(spark, buyers, "buyers")
    folder = OutputFolder(output)
    folder.write("quarantine", model.unusable(buyers_df, "buyer_id"))
    prediction = relabel(col("predicted"), BUYS, "YES", "NO").alias("prediction")
    scored_df = model.predict(buyers_df.where(col(BUYER_LABEL).isNull()), "buyer_id")
    return folder.write("predictions", scored_df.select("buyer_id", prediction))


def search_tree_depth(
    spark: SparkSession,
    buyers: str,
    output: str,
    max_depth: int = 6,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Tune the purchase tree's depth on a holdout set, preferring the shallowest tree on ties.

    Writes ``held_out`` and ``depths``.
    """
    complete_df = read_table(spark, buyers, "buyers").dropna()
    split_df = complete_df.withColumn(
        "is_test", RandomOrder(complete_df, "buyer_id", seed).holdout(test_share)
    )
    folder = OutputFolder(output)
    folder.write("held_out", split_df.where("is_test").select("buyer_id"))
    trials_df = evaluate_accuracy_by_depth(
        split_df, BUYER_FEATURES, BUYER_LABEL, max_depth
    )
    return folder.write(
        "depths", flag_best_trials(trials_df, "test_accuracy", -col("max_depth"))
    )


def warn_from_activity(
    spark: SparkSession, activity_log: str, records: str, output: str, depth: int = 3
) -> DataFrame:
    """Fit a tree that identifies high-risk students from their log activity alone.

    Writes ``nodes`` and ``predictions``, which has one row per student with a complete record.
    """
    events_df = parse_events(read_table(spark, activity_log, "activity_log"))
    counts_df = events_df.groupBy("student_id").agg(*activity_count_aggs())
    training_df = materialize(
        _build_risk_labels(spark, records)
        .join(counts_df, "student_id", "left")
        .fillna(0)
        .selectExpr(
            "student_id",
            "logins",
            "submissions",
            "logins - logouts as login_balance",
            "high_risk",
        )
    )
    features = ["logins", "submissions", "login_balance"]
    tree = DecisionTree.fit(
        training_df.withColumn("n_rows", lit(1)), features, "high_risk", depth
    )
    return _write_risk_predictions(tree, training_df, output)


def warn_from_marks(
    spark: SparkSession,
    exam_marks: str,
    records: str,
    output: str,
    depth: int = 3,
    max_bins: int = 0,
) -> DataFrame:
    """Fit a tree that predicts high risk from a mark sheet's first three principal components.

    Writes ``nodes`` and ``predictions``, which has one row per valid sheet with a complete record.
    All split thresholds are evaluated unless ``max_bins`` limits the search to that many quantiles
    per component.
    """
    sheets_df = read_table(spark, exam_marks, "exam_marks")
    features = ["pc1", "pc2", "pc3"]
    scores_df = PrincipalComponents.fit(sheets_df, MARK_SHEETS).scores(
        sheets_df, len(features)
    )
    labelled_df = lookup_join(
        scores_df,
        _build_risk_labels(spark, records),
        ["student_id"],
        "inner",
        ["sheet_id"],
    )
    training_df = materialize(labelled_df.select("sheet_id", *features, "high_risk"))
    if max_bins:
        tree = DecisionTree.fit_binned(
            training_df, features, "high_risk", depth, max_bins=max_bins
        )
    else:
        tree = DecisionTree.fit(
            training_df.withColumn("n_rows", lit(1)), features, "high_risk", depth
        )
    return _write_risk_predictions(tree, training_df, output)


def _build_risk_labels(spark: SparkSession, records: str) -> DataFrame:
    graded_df = scored(grade_records(read_table(spark, records, "score_records")))
    return graded_df.select("student_id", (col("risk") == HIGH_RISK).alias("high_risk"))


def _write_risk_predictions(
    tree: DecisionTree, df: DataFrame, output: str
) -> DataFrame:
    folder = OutputFolder(output)
    folder.write_summary("nodes", tree.nodes(df.sparkSession))
    return folder.write("predictions", tree.predict(df))
