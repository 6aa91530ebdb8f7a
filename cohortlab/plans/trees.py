"""Queries that encode categorical features and fit decision trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, try_element_at

from cohortlab.jobs import trees as jobs
from cohortlab.jobs.trees import BUYER_FEATURES, BUYER_LABEL, BUYS
from cohortlab.operators.categorical_trees import (
    CategoricalTree,
    build_feature_table,
    compute_root_split_gains,
)
from cohortlab.sources.scratch import scratch_path
from cohortlab.sources.tables import load_table, table_path


def buyer_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the label encoding, returning the integer code of each buyer category."""
    buyers_path = table_path(data_dir, "buyers")
    return jobs.learn_buyer_codes(spark, buyers_path, scratch_path(spark, "codes"))


def buyer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's encoded features and target for decision tree training."""
    buyers = load_table(spark, data_dir, "buyers")
    return build_feature_table(buyers, "buyer_id", BUYER_FEATURES, BUYER_LABEL)


def buyer_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of each candidate root split for the purchase label."""
    return compute_root_split_gains(
        load_table(spark, data_dir, "buyers"), BUYER_FEATURES, BUYER_LABEL
    )


def purchase_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase tree and return one row per node for inspection or plotting."""
    model = CategoricalTree.fit(
        load_table(spark, data_dir, "buyers"), BUYER_FEATURES, BUYER_LABEL
    )
    n_yes = coalesce(try_element_at("class_counts", lit(BUYS)), lit(0))
    nodes = model.tree.nodes(spark).withColumn("class_counts", n_yes)
    return nodes.withColumnRenamed("class_counts", "n_yes")


def purchase_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each unlabelled buyer will make a purchase."""
    buyers_path = table_path(data_dir, "buyers")
    return jobs.predict_purchases(spark, buyers_path, scratch_path(spark, "purchases"))


def purchase_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's class and purchase probability with a saved and reloaded tree."""
    buyers_path = table_path(data_dir, "buyers")
    model_path = scratch_path(spark, "tree")
    jobs.train_purchase_tree(spark, buyers_path, model_path)
    return jobs.score_buyers(
        spark, buyers_path, model_path, scratch_path(spark, "scores")
    )


def purchase_tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout accuracy of the purchase tree at depths 1 to 6."""
    buyers_path = table_path(data_dir, "buyers")
    return jobs.search_tree_depth(spark, buyers_path, scratch_path(spark, "depths"))


def risk_tree_from_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each student is high risk from their logged activity."""
    log = table_path(data_dir, "activity_log")
    records = table_path(data_dir, "score_records")
    return jobs.warn_from_activity(spark, log, records, scratch_path(spark, "warnings"))


def risk_tree_from_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict high risk from the first three components of each mark sheet."""
    marks = table_path(data_dir, "exam_marks")
    records = table_path(data_dir, "score_records")
    return jobs.warn_from_marks(spark, marks, records, scratch_path(spark, "warnings"))
