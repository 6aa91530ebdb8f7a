"""Queries over messages, reviews and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size

from cohortlab.functions.text import binary_label, relabel, tokenize
from cohortlab.jobs import text as jobs
from cohortlab.operators import evaluation, sketches, terms
from cohortlab.operators.naive_bayes import NaiveBayes, posteriors
from cohortlab.operators.pretrained import POSITIVE, TermWeightClassifier
from cohortlab.sources.scratch import scratch_path
from cohortlab.sources.tables import load_table, table_path

SMOOTHING_GRID = (0.01, 0.1, 0.5, 1.0, 2.0)
THRESHOLD_PERCENTS = range(5, 100, 5)
COMPACT_TERMS = 16_000


def _load_messages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the messages and split them into labelled and unlabelled DataFrames."""
    messages = load_table(spark, data_dir, "messages")
    return messages.where("label is not null"), messages.where("label is null")


def _load_pretrained_classifier(
    spark: SparkSession, data_dir: str
) -> TermWeightClassifier:
    return TermWeightClassifier(load_table(spark, data_dir, "model_weights"))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's tokens and token count, as used by the text models."""
    messages = load_table(spark, data_dir, "messages")
    tokens = messages.select("message_id", tokenize().alias("tokens"))
    return tokens.withColumn("n_tokens", size("tokens").cast("bigint"))


def message_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indexed vocabulary of the labelled messages."""
    labelled, _ = _load_messages(spark, data_dir)
    return terms.vocabulary(labelled).withColumnRenamed("n_texts", "n_messages")


def message_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse document-term matrix of all messages using the training vocabulary."""
    messages = load_table(spark, data_dir, "messages")
    return terms.build_document_term_matrix(
        messages, "message_id", messages.where("label is not null")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of labelled messages, labelled reviews and their union."""
    corpora = {
        name: load_table(spark, data_dir, name).where("label is not null")
        for name in ("messages", "reviews")
    }
    return sketches.estimate_vocabulary_sizes(corpora, overall="both")


def spam_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam filter on the labelled messages and classify the unlabelled ones."""
    messages_path = table_path(data_dir, "messages")
    return jobs.detect_spam(spark, messages_path, scratch_path(spark, "spam")).drop(
        "text"
    )


def spam_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the spam filter, then return its likelihoods per class and term."""
    messages_path = table_path(data_dir, "messages")
    return jobs.train_spam_filter(
        spark, messages_path, scratch_path(spark, "filter")
    ).likelihoods()


def compact_spam_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled messages using a saved spam filter with a capped vocabulary."""
    model = jobs.train_spam_filter(
        spark,
        table_path(data_dir, "messages"),
        scratch_path(spark, "compact-filter"),
        commonest_terms=COMPACT_TERMS,
    )
    _, unlabelled = _load_messages(spark, data_dir)
    return model.predict(unlabelled, "message_id").drop("probability").dropna()


def spam_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities for each unlabelled message."""
    labelled, unlabelled = _load_messages(spark, data_dir)
    return NaiveBayes.fit(labelled).class_probabilities(unlabelled, "message_id")


def spam_telling_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most discriminative terms for each class."""
    labelled, _ = _load_messages(spark, data_dir)
    return NaiveBayes.fit(labelled).telling_terms()


def spam_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out accuracy per smoothing value, preferring the larger alpha on ties."""
    labelled, _ = _load_messages(spark, data_dir)
    model = NaiveBayes.fit(labelled)
    eval_df = labelled if sum(model.n_texts) > 1 else labelled.limit(0)
    predictions = model.leave_one_out(eval_df, "message_id", "label", SMOOTHING_GRID)
    label_pairs = predictions.selectExpr(
        "alpha", "label as actual", "prediction as predicted"
    )
    trials = evaluation.accuracy(label_pairs, "alpha").drop("n_rows")
    return evaluation.flag_best_trials(trials, "n_correct", "alpha")


def spam_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out precision and recall for spam at each probability threshold."""
    labelled, _ = _load_messages(spark, data_dir)
    model = NaiveBayes.fit(labelled)
    spam_prob = get(posteriors(col("log_scores")), model.classes.number(lit(jobs.SPAM)))
    scored = model.leave_one_out(labelled, "message_id", "label").withColumns(
        {"is_target": col("label") == jobs.SPAM, "probability": spam_prob}
    )
    return evaluation.compute_threshold_curve(scored, THRESHOLD_PERCENTS)


def spam_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement of the trained and relabelled pretrained models on unlabelled messages."""
    labelled, unlabelled = _load_messages(spark, data_dir)
    spam_label = relabel(col("model_label"), POSITIVE, jobs.SPAM, jobs.NOT_SPAM)
    pretrained_df = _load_pretrained_classifier(spark, data_dir).classify(
        unlabelled, "message_id"
    )
    pretrained_df = pretrained_df.withColumn("pretrained_prediction", spam_label)
    scored = NaiveBayes.fit(labelled).predict(
        pretrained_df, "message_id", "pretrained_prediction"
    )
    pairs = scored.selectExpr(
        "prediction as trained_prediction", "pretrained_prediction"
    ).dropna()
    return evaluation.compute_model_agreement(pairs, *pairs.columns).withColumnsRenamed(
        {"n_rows": "n_messages", "share": "message_share"}
    )


def pretrained_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all messages with the pretrained term weights, mapping positive to spam."""
    messages = table_path(data_dir, "messages")
    model = table_path(data_dir, "model_weights")
    return jobs.label_messages(
        spark, messages, model, scratch_path(spark, "labels")
    ).drop("text")


def transformer_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all messages with the pretrained transformer, mapping positive to spam."""
    messages = table_path(data_dir, "messages")
    model = table_path(data_dir, "transformer_model")
    return jobs.label_messages(
        spark, messages, model, scratch_path(spark, "labels")
    ).drop("text")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained term-weight classifier on the labelled reviews."""
    labelled = load_table(spark, data_dir, "reviews").where("label is not null")
    predictions = _load_pretrained_classifier(spark, data_dir).classify(
        labelled, "review_id"
    )
    label_columns = {
        "actual": binary_label(),
        "predicted": binary_label("model_label", POSITIVE),
    }
    return evaluation.classification_report(predictions.withColumns(label_columns))


def review_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled reviews' binary targets with a deterministic 80/20 train/test split."""
    labelled = load_table(spark, data_dir, "reviews").where("label is not null")
    return jobs.split_reviews(labelled).select("review_id", "actual", "split")


def sentiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for all reviews with a model trained on 80% of the labelled ones."""
    reviews_path = table_path(data_dir, "reviews")
    return jobs.analyse_sentiment(spark, reviews_path, scratch_path(spark, "sentiment"))


def sentiment_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sentiment model's accuracy, precision, recall and F1 on the 20% holdout set."""
    split_df = jobs.split_reviews(load_table(spark, data_dir, "reviews"))
    return evaluation.classification_report(
        jobs.predict_sentiment(split_df).where("split = 'test'")
    )


def sentiment_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for the labelled reviews using 5-fold cross-validation."""
    reviews_path = table_path(data_dir, "reviews")
    return jobs.cross_validate_sentiment(
        spark, reviews_path, scratch_path(spark, "folds")
    )


def multiclass_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out language prediction for each document."""
    documents = load_table(spark, data_dir, "documents")
    model = NaiveBayes.fit(documents.where("lang is not null"), "lang")
    predictions = model.leave_one_out(documents, "doc_id", "lang")
    return predictions.selectExpr("doc_id", "lang", "prediction as predicted")
