"""Jobs that train and apply text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from cohortlab.functions.numbers import round_two_decimals
from cohortlab.functions.text import binary_label, relabel
from cohortlab.operators import evaluation, pretrained
from cohortlab.operators.compact_bayes import CompactModel, load_text_model
from cohortlab.operators.naive_bayes import NaiveBayes, TextModel, cross_validate
from cohortlab.operators.splits import RandomOrder
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.tables import read_table

SPAM, NOT_SPAM = "Spam", "Not Spam"


def train_spam_filter(
    spark: SparkSession,
    messages: str,
    model: str,
    alpha: float = 1.0,
    numbers_per_class: int = 0,
    commonest_terms: int = 0,
) -> TextModel:
    """Fit the spam filter on the labelled messages and save it for later scoring.

    Two mutually exclusive options cap the model size regardless of vocabulary size:
    ``commonest_terms`` keeps only that many of the most frequent terms, and ``numbers_per_class``
    compresses rare terms to fit within that many values per class.
    """
    if numbers_per_class and commonest_terms:
        raise ValueError("give numbers_per_class or commonest_terms, not both")
    labelled_df = read_table(spark, messages, "messages").where("label is not null")
    classifier = NaiveBayes.fit(labelled_df, alpha=alpha)
    if numbers_per_class:
        classifier = CompactModel.of(classifier, numbers_per_class)
    elif commonest_terms:
        classifier = CompactModel.of_commonest(classifier, commonest_terms)
    classifier.save(model)
    return load_text_model(spark, model)


def score_messages(
    spark: SparkSession, messages: str, model: str, output: str
) -> DataFrame:
    """Classify the unlabelled messages with a saved spam filter and write ``predictions``."""
    messages_df = read_table(spark, messages, "messages")
    return _write_predictions(load_text_model(spark, model), messages_df, output)


def detect_spam(
    spark: SparkSession, messages: str, output: str, alpha: float = 1.0
) -> DataFrame:
    """Train a spam filter on the labelled messages and classify the unlabelled ones.

    Writes each unlabelled message's text, class, probability and confidence to ``predictions``.
    """
    messages_df = read_table(spark, messages, "messages")
    model = NaiveBayes.fit(messages_df.where("label is not null"), alpha=alpha)
    return _write_predictions(model, messages_df, output)


def _write_predictions(model: TextModel, messages: DataFrame, output: str) -> DataFrame:
    unlabelled_df = messages.where("label is null").drop("label")
    predictions_df = model.predict(unlabelled_df, "message_id").withColumn(
        "confidence", round_two_decimals(col("probability"))
    )
    scored_df = unlabelled_df.join(predictions_df, "message_id")
    return OutputFolder(output).write(
        "predictions", scored_df if model.classes else scored_df.limit(0)
    )


def label_messages(
    spark: SparkSession,
    messages: str,
    model: str | pretrained.Classifier,
    output: str,
    match: str = pretrained.POSITIVE,
    shown: str = SPAM,
    otherwise: str = NOT_SPAM,
    window_tokens: int = 0,
) -> DataFrame:
    """Label every message with a pretrained model and write ``predictions``.

    ``model`` is a path to an ONNX export or a term weight table, or a classifier instance. The
    predicted label ``match`` is mapped to ``shown``, and all other labels to ``otherwise``.
    ``window_tokens`` sets a neural model's window size; 0 uses the maximum its config allows.
    """
    if isinstance(model, str):
        model = pretrained.load_classifier(spark, model, window_tokens)
    messages_df = read_table(spark, messages, "messages").drop("label")
    classified_df = model.classify(messages_df, "message_id")
    predictions_df = pretrained.relabel_predictions(
        classified_df, match, shown, otherwise
    )
    return OutputFolder(output).write("predictions", predictions_df)


def split_reviews(
    reviews: DataFrame, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add the binary target ``actual`` and a ``split`` column: train, test or new (unlabelled)."""
    is_test = RandomOrder(
        reviews.where("label is not null"), "review_id", seed
    ).holdout(test_share)
    split = when(col("label").isNull(), "new").when(is_test, "test").otherwise("train")
    return reviews.withColumns({"actual": binary_label(), "split": split})


def analyse_sentiment(
    spark: SparkSession,
    reviews: str,
    output: str,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Train a sentiment model, evaluate it on held-out reviews and classify the unlabelled ones.

    Writes ``predictions`` for all reviews, ``accuracy`` and ``report`` for the test set, and
    ``new_reviews`` with the text and sentiment of unlabelled reviews. The vocabulary is built from
    all labelled reviews.
    """
    split_df = split_reviews(read_table(spark, reviews, "reviews"), test_share, seed)
    folder = OutputFolder(output)
    predictions_df = folder.write("predictions", predict_sentiment(split_df))
    test_df = predictions_df.where("split = 'test'")
    folder.write("accuracy", evaluation.accuracy(test_df))
    folder.write("report", evaluation.classification_report(test_df))
    unlabelled_df = split_df.where("label is null").select("review_id", "text")
    sentiments_df = predictions_df.where("split = 'new'").select(
        "review_id", "sentiment"
    )
    folder.write("new_reviews", unlabelled_df.join(sentiments_df, "review_id"))
    return predictions_df


def predict_sentiment(split_df: DataFrame) -> DataFrame:
    """Fit on the training split from :func:`split_reviews` and predict every row.

    Predictions default to 0 if the training split is empty.
    """
    labelled_df = split_df.where("label is not null")
    training_df = labelled_df.withColumn(
        "taught", expr("if(split = 'train', actual, null)")
    )
    return (
        NaiveBayes.fit(training_df, "taught")
        .predict(split_df, "review_id", "actual", "split")
        .selectExpr(
            "review_id", "actual", "split", "coalesce(prediction, 0) as predicted"
        )
        .withColumn("sentiment", relabel(col("predicted"), 1, "Positive", "Negative"))
    )


def cross_validate_sentiment(
    spark: SparkSession, reviews: str, output: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Run k-fold cross-validation of the sentiment model on the labelled reviews.

    Writes ``predictions`` and ``accuracy``, which holds the per-fold accuracies and their mean.
    """
    labelled_df = read_table(spark, reviews, "reviews").where("label is not null")
    fold = RandomOrder(labelled_df, "review_id", seed).folds(folds)
    folds_df = labelled_df.withColumns({"actual": binary_label(), "fold": fold})
    out_of_fold_df = cross_validate(folds_df, "review_id", "actual", folds).selectExpr(
        "review_id", "actual", "fold", "coalesce(prediction, 0) as predicted"
    )
    folder = OutputFolder(output)
    predictions_df = folder.write("predictions", out_of_fold_df)
    folder.write("accuracy", evaluation.compute_fold_accuracy(predictions_df))
    return predictions_df
