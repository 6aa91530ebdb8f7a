"""Streaming training and scoring for the spam classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, count, explode

from cohortlab.functions.text import tokenize
from cohortlab.operators.classes import MAX_CLASSES
from cohortlab.operators.compact_bayes import load_text_model
from cohortlab.operators.naive_bayes import NaiveBayes
from cohortlab.sources.small import collect_at_most
from cohortlab.sources.stored import AppendTable, KeyedTable
from cohortlab.streaming.job import AggregateJob, StreamJob

# Tokens are never empty, so the empty string is a safe sentinel term for counting messages.
_MESSAGE_COUNT_TERM = ""
_COUNT_KEY_COLUMNS = ("label", "term")


class SpamScoring(StreamJob):
    """Score unlabelled messages with the classifier at ``model`` and append to ``predictions``."""

    source_table = "messages"

    def __init__(self, spark: SparkSession, output: str, model: str):
        super().__init__(spark, output)
        self._model = load_text_model(spark, model)
        schema = "message_id bigint, prediction string, probability double"
        self.predictions = AppendTable(spark, f"{output}/predictions", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("label is null")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._model.classes:
            self.predictions.append(
                self._model.predict(batch_df, "message_id"), batch_id
            )

    def result(self) -> DataFrame:
        return self.predictions.read()


class SpamTraining(AggregateJob):
    """Train the spam classifier incrementally by aggregating labelled messages into ``counts``.

    Likelihoods change with every batch, so they are computed when the model is read.
    """

    source_table = "messages"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "label string, term string, n_occurrences bigint"
        self.table = KeyedTable(spark, f"{output}/counts", schema, _COUNT_KEY_COLUMNS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        terms = explode(array_append(tokenize(), _MESSAGE_COUNT_TERM)).alias("term")
        tokens_df = stream_df.where("label is not null").select("label", terms)
        return tokens_df.groupBy(*_COUNT_KEY_COLUMNS).agg(
            count("*").alias("n_occurrences")
        )

    def model(self) -> NaiveBayes:
        """Build the classifier as of the last committed batch, ready for scoring or saving."""
        counts_df = self.table.read()
        is_message_count = col("term") == _MESSAGE_COUNT_TERM
        class_counts_df = counts_df.where(is_message_count).select(
            "label", "n_occurrences"
        )
        n_messages = dict(collect_at_most(class_counts_df, MAX_CLASSES, "classes"))
        return NaiveBayes.from_counts(counts_df.where(~is_message_count), n_messages)

    def result(self) -> DataFrame:
        return self.model().likelihoods().where("n_occurrences > 0")
