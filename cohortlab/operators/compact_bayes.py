"""A naive Bayes model compressed to a fixed number of weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.operators.classes import MAX_CLASSES, ClassLabels, sum_per_class
from cohortlab.operators.joins import lookup_join
from cohortlab.operators.naive_bayes import TERM_TOTAL_SQL, NaiveBayes, TextModel
from cohortlab.operators.terms import explode_tokens
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import collect_at_most, typed_literal, create_small_df

_LABEL_AND_PRIOR_SIZE = 2
_NUMBERS_PER_BUCKET = 32


@dataclass(frozen=True)
class CompactModel(TextModel):
    """A materialized ``terms`` table of ``(term, weights)``, plus hash buckets for other terms.

    Predictions depend only on differences between classes, so weights are log likelihoods relative
    to the first class, which needs no weight. Each term therefore stores one value per class,
    counting the term itself.
    """

    classes: ClassLabels
    log_priors: Sequence[float]
    terms: DataFrame
    bucket_weights: Sequence[Sequence[float]]

    @classmethod
    def of(cls, model: NaiveBayes, budget_per_class: int) -> CompactModel:
        """Keep exact weights for the most important terms and hash the rest into buckets.

        A term's importance (``sway``) is its frequency times the range of its log likelihoods. If
        the whole vocabulary fits the budget, no buckets are used and predictions match ``model``.
        """
        capacity = max(0, budget_per_class - _LABEL_AND_PRIOR_SIZE)
        n_buckets = (
            capacity // _NUMBERS_PER_BUCKET if model.vocabulary_size > capacity else 0
        )
        term_weights = _compute_term_weights(model)
        ranked_terms = term_weights.orderBy(desc("sway"), "term")
        top_terms = materialize(
            ranked_terms.limit(capacity - n_buckets).select("term", "weights")
        )
        bucket_weights = [[0.0] * n_buckets for _ in model.classes.labels[1:]]
        if n_buckets:
            for pos, bucket, weight in _compute_bucket_weights(
                term_weights.join(top_terms, "term", "left_anti"), n_buckets
            ):
                bucket_weights[pos][bucket] = weight
        return cls(model.classes, model.log_priors(), top_terms, bucket_weights)

    @classmethod
    def of_commonest(cls, model: NaiveBayes, n_terms: int) -> CompactModel:
        """Keep only the ``n_terms`` most frequent terms, breaking ties by code point order.

        Weights are unchanged from ``model``, so only predictions that relied on rare terms differ.
        """
        ranked_terms = _compute_term_weights(model).orderBy(desc("frequency"), "term")
        top_terms = materialize(ranked_terms.limit(n_terms).select("term", "weights"))
        return cls(
            model.classes,
            model.log_priors(),
            top_terms,
            [[] for _ in model.classes.labels[1:]],
        )

    def save(self, path: str) -> None:
        """Write the model as the tables ``terms`` and ``classes`` under ``path``."""
        schema = (
            f"label {self.classes.label_type}, log_prior double, buckets array<double>"
        )
        rows = zip(self.classes.labels, self.log_priors, [[], *self.bucket_weights])
        classes_df = create_small_df(self.terms.sparkSession, rows, schema)
        OutputFolder(path).write_model({"terms": self.terms}, {"classes": classes_df})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompactModel:
        """Load a model written by :meth:`save`."""
        terms_df, classes_df = OutputFolder(path).read_model(spark, "terms", "classes")
        rows = sorted(collect_at_most(classes_df, MAX_CLASSES, "classes"))
        classes = ClassLabels.of(classes_df, "label", (row.label for row in rows))
        bucket_weights = [row.buckets for row in rows[1:]]
        return cls(classes, [row.log_prior for row in rows], terms_df, bucket_weights)

    def log_scores(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return ``keys`` and ``log_scores`` per text, up to a constant shared by all classes."""
        tokens = lookup_join(
            explode_tokens(texts, *keys), self.terms, ["term"], "left", row_id=keys[:1]
        )
        weights = col("weights")
        if weights_by_bucket := list(zip(*self.bucket_weights)):
            fallback = typed_literal(weights_by_bucket, "array<array<double>>")[
                _term_bucket(len(weights_by_bucket))
            ]
            weights = coalesce(weights, when(col("term").isNotNull(), fallback))
        class_indices = typed_literal(list(range(1, len(self.classes))), "array<int>")
        weighted_tokens = tokens.withColumn(
            "cells", map_from_arrays(class_indices, weights)
        )
        priors = typed_literal(list(self.log_priors), "array<double>")
        scores = zip_with(priors, "sums", lambda prior, total: prior + total).alias(
            "log_scores"
        )
        return sum_per_class(
            weighted_tokens, keys, len(self.classes), sums="{v}"
        ).select(*keys, scores)


def load_text_model(spark: SparkSession, path: str) -> TextModel:
    """Load the full or compact model at ``path``, detecting its type from the schema."""
    (classes_df,) = OutputFolder(path).read_model(spark, "classes")
    return (CompactModel if "buckets" in classes_df.columns else NaiveBayes).load(
        spark, path
    )


def _compute_term_weights(model: NaiveBayes) -> DataFrame:
    return model.terms.withColumn(
        "logs", with_pushdown_barrier(model.log_likelihoods())
    ).selectExpr(
        "term",
        "transform(slice(logs, 2, size(logs)), log -> log - logs[0]) as weights",
        f"{TERM_TOTAL_SQL} as frequency",
        f"{TERM_TOTAL_SQL} * (array_max(logs) - array_min(logs)) as sway",
    )


def _term_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("term"), lit(n_buckets))


def _compute_bucket_weights(remaining_terms: DataFrame, n_buckets: int) -> list:
    """Return the mean token weight per class and bucket as ``(class_index - 1, bucket, weight)``.

    Out-of-vocabulary terms, which the full model ignores, also hash into the buckets. They are
    about as frequent as terms seen once in training, so those terms count with a weight of 0.
    """
    exploded_weights = remaining_terms.select(
        "term", "frequency", posexplode("weights")
    )
    weighted_sum_sql = (
        "sum(cast(if(frequency > 1, col, 0) as decimal(12, 8)) * frequency)"
    )
    mean_weight = expr(f"double({weighted_sum_sql}) / greatest(sum(frequency), 1)")
    return (
        exploded_weights.groupBy("pos", _term_bucket(n_buckets))
        .agg(mean_weight)
        .collect()
    )
