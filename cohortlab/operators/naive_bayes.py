"""Multinomial naive Bayes with no limit on vocabulary size.

A class's prior is its unsmoothed proportion of the training texts, and a term's likelihood is
``(count in class + alpha) / (class's tokens + alpha * vocabulary size)``. The model is a table of
counts. Held-out counts can be subtracted, so leave-one-out and k-fold validation need one fit and
one scoring pass instead of one of each per held-out set.

A class's *slot* is its index in label order. A term's ``counts`` is a sparse map with entries only
for the classes it occurs in. Scoring starts from a baseline that assumes a zero count for every
term, then adds a log-likelihood correction (*gain*) for each entry. Scores are arrays indexed by
slot, with null for a class that cannot be predicted.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    get,
    isnull,
    lit,
    ln,
    log1p,
    map_filter,
    map_from_arrays,
    map_from_entries,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
    zip_with,
)

from cohortlab.functions.barrier import with_pushdown_barrier, bind_once
from cohortlab.functions.numbers import ratio_or_zero, to_sql_double
from cohortlab.functions.text import tokenize
from cohortlab.operators.classes import (
    MAX_CLASSES,
    ClassLabels,
    to_dense_array,
    sum_per_class,
)
from cohortlab.operators.joins import (
    fits_broadcast,
    frequency_lookup_join,
    salted_join,
    split_by_frequency,
)
from cohortlab.operators.terms import explode_term_counts, explode_tokens
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import collect_at_most, typed_literal, create_small_df

TIE_TOLERANCE = 1e-9
MIN_PROBABILITY = 1e-300
TERM_TOTAL_SQL = "aggregate(map_values(counts), 0L, (total, n) -> total + n)"
_FREQUENCY_SQL = f"{TERM_TOTAL_SQL} as frequency"


def argmax_slot(log_scores: Column) -> Column:
    """Return the first slot within ``TIE_TOLERANCE`` of the top score, or -1 if there is none."""
    is_best = bind_once(
        array_max(log_scores) - TIE_TOLERANCE,
        lambda threshold: transform(log_scores, lambda score: score >= threshold),
    )
    return (array_position(is_best, True) - 1).cast("int")


def posteriors(log_scores: Column) -> Column:
    """Compute class probabilities with a numerically stable softmax. Null scores map to 0."""

    def shifted_exp(max_score: Column) -> Column:
        return transform(
            log_scores, lambda score: coalesce(exp(score - max_score), lit(0.0))
        )

    def normalize(weights: Column) -> Column:
        total = aggregate(weights, lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda denom: transform(weights, lambda x: ratio_or_zero(x, denom))
        )

    return bind_once(bind_once(array_max(log_scores), shifted_exp), normalize)


class TextModel(ABC):
    """Base class for models that score texts against a set of ``classes``.

    In each method, ``keys`` is the text's unique id followed by any small passthrough columns.
    """

    classes: ClassLabels

    @abstractmethod
    def log_scores(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return ``keys`` and ``log_scores`` for each text."""

    def predict(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return ``keys``, ``prediction`` (null if there are no classes) and ``probability``."""
        scores, slot = col("log_scores"), col("slot")
        return (
            self.log_scores(texts, *keys)
            .withColumn("slot", argmax_slot(scores))
            .select(
                *keys,
                self.classes.label(slot).alias("prediction"),
                get(posteriors(scores), slot).alias("probability"),
            )
        )

    def class_probabilities(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return one row per text and class with ``log_score`` and posterior ``probability``."""
        scores = col("log_scores")
        probability = col("pair.probability")
        pairs = arrays_zip(
            scores.alias("log_score"), posteriors(scores).alias("probability")
        )
        thresholded = when(probability >= MIN_PROBABILITY, probability).otherwise(0.0)
        return (
            self.log_scores(texts, *keys)
            .select(*keys, posexplode(pairs).alias("slot", "pair"))
            .withColumn("label", self.classes.label("slot"))
            .select(*keys, "label", "pair.log_score", thresholded.alias("probability"))
        )


@dataclass(frozen=True)
class NaiveBayes(TextModel):
    """A fitted model: per-class totals and a materialized ``terms`` table of ``(term, counts)``."""

    classes: ClassLabels
    n_texts: Sequence[int]
    n_tokens: Sequence[int]
    vocabulary_size: int
    terms: DataFrame
    alpha: float = 1.0

    def __post_init__(self):
        if self.alpha <= 0:
            raise ValueError("the smoothing alpha must be above 0")

    @classmethod
    def fit(
        cls, texts: DataFrame, label_column: str = "label", alpha: float = 1.0
    ) -> NaiveBayes:
        """Fit a model on ``texts``. Texts with a null label contribute only to the vocabulary."""
        labelled_df = texts.where(col(label_column).isNotNull())
        class_sizes = dict(
            collect_at_most(
                labelled_df.groupBy(label_column).count(), MAX_CLASSES, "classes"
            )
        )
        classes = ClassLabels.of(texts, label_column, class_sizes)
        tokens = explode_tokens(
            texts.withColumn("slot", classes.number(label_column)), "slot"
        )
        terms, vocabulary_size, n_tokens = _count_terms(tokens, len(classes))
        n_texts = [class_sizes[label] for label in classes.labels]
        return cls(classes, n_texts, n_tokens, vocabulary_size, terms, alpha)

    @classmethod
    def from_counts(cls, counts: DataFrame, n_texts: dict[str, int]) -> NaiveBayes:
        """Build a model from ``(label, term, n_occurrences)`` and the number of texts per label."""
        classes = ClassLabels.of(counts, "label", n_texts)
        indexed_df = counts.withColumn("slot", classes.number("label"))
        terms, vocabulary_size, n_tokens = _count_terms(
            indexed_df, len(classes), "n_occurrences"
        )
        class_sizes = [n_texts[label] for label in classes.labels]
        return cls(classes, class_sizes, n_tokens, vocabulary_size, terms)

    def save(self, path: str) -> None:
        """Write the model as the tables ``terms`` and ``classes`` under ``path``."""
        totals = zip(self.classes.labels, self.n_texts, self.n_tokens)
        schema = (
            f"label {self.classes.label_type}, n_texts bigint, n_tokens bigint, "
            "vocabulary_size bigint, alpha double"
        )
        rows = [(*row, self.vocabulary_size, self.alpha) for row in totals]
        classes = create_small_df(self.terms.sparkSession, rows, schema)
        OutputFolder(path).write_model({"terms": self.terms}, {"classes": classes})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load a model written by :meth:`save`."""
        terms, totals = OutputFolder(path).read_model(spark, "terms", "classes")
        rows = sorted(collect_at_most(totals, MAX_CLASSES, "classes"))
        return cls(
            ClassLabels.of(totals, "label", (row.label for row in rows)),
            n_texts=[row.n_texts for row in rows],
            n_tokens=[row.n_tokens for row in rows],
            vocabulary_size=rows[0].vocabulary_size if rows else 0,
            terms=terms,
            alpha=rows[0].alpha if rows else 1.0,
        )

    def likelihoods(self) -> DataFrame:
        """Return one row per class and term with its count, log likelihood and log prior."""
        log_likelihood = ln(col("n_occurrences") + self.alpha) - _value_at_slot(
            self._log_sizes()
        )
        return self._per_class().select(
            "label",
            "term",
            "n_occurrences",
            log_likelihood.alias("log_likelihood"),
            _value_at_slot(self.log_priors()).alias("log_prior"),
        )

    def log_scores(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return ``keys`` and ``log_scores`` for each text, ignoring out-of-vocabulary terms."""
        if fits_broadcast(self._gains):
            tokens = explode_tokens(texts, *keys).join(
                broadcast(self._gains), "term", "left"
            )
            sums = sum_per_class(tokens, keys, len(self.classes), gains="{v}")
        else:
            sums = self._sum_frequent_terms_first(texts, keys)
        log_baselines = [
            math.log(self.alpha) - log_denom for log_denom in self._log_sizes()
        ]
        return sums.select(
            *keys,
            _log_scores(_double_array(self.log_priors()), _double_array(log_baselines)),
        )

    def log_priors(self) -> list[float | None]:
        """Return the log of each class's proportion of the training texts."""
        return _log_proportions(self.n_texts)

    def log_likelihoods(self) -> Column:
        """Return an array of per-class log likelihoods for each row of ``terms``."""
        counts = to_dense_array("counts", len(self.classes))
        log_denoms = _double_array(self._log_sizes())
        return zip_with(
            counts, log_denoms, lambda n, log_denom: ln(n + self.alpha) - log_denom
        )

    def leave_one_out(
        self,
        texts: DataFrame,
        id_column: str,
        label_column: str,
        alphas: Sequence[float] = (),
    ) -> DataFrame:
        """Score each training text as if the model had been fitted on all the others.

        Returns the id, the label, ``alpha``, ``log_scores`` and ``prediction`` for each text and
        value in ``alphas``, which defaults to the model's alpha. The full vocabulary is retained,
        and a text with a null label is scored by the full model.
        """
        trials = {
            f"trial_{i}": to_sql_double(alpha)
            for i, alpha in enumerate(alphas or [self.alpha])
        }
        train_count_sql = "({v} - int(slot <=> {c}) * n)"
        gain_exprs = {
            name: f"n * log1p({train_count_sql} / {alpha})"
            for name, alpha in trials.items()
        }
        keys = (id_column, label_column, "slot")
        term_counts = explode_term_counts(
            texts.withColumn("slot", self.classes.number(label_column)), *keys
        )
        lookup_df = self.terms.selectExpr("term", "counts as cells", _FREQUENCY_SQL)
        joined_df = frequency_lookup_join(
            term_counts, lookup_df, ["term"], "left", row_id=[id_column]
        )
        sums = sum_per_class(
            joined_df, keys, len(self.classes), weight="n", **gain_exprs
        )
        stack_args = ", ".join(f"{alpha}, {name}" for name, alpha in trials.items())
        scores = transform("gains", self._score_without_own_text).alias("log_scores")
        return (
            sums.selectExpr(
                *keys, "known", f"stack({len(trials)}, {stack_args}) as (alpha, gains)"
            )
            .select(id_column, label_column, "alpha", scores)
            .withColumn(
                "prediction", self.classes.label(argmax_slot(col("log_scores")))
            )
        )

    def telling_terms(self, top_n: int = 50) -> DataFrame:
        """Return the ``top_n`` terms per class, ranked by add-one smoothed one-vs-rest odds."""
        total = expr(TERM_TOTAL_SQL).alias("total")
        counts = self._per_class(total).selectExpr(
            "*", "n_occurrences as n_inside", "total - n_occurrences as n_outside"
        )
        total_tokens = sum(self.n_tokens)
        n_terms = self.vocabulary_size
        digits = _exact_quotient_digits(
            "n_inside + 1", "n_outside + 1", largest=total_tokens + 1
        )
        rank_window = Window.partitionBy("slot").orderBy(
            *(expr(d).desc() for d in digits), "term"
        )
        offsets = [
            _log_denominator(total_tokens - n, n_terms) - _log_denominator(n, n_terms)
            for n in self.n_tokens
        ]
        log_ratio = expr("ln((n_inside + 1) / (n_outside + 1))") + _value_at_slot(
            offsets
        )
        # Spark applies the rank limit within each task before it shuffles.
        return (
            counts.withColumn("term_rank", row_number().over(rank_window))
            .where(col("term_rank") <= top_n)
            .withColumn("log_ratio", log_ratio)
            .select("label", "term_rank", "term", "n_inside", "n_outside", "log_ratio")
        )

    def _per_class(self, *extra_columns: Column) -> DataFrame:
        counts = posexplode(to_dense_array("counts", len(self.classes))).alias(
            "slot", "n_occurrences"
        )
        exploded_df = self.terms.select("*", *extra_columns).select("*", counts)
        return exploded_df.withColumn("label", self.classes.label("slot"))

    def _log_sizes(self) -> list[float]:
        return [
            _log_denominator(n, self.alpha * self.vocabulary_size)
            for n in self.n_tokens
        ]

    @cached_property
    def _gains(self) -> DataFrame:
        """Each term's per-class log-likelihood gain over the zero-count baseline."""
        gains = transform_values("counts", lambda _, n: log1p(n / self.alpha))
        return self.terms.select("term", gains.alias("cells"), expr(_FREQUENCY_SQL))

    def _sum_frequent_terms_first(
        self, texts: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Sum each text's ``gains`` and ``known`` tokens when the model is too large to broadcast.

        Frequent terms are broadcast and pre-aggregated map-side into one row per text, which is
        then shuffled along with the text's remaining tokens.
        """
        frequent_df, rare_df = split_by_frequency(self._gains, ["term"])
        n_classes = len(self.classes)
        tokens = texts.select(
            *keys, posexplode_outer(tokenize()).alias("_position", "term")
        )
        unmatched_keys = {
            name: when(isnull("cells"), col(name)) for name in ("_position", "term")
        }
        masked_df = tokens.join(broadcast(frequent_df), "term", "left").withColumns(
            unmatched_keys
        )
        gains_map = map_from_arrays(
            typed_literal(list(range(n_classes)), "array<int>"), "gains"
        )
        partial_sums = sum_per_class(
            masked_df, [*keys, *unmatched_keys], n_classes, gains="{v}"
        ).select(
            *keys, "term", "known", when(col("known") > 0, gains_map).alias("_summed")
        )
        joined_df = salted_join(
            partial_sums, rare_df, ["term"], "left", row_id=keys[:1]
        )
        gains_df = joined_df.withColumn("cells", coalesce("_summed", "cells"))
        return sum_per_class(
            gains_df, keys, n_classes, weight="greatest(known, 1)", gains="{v}"
        )

    def _score_without_own_text(self, gains: Column, slot: Column) -> Column:
        """Compute a class's log score with the text subtracted from its own class's totals."""
        is_own_class = col("slot").eqNullSafe(slot).cast("int")
        n_known = col("known")
        n_texts = get(_double_array(self.n_texts), slot) - is_own_class
        total_texts = sum(self.n_texts) - col("slot").isNotNull().cast("int")
        n_tokens = get(_double_array(self.n_tokens), slot) - is_own_class * n_known
        log_denom = ln(n_tokens + col("alpha") * self.vocabulary_size)
        log_likelihood = coalesce(gains + n_known * (ln("alpha") - log_denom), lit(0.0))
        return ln(try_divide(n_texts, total_texts)) + log_likelihood


def cross_validate(
    texts: DataFrame,
    id_column: str,
    label_column: str,
    n_folds: int,
    alpha: float = 1.0,
) -> DataFrame:
    """Compute out-of-fold predictions for labelled texts, using their 1-based ``fold`` column.

    Returns the id, the label, ``fold`` and ``prediction``, which is null if the other folds are
    empty. All folds share the vocabulary of the whole input. Here a slot indexes a
    ``(fold, class)`` pair.
    """
    count_rows = collect_at_most(
        texts.groupBy("fold", label_column).count(), MAX_CLASSES, "fold classes"
    )
    sizes = {(fold - 1, label): n for fold, label, n in count_rows}
    classes = ClassLabels.of(texts, label_column, (label for _, label in sizes))
    n_classes = len(classes)

    fold_offset_sql = f"(fold - 1) * {n_classes}"
    indexed_df = texts.withColumn(
        "slot", expr(fold_offset_sql) + classes.number(label_column)
    )
    terms, vocabulary_size, n_tokens = _count_terms(
        explode_tokens(indexed_df, "slot"), n_folds * n_classes
    )

    log_priors, log_baselines = [], []
    for held_out in range(n_folds):
        train_folds = [fold for fold in range(n_folds) if fold != held_out]
        n_texts = [
            sum(sizes.get((fold, label), 0) for fold in train_folds)
            for label in classes.labels
        ]
        n_train_tokens = [
            sum(n_tokens[fold * n_classes + c] for fold in train_folds)
            for c in range(n_classes)
        ]
        log_priors += _log_proportions(n_texts)
        log_baselines += [
            math.log(alpha) - _log_denominator(n, alpha * vocabulary_size)
            for n in n_train_tokens
        ]

    def compute_out_of_fold_gains(fold: Column) -> Column:
        def compute_gain(c: Column) -> Column:
            total_count = sum(col("by_slot")[i * n_classes + c] for i in range(n_folds))
            return log1p((total_count - col("by_slot")[fold * n_classes + c]) / alpha)

        class_indices = typed_literal(list(range(n_classes)), "array<int>")
        gains = map_from_arrays(class_indices, transform(class_indices, compute_gain))
        return map_filter(gains, lambda _, gain: gain > 0)

    gains_by_fold = transform(
        typed_literal(list(range(n_folds)), "array<int>"), compute_out_of_fold_gains
    )
    dense_df = terms.withColumn(
        "by_slot", with_pushdown_barrier(to_dense_array("counts", n_folds * n_classes))
    )
    lookup_df = materialize(
        dense_df.select("term", gains_by_fold.alias("by_fold"), expr(_FREQUENCY_SQL))
    )
    keys = (id_column, label_column, "fold")
    tokens = frequency_lookup_join(
        explode_tokens(texts, *keys), lookup_df, ["term"], "left", row_id=[id_column]
    )
    gains_df = tokens.withColumn("cells", expr("by_fold[fold - 1]"))
    start = expr(f"{fold_offset_sql} + 1")
    scores = _log_scores(
        *(
            F.slice(_double_array(values), start, n_classes)
            for values in (log_priors, log_baselines)
        )
    )
    return (
        sum_per_class(gains_df, keys, n_classes, gains="{v}")
        .select(*keys, scores)
        .select(
            *keys, classes.label(argmax_slot(col("log_scores"))).alias("prediction")
        )
    )


def _count_terms(
    tokens: DataFrame, n_slots: int, count_sql: str = "1L"
) -> tuple[DataFrame, int, list[int]]:
    """Return a materialized ``(term, counts)`` table, the vocabulary size and per-slot totals."""
    entry = when(col("slot").isNotNull(), struct("slot", "n"))
    terms = materialize(
        tokens.where("term is not null")
        .groupBy("term", "slot")
        .agg(expr(f"sum({count_sql}) as n"))
        .groupBy("term")
        .agg(map_from_entries(sort_array(collect_list(entry))).alias("counts"))
    )
    # Add an extra slot with 1 per term so the same aggregation also yields the vocabulary size.
    exploded_df = terms.selectExpr(f"explode(map_concat(counts, map({n_slots}, 1L)))")
    totals = dict(exploded_df.groupBy("key").sum("value").collect())
    *n_tokens, vocabulary_size = (totals.get(slot, 0) for slot in range(n_slots + 1))
    return terms, vocabulary_size, n_tokens


def _log_scores(log_priors: Column, log_baselines: Column) -> Column:
    """Sum each class's log prior, gains and zero-count log likelihood for every known token."""
    log_likelihoods = zip_with(
        "gains", log_baselines, lambda gain, baseline: gain + col("known") * baseline
    )
    return zip_with(
        log_priors, log_likelihoods, lambda prior, likelihood: prior + likelihood
    ).alias("log_scores")


def _log_proportions(counts: Sequence[int]) -> list[float | None]:
    total = sum(counts)
    return [math.log(count / total) if count else None for count in counts]


def _log_denominator(n_tokens: int, smoothing: float) -> float:
    """Return a likelihood's log denominator, or an unused 0 if the vocabulary is empty."""
    return math.log(n_tokens + smoothing) if smoothing else 0.0


def _double_array(values: Sequence[float | None]) -> Column:
    return typed_literal(list(values), "array<double>")


def _value_at_slot(values: Sequence[float | None]) -> Column:
    return get(_double_array(values), "slot")


def _exact_quotient_digits(numerator: str, divisor: str, largest: int) -> list[str]:
    """Build SQL for long-division digits that sort ratios of integers up to ``largest`` exactly."""
    digit_bits = 63 - largest.bit_length()
    digits = []
    for _ in range(1 + math.ceil(2 * largest.bit_length() / digit_bits)):
        digits.append(f"({numerator}) div ({divisor})")
        numerator = f"shiftleft(mod({numerator}, {divisor}), {digit_bits})"
    return digits
