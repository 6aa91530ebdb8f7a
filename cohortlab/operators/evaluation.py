"""Evaluation metrics. Each function scans the predictions once and retains only counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    inline,
    sort_array,
    struct,
    try_divide,
)

from cohortlab.functions.numbers import ZERO_TOLERANCE, ratio_or_zero, to_sql_double

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _with_global_aggregates(summary: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row of ``summary``, which must be small."""
    rows = collect_list(struct(*summary.columns)).alias("rows")
    aggregated_df = summary.agg(
        rows, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(inline("rows"), *aggregates)


def accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_rows``, ``n_correct`` and ``accuracy`` of ``predicted`` vs. ``actual`` by keys."""
    counts = predictions.groupBy(*keys).agg(
        count("*").alias("n_rows"), F.expr("count_if(actual = predicted) as n_correct")
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def compute_fold_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per ``fold``, plus the unweighted mean in a row named ``mean``."""
    fold_accuracy = accuracy(predictions, "fold").withColumn(
        "fold", col("fold").cast("string")
    )
    rollup_df = fold_accuracy.rollup("fold").agg(
        F.sum("n_rows").alias("n_rows"), avg("accuracy").alias("accuracy")
    )
    return rollup_df.fillna("mean", ["fold"])


def flag_best_trials(trials: DataFrame, *rank_by: Column | str) -> DataFrame:
    """Add ``is_best`` to a small parameter search result: true where ``rank_by`` is highest."""
    scored_trials = _with_global_aggregates(
        trials.withColumn("merit", struct(*rank_by)), best=F.max("merit")
    )
    return scored_trials.select(*trials.columns, F.expr("merit = best as is_best"))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support of ``predicted`` against ``actual``.

    Returns one row per class found in either column, followed by ``accuracy`` (in the F1 column),
    ``macro avg`` and ``weighted avg``. Undefined ratios are 0.
    """
    confusion = predictions.groupBy("actual", "predicted").count()
    stacked_counts = confusion.selectExpr(
        "stack(2, string(actual), count, 0L, if(actual = predicted, count, 0L),"
        " string(predicted), 0L, count, 0L) as (row_name, support, flagged, hits)"
    )
    support = F.sum("support")
    n_predicted = F.sum("flagged")
    true_positives = F.sum("hits")
    class_metrics = stacked_counts.groupBy("row_name").agg(
        ratio_or_zero(true_positives, n_predicted).alias("precision_score"),
        ratio_or_zero(true_positives, support).alias("recall_score"),
        ratio_or_zero(2 * true_positives, support + n_predicted).alias("f1_score"),
        support.alias("support"),
        true_positives.alias("hits"),
    )

    def summary_row_sql(name: str, metric_exprs: Sequence[str]) -> str:
        fields = ", ".join(
            f"double({expr}) as {metric}"
            for expr, metric in zip(metric_exprs, _METRIC_COLUMNS)
        )
        return f"struct('{name}' as row_name, {fields}, sum(support) as support)"

    summary_rows = [
        summary_row_sql("accuracy", ["null", "null", "sum(hits) / sum(support)"]),
        summary_row_sql("macro avg", [f"avg({metric})" for metric in _METRIC_COLUMNS]),
        summary_row_sql(
            "weighted avg",
            [f"sum({metric} * support) / sum(support)" for metric in _METRIC_COLUMNS],
        ),
    ]
    class_rows = sort_array(
        collect_list(struct("row_name", *_METRIC_COLUMNS, "support"))
    )
    report_rows = concat(class_rows, F.expr(f"array({', '.join(summary_rows)})"))
    return (
        class_metrics.agg(report_rows.alias("rows"))
        .select(inline("rows"))
        .where("support is not null")
    )


def compute_threshold_curve(
    predictions: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute precision and recall for ``is_target`` at each ``probability`` threshold."""

    def threshold_counts_sql(threshold_pct: int) -> str:
        is_flagged_sql = (
            f"probability >= {to_sql_double(threshold_pct / 100 - ZERO_TOLERANCE)}"
        )
        return (
            f"struct({threshold_pct} as threshold_pct, count_if({is_flagged_sql}) as n_flagged,"
            f" count_if({is_flagged_sql} and is_target) as n_caught)"
        )

    totals = predictions.selectExpr(
        f"array({', '.join(map(threshold_counts_sql, threshold_pcts))}) as points",
        "count_if(is_target) as n_targets",
    )
    return totals.select(inline("points"), "n_targets").select(
        "threshold_pct",
        "n_flagged",
        "n_caught",
        ratio_or_zero("n_caught", "n_flagged").alias("precision_score"),
        ratio_or_zero("n_caught", "n_targets").alias("recall_score"),
    )


def compute_model_agreement(
    predictions: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Compute the row count and share of all rows for each pair of two models' predictions."""
    pair_counts = predictions.groupBy(first_col, second_col).agg(
        count("*").alias("n_rows")
    )
    return _with_global_aggregates(pair_counts, total=F.sum("n_rows")).select(
        first_col, second_col, "n_rows", F.expr("n_rows / total as share")
    )
