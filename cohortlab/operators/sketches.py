"""Approximate aggregations in bounded memory, using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from cohortlab.functions.shards import task_shard
from cohortlab.functions.text import tokenize

# The count error of a frequent-items sketch is at most this factor * total count / capacity.
_FREQUENT_ITEMS_ERROR = 3.5


def _approx_distinct_by_key(
    df: DataFrame,
    key: str,
    value_column: str,
    overall: str,
    lg_size: int,
    **counts: Column,
) -> DataFrame:
    """Compute exact ``counts`` and a distinct count ``estimate`` per key.

    The result includes a grand total row labelled ``overall``. A theta sketch retains the
    ``2 ** lg_size`` smallest hashes, so it is exact up to that many distinct values and is
    unaffected by row order or duplicates.
    """
    partial_sketches = (
        df.withColumn("shard", task_shard())
        .groupBy(key, "shard")
        .agg(
            theta_sketch_agg(value_column, lg_size).alias("sketch"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    merged = partial_sketches.rollup(key).agg(
        *(F.sum(name).alias(name) for name in counts),
        theta_sketch_estimate(theta_union_agg("sketch", lg_size)).alias("estimate"),
    )
    return merged.fillna(overall, [key])


def active_students(events: DataFrame, lg_size: int = 14) -> DataFrame:
    """Count events and estimate distinct students (about 0.8% error) per date and for ``ALL``."""
    daily_counts = _approx_distinct_by_key(
        events, "log_date", "student_id", "ALL", lg_size, n_events=F.count("*")
    )
    return daily_counts.where("n_events > 0").withColumnRenamed(
        "estimate", "active_students"
    )


def estimate_vocabulary_sizes(
    corpora: Mapping[str, DataFrame], overall: str, lg_size: int = 16
) -> DataFrame:
    """Count texts, tokens and distinct terms (about 0.4% error) per corpus and overall."""

    def tokenize_corpus(name: str) -> DataFrame:
        texts = corpora[name]
        tokens = texts.select(posexplode_outer(tokenize()).alias("pos", "term"))
        # A placeholder row keeps an empty corpus in the result without affecting any count.
        placeholder = texts.sparkSession.range(1, numPartitions=1).selectExpr(
            "-1 as pos", "null as term"
        )
        return tokens.unionByName(placeholder).withColumn("corpus", lit(name))

    tokens = reduce(DataFrame.unionByName, map(tokenize_corpus, corpora))
    counts = {
        "n_texts": expr("count_if(coalesce(pos, 0) = 0)"),
        "n_tokens": F.count("term"),
    }
    sizes = _approx_distinct_by_key(
        tokens, "corpus", "term", overall, lg_size, **counts
    )
    return sizes.withColumnRenamed("estimate", "n_terms")


def find_most_active_students(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the most active students (heavy hitters) with a frequent-items sketch.

    The result includes every student with at least ``min_share`` of all events, and none with less
    than half that share. The count error is at most ``min_share / 4`` of the total event count.
    """
    max_error = min_share / 4
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_candidates = math.ceil(2 / min_share)
    partial_sketches = (
        events.withColumn("shard", task_shard())
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(student_id, {capacity}) as sketch"),
            F.count("*").alias("n_events"),
        )
    )
    # Group by a constant so that empty input returns no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) as sketch"),
        F.sum("n_events").alias("total_events"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) as (student_id, estimated_events)",
        "total_events",
    ).where(col("estimated_events") >= col("total_events") * (min_share - max_error))


def estimate_class_score_quantiles(
    report_cards: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of the non-null average scores per class, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("average", probabilities, math.ceil(1 / rank_error))
    return (
        report_cards.where("average is not null")
        .groupBy("class_id")
        .agg(F.count("*").alias("n_scored"), quantiles.alias("score"))
        .withColumn("pct", lit(list(percentiles)))
        .select("class_id", "n_scored", inline(arrays_zip("pct", "score")))
        .select("class_id", "pct", "n_scored", "score")
    )
