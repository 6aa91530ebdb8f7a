from __future__ import annotations

import pytest
from pyspark.sql.functions import count_distinct

from cohortlab.operators import sketches
from cohortlab.plans import activity, text
from cohortlab.plans.activity_sql import LOG_EVENTS_CTE
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, read_rows

N_EVENTS = 600_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Build events with cardinality above sketch capacity and hot keys near reporting thresholds."""
    id_expr = """case when id % 3 = 0 then 'third' when id % 500 = 1 or id % 1000 = 2 then 'limit'
                      when id % 1000 = 4 then 'below' else concat('S', id div 2) end"""
    return spark.range(N_EVENTS, numPartitions=70).selectExpr(
        f"{id_expr} as student_id", "string(int(log10(id + 1))) as log_date"
    )


def test_student_counts_are_exact_at_low_cardinality(spark, data_dir):
    active_sql = f"""WITH {LOG_EVENTS_CTE}
        SELECT coalesce(e.log_date, 'ALL') AS log_date, count(*) AS n_events,
               count(DISTINCT student_id) AS active_students
        FROM log_events e GROUP BY ROLLUP (e.log_date) HAVING n_events > 0"""
    assert_matches_sql(
        activity.approx_active_students(spark, data_dir), data_dir, active_sql
    )
    busiest_sql = f"""WITH {LOG_EVENTS_CTE}
        SELECT student_id, count(*) AS estimated_events,
               (SELECT count(*) FROM log_events) AS total_events
        FROM log_events GROUP BY student_id
        HAVING count(*) >= 0.0015 * (SELECT count(*) FROM log_events)"""
    assert_matches_sql(
        activity.approx_busiest_students(spark, data_dir), data_dir, busiest_sql
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(crowd):
    exact_df = crowd.rollup("log_date").agg(count_distinct("student_id")).fillna("ALL")
    estimates = dict(sketches.active_students(crowd).drop("n_events").collect())
    assert estimates == pytest.approx(dict(exact_df.collect()), rel=0.05)
    duplicated_df = crowd.union(crowd).repartition(3)
    assert (
        dict(sketches.active_students(duplicated_df).drop("n_events").collect())
        == estimates
    )


def test_finds_heavy_hitters_at_high_cardinality(crowd):
    exact_counts = dict(
        crowd.groupBy("student_id").count().where("count > 2").collect()
    )
    assert exact_counts["below"] < 0.001 * N_EVENTS
    assert exact_counts["limit"] >= 0.002 * N_EVENTS
    heavy_hitters = sketches.find_most_active_students(crowd).collect()
    assert {row.student_id for row in heavy_hitters} == {"third", "limit"}
    for student_id, estimate, total in heavy_hitters:
        assert total == N_EVENTS
        assert abs(estimate - exact_counts[student_id]) <= 0.0005 * N_EVENTS


def test_small_vocabularies_are_counted_exactly(spark, data_dir):
    corpora = {}
    for name in ("messages", "reviews"):
        labelled = (row for row in read_rows(data_dir, name) if row[2] is not None)
        corpora[name] = [brute_force.tokens(row[1]) for row in labelled]
    corpora["both"] = corpora["messages"] + corpora["reviews"]
    assert_rows(
        text.approx_vocabulary_size(spark, data_dir),
        [
            (name, len(c), sum(map(len, c)), len(set().union(*c)))
            for name, c in corpora.items()
        ],
    )


def test_large_vocabulary_estimates_are_within_tolerance(spark):
    def make_corpus(start):
        return spark.range(start, start + 200_000).selectExpr(
            "concat('the w', id) as text"
        )

    sizes_df = sketches.estimate_vocabulary_sizes(
        {"a": make_corpus(0), "b": make_corpus(100_000)}, "both"
    )
    estimates = dict(sizes_df.select("corpus", "n_terms").collect())
    assert estimates == pytest.approx(
        {"a": 200_001, "b": 200_001, "both": 300_001}, rel=0.03
    )
