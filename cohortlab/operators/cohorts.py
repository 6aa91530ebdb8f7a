"""Views that join the activity log, score records and class roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from cohortlab.functions.grading import STANDARD_POLICY, GradingPolicy
from cohortlab.operators.activity import (
    ACTIVITY_BY_COUNT_COLUMN,
    activity_count_aggs,
    student_totals,
)
from cohortlab.operators.joins import fits_broadcast, lookup_join
from cohortlab.operators.scorecards import grade_records
from cohortlab.sources.scratch import materialize


def join_roster(roster: DataFrame, student_metrics: DataFrame) -> DataFrame:
    """Add ``class_id`` from the roster, repeating a student's rows for each enrolled class.

    Pre-aggregate ``student_metrics``: the join fans out every row of a highly active student.
    """
    enrollments = materialize(
        roster.where("student_id is not null")
        .select("class_id", "student_id")
        .distinct()
    )
    if fits_broadcast(enrollments):
        return student_metrics.join(broadcast(enrollments), "student_id")
    return lookup_join(
        enrollments,
        materialize(student_metrics),
        ["student_id"],
        "inner",
        enrollments.columns,
    )


def count_class_daily_activity(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Count active students and activities per class and date."""
    student_daily_counts = events.groupBy("student_id", "log_date").agg(
        *activity_count_aggs()
    )
    return (
        join_roster(roster, student_daily_counts)
        .groupBy("class_id", "log_date")
        .agg(
            count("*").alias("active_students"),
            *(F.sum(name).alias(name) for name in ACTIVITY_BY_COUNT_COLUMN),
        )
    )


def build_student_overview(
    records: DataFrame, events: DataFrame, policy: GradingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Combine average score, risk and activity totals for every student in either source."""
    graded = grade_records(records, policy).withColumn("has_record", lit(True))
    activity_totals = student_totals(events).withColumnRenamed(
        "student_name", "name_in_log"
    )
    return graded.join(activity_totals, "student_id", "full").selectExpr(
        "student_id",
        "coalesce(student_name, name_in_log) as student_name",
        "has_record is not null as has_record",
        "logins is not null as has_events",
        "average",
        "risk",
        "coalesce(logins, 0) as logins",
        "coalesce(submissions, 0) as submissions",
        "coalesce(logins - logouts, 0) as login_balance",
    )
