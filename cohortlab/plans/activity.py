"""Queries over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs.activity import extract_events
from cohortlab.operators import activity, cohorts, sketches
from cohortlab.sources.scratch import scratch_path
from cohortlab.sources.tables import load_table, table_path


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.parse_events(load_table(spark, data_dir, "activity_log"))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed log lines and write them to an events table."""
    log_path = table_path(data_dir, "activity_log")
    return extract_events(spark, log_path, scratch_path(spark, "events"))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines with their rejection reason, so they can be fixed upstream."""
    return activity.get_rejected_lines(load_table(spark, data_dir, "activity_log"))


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines, duplicates and invalid timestamps per log file."""
    return activity.summarize_file_quality(load_table(spark, data_dir, "activity_log"))


def student_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest logged name and the distinct name count for each student ID."""
    return activity.build_student_directory(_load_events(spark, data_dir))


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's events, numbered in arrival order."""
    return activity.build_activity_history(_load_events(spark, data_dir))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins and submissions per student."""
    totals = activity.student_totals(_load_events(spark, data_dir))
    return totals.select("student_id", "student_name", "logins", "submissions")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by date and activity type."""
    return activity.count_daily_activity(_load_events(spark, data_dir))


def abnormal_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with more logins than logouts."""
    return activity.find_abnormal_logins(
        activity.student_totals(_load_events(spark, data_dir))
    )


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each login session as closed (with its duration), repeated or open."""
    return activity.build_login_sessions(_load_events(spark, data_dir))


def student_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join marks and risk levels with log activity, keeping students from either source."""
    records = load_table(spark, data_dir, "score_records")
    return cohorts.build_student_overview(records, _load_events(spark, data_dir))


def class_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity per class for the students on its roster."""
    roster = load_table(spark, data_dir, "roster")
    return cohorts.count_class_daily_activity(roster, _load_events(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct student count per day and across the whole log."""
    return sketches.active_students(_load_events(spark, data_dir))


def approx_busiest_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most active students (heavy hitters) without keeping a counter per student."""
    return sketches.find_most_active_students(_load_events(spark, data_dir))
