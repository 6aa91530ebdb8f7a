"""Batch jobs that process the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlab.operators import activity, reports
from cohortlab.operators.joins import lookup_join
from cohortlab.sources.files import is_within_folder
from cohortlab.sources.log_files import read_log_files
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import materialize, scratch_scope
from cohortlab.sources.small import create_small_df
from cohortlab.sources.stored import KeyedTable
from cohortlab.sources.tables import read_table

MAX_LISTED_FILES = 1000


def report_activity(
    spark: SparkSession, logs: str, output: str, recursive: bool = False
) -> reports.Report:
    """Validate text log files and write the activity report.

    Writes ``report`` as text and malformed lines to ``quarantine``. With ``recursive``, subfolders
    (such as one per day) are also read, and ``output`` must be outside ``logs``.
    """
    if recursive and is_within_folder(spark, output, logs):
        raise ValueError(f"a rerun would read {output} as a part of the log")
    summary = activity.summarize_log(read_log_files(spark, logs, recursive))
    folder = OutputFolder(output)
    folder.write("quarantine", summary.rejects)
    report = reports.activity_report(summary.students, summary.days)
    folder.write_text("report", report.text())
    return report


def extract_events(spark: SparkSession, activity_log: str, output: str) -> DataFrame:
    """Parse the valid lines of a log table and write them to ``events``."""
    lines_df = read_table(spark, activity_log, "activity_log")
    return OutputFolder(output).write("events", activity.parse_events(lines_df))


def merge_log_delivery(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Merge a batch of complete log files into the stored student totals."""
    totals = StudentTotals(spark, output)
    with scratch_scope(spark):
        totals.merge(read_table(spark, delivery, "activity_log"))
    return totals.read()


class StudentTotals:
    """Per-student totals with idempotent merges: a redelivered log file is counted only once.

    Processed file names are stored in the same table as the totals, so both are committed
    atomically and stay consistent if the job is interrupted.
    """

    _SCHEMA = (
        "kind string, name string, student_name string, logins bigint, logouts bigint, "
        "submissions bigint, first_seq bigint, last_seq bigint, first_session_seq bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, f"{folder}/student_totals", self._SCHEMA, ["kind", "name"]
        )

    def merge(self, lines_df: DataFrame) -> None:
        """Parse the lines from unprocessed files and upsert totals for the affected students."""
        version = self._table.next_version()
        stored_df = self._table.read()
        processed_files_df = stored_df.where("kind = 'file'").selectExpr(
            "name as log_file"
        )
        incoming_files_df = lines_df.select("log_file").distinct()
        new_files_df = incoming_files_df.join(
            processed_files_df, "log_file", "left_anti"
        )
        file_rows = new_files_df.take(MAX_LISTED_FILES + 1)
        if not file_rows:
            return
        if len(file_rows) <= MAX_LISTED_FILES:
            # An IN filter is pushed down to the scan, which can then skip already processed files.
            new_files_df = create_small_df(
                lines_df.sparkSession, file_rows, new_files_df.schema
            )
            new_lines_df = lines_df.where(
                col("log_file").isin([name for (name,) in file_rows])
            )
        else:
            new_files_df = materialize(new_files_df)
            new_lines_df = lookup_join(
                lines_df, new_files_df, ["log_file"], "left_semi", row_id=["seq"]
            )

        increments_df = materialize(
            activity.student_totals(activity.parse_events(new_lines_df))
        )
        existing_df = _select_student_totals(stored_df).join(
            increments_df, "student_id", "left_semi"
        )
        totals_df = activity.merge_student_totals(
            existing_df.unionByName(increments_df)
        )

        updates_df = totals_df.withColumnRenamed("student_id", "name").withColumn(
            "kind", lit("student")
        )
        file_markers_df = new_files_df.selectExpr("'file' as kind", "log_file as name")
        self._table.upsert(
            updates_df.unionByName(file_markers_df, allowMissingColumns=True), version
        )

    def read(self) -> DataFrame:
        """Return the student totals across all files merged so far."""
        return _select_student_totals(self._table.read()).drop("first_session_seq")


def _select_student_totals(stored_df: DataFrame) -> DataFrame:
    return (
        stored_df.where("kind = 'student'")
        .drop("kind")
        .withColumnRenamed("name", "student_id")
    )
