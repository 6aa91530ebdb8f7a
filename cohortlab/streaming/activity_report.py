"""Incremental updates to the activity report, reading each text log file only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import activity, reports
from cohortlab.sources.files import is_within_folder
from cohortlab.sources.log_files import (
    MAX_FILES_PER_DELIVERY,
    stream_new_files,
    read_delivery,
)
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import collect_at_most
from cohortlab.sources.stored import AppendTable, KeyedTable
from cohortlab.sources.tables import FILES_PER_BATCH
from cohortlab.streaming.job import StreamJob

_SEQ_TYPE = "decimal(38, 0)"
_STUDENT_KEY = ["student_id"]
_DAY_KEY = ["log_date", "activity"]
_STUDENTS_SCHEMA = (
    "student_id string, student_name string, logins bigint, logouts bigint, submissions bigint, "
    f"first_seq {_SEQ_TYPE}, last_seq {_SEQ_TYPE}, first_session_seq {_SEQ_TYPE}"
)
_DAYS_SCHEMA = (
    f"log_date string, activity string, n_events bigint, first_seq {_SEQ_TYPE}"
)
_REJECTS_SCHEMA = f"seq {_SEQ_TYPE}, log_file string, line string, reason string"


class ActivityReport(StreamJob):
    """Monitor a directory of text log files and rewrite ``report`` when new files arrive.

    Only new files are read. Their counts are merged into ``students`` and ``days``, and malformed
    lines go to ``quarantine``. Batches are ordered by arrival and files within a batch by path, so
    the report matches the batch job's when files arrive in path order.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.students = KeyedTable(
            spark, f"{output}/students", _STUDENTS_SCHEMA, _STUDENT_KEY
        )
        self.days = KeyedTable(spark, f"{output}/days", _DAYS_SCHEMA, _DAY_KEY)
        self.quarantine = AppendTable(spark, f"{output}/quarantine", _REJECTS_SCHEMA)

    @classmethod
    def describe_arrivals(cls) -> str:
        return "finished text log files"

    def arrivals(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Return a stream of file paths, since streaming the lines would lose their order."""
        if is_within_folder(self.spark, self.output, input_dir):
            raise ValueError(
                f"the stream would read {self.output} as a part of the log"
            )
        return stream_new_files(self.spark, input_dir, files_per_batch)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if paths := [
            path
            for (path,) in collect_at_most(batch_df, MAX_FILES_PER_DELIVERY, "files")
        ]:
            summary = activity.summarize_log(read_delivery(self.spark, paths, batch_id))
            self.quarantine.append(summary.rejects, batch_id)
            _upsert_counts(
                self.students,
                summary.students,
                _STUDENT_KEY,
                activity.merge_student_totals,
                batch_id,
            )
            _upsert_counts(
                self.days,
                summary.days,
                _DAY_KEY,
                activity.merge_daily_activity,
                batch_id,
            )
        OutputFolder(self.output).write_text("report", self.report().text())

    def report(self) -> reports.Report:
        """Build the report for all processed files using only the stored aggregates."""
        students_df, days_df = (
            materialize(table.read()) for table in (self.students, self.days)
        )
        return reports.activity_report(students_df, days_df)

    def result(self) -> DataFrame:
        return self.report().numbered_lines()


def _upsert_counts(
    table: KeyedTable,
    counts_df: DataFrame,
    key_columns: list[str],
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge ``counts_df`` into the stored totals by key, leaving other rows unchanged."""
    new_df = materialize(counts_df)
    existing_df = table.read(before=batch_id).join(new_df, key_columns, "left_semi")
    table.upsert(merge(existing_df.unionByName(new_df)), batch_id)
