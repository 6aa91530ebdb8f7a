"""Streaming change data capture (CDC) processing for score records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cohortlab.functions.grading import HIGH_RISK, STANDARD_POLICY, GradingPolicy
from cohortlab.operators.scorecards import deciding_changes, grade_records
from cohortlab.sources.stored import KeyedTable
from cohortlab.sources.tables import read_table
from cohortlab.streaming.job import AggregateJob


class SupportList(AggregateJob):
    """Maintain the high-risk students in ``support_list``, seeded from ``records_path``.

    The streaming state holds each student's highest-precedence change, so out-of-order and
    duplicate changes are safe.
    """

    source_table = "score_changes"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        records_path: str,
        *,
        policy: GradingPolicy = STANDARD_POLICY,
    ):
        super().__init__(spark, output)
        self._records, self._policy = records_path, policy
        schema = (
            "student_id string, student_name string, average double, attendance bigint, "
            "study_hours bigint"
        )
        self.table = KeyedTable(spark, f"{output}/support_list", schema, ["student_id"])

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        graded_df = grade_records(
            read_table(self.spark, self._records, "score_records"), self._policy
        )
        self.table.seed(graded_df.where(col("risk") == HIGH_RISK))
        return super().start(stream_df, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return grade_records(deciding_changes(stream_df), self._policy)

    def store(self, updates_df: DataFrame, batch_id: int) -> bool:
        should_remove = col("withdrawn").eqNullSafe(True) | ~col("risk").eqNullSafe(
            HIGH_RISK
        )
        return self.table.upsert(updates_df, batch_id + 1, remove_if=should_remove)
