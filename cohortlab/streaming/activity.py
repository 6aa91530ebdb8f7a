"""Streaming ingestion, aggregation and alerting for the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from cohortlab.functions.log_format import FIELD_PATTERNS
from cohortlab.operators import activity
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import create_small_df
from cohortlab.sources.stored import AppendTable, KeyedTable
from cohortlab.streaming.job import AggregateJob, OrderedJob, StreamJob


class LogIngest(StreamJob):
    """Append well-formed lines to ``events`` and malformed lines to ``quarantine``."""

    source_table = "activity_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        fields = ", ".join(f"{name} string" for name in FIELD_PATTERNS)
        self.events = AppendTable(spark, f"{output}/events", f"seq bigint, {fields}")
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", "seq bigint, log_file string, reason string"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df, rejects_df = activity.split_events_and_rejects(batch_df)
        self.events.append(events_df, batch_id)
        self.quarantine.append(rejects_df, batch_id)

    def result(self) -> DataFrame:
        accepted_df = self.events.read().withColumn("accepted", lit(True))
        rejected_df = self.quarantine.read().withColumn("accepted", lit(False))
        lines_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        return lines_df.select("seq", "accepted", *FIELD_PATTERNS, "reason")


class ActivitySummary(AggregateJob):
    """Maintain per-student login and submission counts and abnormal-login flags in ``students``."""

    source_table = "activity_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "student_id string, student_name string, logins bigint, submissions bigint, "
            "login_balance bigint, is_abnormal boolean"
        )
        self.table = KeyedTable(spark, f"{output}/students", schema, ["student_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            activity.parse_events(stream_df)
            .groupBy("student_id")
            .agg(
                min_by("student_name", "seq").alias("student_name"),
                *activity.activity_count_aggs(),
            )
            .selectExpr(
                "*",
                "logins - logouts as login_balance",
                "logins > logouts as is_abnormal",
            )
        )


class DailyActivity(AggregateJob):
    """Maintain event counts by date and activity in ``days``; late data updates past dates."""

    source_table = "activity_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "log_date string, activity string, n_events bigint"
        self.table = KeyedTable(
            spark, f"{output}/days", schema, ["log_date", "activity"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return activity.count_daily_activity(activity.parse_events(stream_df)).drop(
            "first_seq"
        )


class LoginAlerts(OrderedJob):
    """Append to ``alerts`` each login that leaves a student with multiple open sessions.

    A batch that is out of ``seq`` order raises an error. Closing balances come from a streaming sum
    with partial aggregation, and each batch's running balances are derived from them in chunks.
    This avoids sending all events for a hot key to one task, as a per-student stateful function
    would.
    """

    source_table = "activity_log"

    def __init__(self, spark: SparkSession, output: str, threshold: int = 2):
        super().__init__(spark, output)
        self.threshold = threshold
        self.alerts = AppendTable(
            spark,
            f"{output}/alerts",
            "seq bigint, student_id string, log_date string, log_time string, open_logins bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deltas_df = activity.compute_login_deltas(activity.parse_events(stream_df))
        balances_df = deltas_df.groupBy("student_id").agg(
            F.sum("step").alias("closing_balance")
        )
        return deltas_df.unionByName(balances_df, allowMissingColumns=True)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        seq_range = Observation()
        updates_df = materialize(
            batch_df.observe(seq_range, F.min("seq"), F.max("seq"))
        )
        bounds_df = create_small_df(
            self.spark, [(seq,) for seq in seq_range.get.values()], "seq bigint"
        )
        self.check_order(bounds_df, batch_id)
        self.alerts.append(
            activity.find_login_alerts(updates_df, self.threshold), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
