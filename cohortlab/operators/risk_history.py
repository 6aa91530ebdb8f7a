"""Build each student's risk status history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when

from cohortlab.functions.grading import STANDARD_POLICY, GradingPolicy
from cohortlab.operators.ordering import OrderedGroups
from cohortlab.operators.scorecards import grade_records
from cohortlab.sources.scratch import materialize

WITHDRAWN, INCOMPLETE = "Withdrawn", "Incomplete"

# Sort timestamps as wall-clock epoch microseconds so the order is independent of time zone.
_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_MICROSECOND = "interval '0.000001' second"
_CHANGE_EPOCH_MICROS = (
    f"bigint(cast(changed_at - {_EPOCH} as decimal(19, 6)) * 1000000)"
)
_INITIAL_RECORD_MICROS = -(2**63 - 1)


def build_risk_periods(
    records: DataFrame, changes: DataFrame, policy: GradingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return ``(student_id, period_no, status, valid_from, valid_to)`` for each run of one status.

    A student's history is their initial record, if any, followed by their changes in ``changed_at``
    order. For equal timestamps, the change with the highest ``change_id`` is kept. The status is a
    risk level, ``Withdrawn`` or ``Incomplete``. ``valid_from`` is null for a period that starts
    with the initial record, and ``valid_to`` is null for the latest period. Changes may be out of
    order or duplicated; those with a null ``student_id`` or ``changed_at`` are dropped. To handle
    skew, a student with very many changes is split across tasks.
    """
    timeline = _build_status_timeline(records, changes, policy)
    reversed_timeline = materialize(
        timeline.selectExpr("student_id", "-moment as age", "status")
    )
    newest_first = OrderedGroups(reversed_timeline, ["student_id"], ["age", "status"])
    lagged_df = newest_first.rows.withColumn("before", newest_first.next_row())
    transitions = lagged_df.where("status is distinct from before.status")
    period_starts = materialize(
        transitions.selectExpr("student_id", "-age as moment", "status")
    )
    periods = OrderedGroups(period_starts, ["student_id"], ["moment"])
    return periods.rows.select(
        "student_id",
        periods.row_number().alias("period_no"),
        "status",
        _micros_to_timestamp(col("moment")).alias("valid_from"),
        _micros_to_timestamp(periods.next_row()["moment"]).alias("valid_to"),
    )


def _build_status_timeline(
    records: DataFrame, changes: DataFrame, policy: GradingPolicy
) -> DataFrame:
    """Union initial records and deduplicated changes as ``(student_id, moment, status)`` rows."""
    risk_status = coalesce("risk", lit(INCOMPLETE))
    initial_df = grade_records(records, policy).select(
        "student_id", lit(_INITIAL_RECORD_MICROS), risk_status
    )
    status = when(col("withdrawn"), WITHDRAWN).otherwise(risk_status)
    updates_df = (
        grade_records(changes.dropna(subset=["student_id", "changed_at"]), policy)
        .groupBy("student_id", expr(_CHANGE_EPOCH_MICROS).alias("moment"))
        .agg(max_by(status, "change_id").alias("status"))
    )
    return updates_df.union(initial_df)


def _micros_to_timestamp(micros: Column) -> Column:
    return when(
        micros != _INITIAL_RECORD_MICROS, expr(_EPOCH) + expr(_MICROSECOND) * micros
    )
