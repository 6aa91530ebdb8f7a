"""Validate a learning platform's log and aggregate its events.

``lines`` has the columns ``(seq, log_file, line)``, where ``seq`` is a unique sequence number in
arrival order. ``events`` is the output of :func:`parse_events`. Dates and times remain strings, so
invalid timestamps are preserved.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.functions.log_format import (
    FIELD_PATTERNS,
    LOGIN,
    LOGOUT,
    REJECT_PREFIX,
    SUBMISSION,
    normalize_log_line,
    extract_entry_fields,
    to_epoch_minute,
    strip_whitespace,
)
from cohortlab.operators.ordering import OrderedGroups, with_row_number
from cohortlab.sources.scratch import materialize

_IS_SESSION_EVENT = f"activity in ('{LOGIN}', '{LOGOUT}')"
ACTIVITY_BY_COUNT_COLUMN = {
    "logins": LOGIN,
    "logouts": LOGOUT,
    "submissions": SUBMISSION,
}


def _with_canonical_entry(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "entry", with_pushdown_barrier(normalize_log_line(col("line")))
    )


def _event_minute() -> Column:
    return to_epoch_minute(col("log_date"), col("log_time"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Trim each line and assign a 1-based ``line_no`` across all files."""
    trimmed = lines.select("seq", strip_whitespace(col("line")).alias("line"))
    return with_row_number(trimmed, "line_no", [], ["seq"]).select("line_no", "line")


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``seq`` and five string fields, keeping duplicates."""
    valid_lines = _with_canonical_entry(lines).where("entry is not null")
    return valid_lines.select("seq", *extract_entry_fields(col("entry")))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines, trimmed but not truncated, with their rejection reasons."""
    return _with_reject_reason(_with_canonical_entry(lines).where("entry is null"))


def split_events_and_rejects(
    lines: DataFrame, fields: Collection[str] = tuple(FIELD_PATTERNS)
) -> tuple[DataFrame, DataFrame]:
    """Split the log into parsed events and rejected lines in a single scan.

    The results match :func:`parse_events`, limited to ``fields``, and :func:`get_rejected_lines`.
    Each task materializes its validated rows without a shuffle. Events and rejects are written to
    separate files, so neither result scans the other's, and repetitive fields compress well.
    """
    validated = _with_canonical_entry(lines)
    is_event = col("entry").isNotNull()
    reject_cols = (
        when(~is_event, col(name)).alias(name) for name in ("log_file", "line")
    )
    event_cols = extract_entry_fields(col("entry"))
    combined = validated.select(
        "seq", is_event.alias("is_event"), *reject_cols, *event_cols
    )
    projected = combined.select("seq", "log_file", "line", *fields, "is_event")
    materialized = materialize(projected, split_by="is_event")
    events = materialized.where("is_event")
    rejects = materialized.where("not is_event")
    return events.select("seq", *fields), _with_reject_reason(rejects)


def _with_reject_reason(malformed: DataFrame) -> DataFrame:
    rejects = malformed.select(
        "seq", "log_file", strip_whitespace(col("line")).alias("line")
    )
    return rejects.withColumn("reason", concat(lit(REJECT_PREFIX), "line"))


def activity_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``logins``, ``logouts`` and ``submissions``."""
    return [
        expr(f"count_if(activity = '{activity}') as {name}")
        for name, activity in ACTIVITY_BY_COUNT_COLUMN.items()
    ]


def merge_student_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge totals from disjoint sets of events, keeping each student's earliest name."""
    return partial_totals.groupBy("student_id").agg(
        expr("min_by(student_name, first_seq) as student_name"),
        *(expr(f"sum({name}) as {name}") for name in ACTIVITY_BY_COUNT_COLUMN),
        expr("min(first_seq) as first_seq"),
        expr("max(last_seq) as last_seq"),
        expr("min(first_session_seq) as first_session_seq"),
    )


def student_totals(events: DataFrame) -> DataFrame:
    """Return each student's earliest name, activity counts, and first and last event ``seq``.

    Grouping by name first keeps the aggregates numeric, so Spark can use a hash aggregate.
    Selecting a name in that step would force a sort of the events.
    """
    by_name = events.groupBy("student_id", "student_name").agg(
        *activity_count_aggs(),
        expr("min(seq) as first_seq"),
        expr("max(seq) as last_seq"),
        expr(f"min(if({_IS_SESSION_EVENT}, seq, null)) as first_session_seq"),
    )
    return merge_student_totals(by_name)


def build_student_directory(events: DataFrame) -> DataFrame:
    """Return the earliest name and the number of distinct names for each student id."""
    names = events.groupBy("student_id", "student_name").agg(F.min("seq").alias("seq"))
    return names.groupBy("student_id").agg(
        min_by("student_name", "seq").alias("student_name"),
        F.min("seq").alias("first_seq"),
        count("*").alias("n_names"),
    )


def extra_logins() -> Column:
    """Return logins minus logouts for :func:`student_totals` rows, or null if not positive.

    Event order is ignored.
    """
    return expr("if(logins > logouts, logins - logouts, null)")


def find_abnormal_logins(totals: DataFrame) -> DataFrame:
    """Return students with :func:`extra_logins` and the ``seq`` of their first login or logout."""
    first_seq = col("first_session_seq").alias("first_seq")
    flagged = totals.where(extra_logins().isNotNull())
    return flagged.select("student_id", extra_logins().alias("extra_logins"), first_seq)


def count_daily_activity(events: DataFrame) -> DataFrame:
    """Count events by date and activity, keeping the first ``seq`` of each group."""
    return events.groupBy("log_date", "activity").agg(
        count("*").alias("n_events"), F.min("seq").alias("first_seq")
    )


def merge_daily_activity(partial_days: DataFrame) -> DataFrame:
    """Merge :func:`count_daily_activity` results from disjoint sets of events."""
    return partial_days.groupBy("log_date", "activity").agg(
        F.sum("n_events").alias("n_events"), F.min("first_seq").alias("first_seq")
    )


class LogSummary(NamedTuple):
    """Results of :func:`student_totals`, :func:`count_daily_activity` and
    :func:`get_rejected_lines`.
    """

    students: DataFrame
    days: DataFrame
    rejects: DataFrame


def summarize_log(lines: DataFrame) -> LogSummary:
    """Compute the activity report's inputs in one scan of the log, without shuffling rejects."""
    events, rejects = split_events_and_rejects(
        lines, ["student_id", "student_name", "activity", "log_date"]
    )
    return LogSummary(student_totals(events), count_daily_activity(events), rejects)


def build_activity_history(events: DataFrame) -> DataFrame:
    """Number each student's events in arrival order as ``event_no``."""
    numbered = with_row_number(
        events.drop("student_name"), "event_no", ["student_id"], ["seq"]
    )
    return numbered.select(
        "student_id", "event_no", "seq", "activity", "log_date", "log_time"
    )


def build_login_sessions(events: DataFrame) -> DataFrame:
    """Classify each login by what follows it in event time: a logout, another login or nothing.

    Events with invalid timestamps cannot be ordered and are dropped.
    """
    session_events = events.where(_IS_SESSION_EVENT).select(
        "student_id", _event_minute().alias("minute"), "seq", "activity"
    )
    valid_events = materialize(session_events).where("minute is not null")
    groups = OrderedGroups(valid_events, ["student_id"], ["minute", "seq", "activity"])
    logins = groups.rows.withColumn("next", groups.next_row()).where(
        col("activity") == LOGIN
    )

    is_closed = col("next.activity") == LOGOUT
    outcome = (
        when(is_closed, "closed")
        .when(col("next").isNull(), "open")
        .otherwise("repeated")
    )
    return logins.select(
        col("seq").alias("login_seq"),
        "student_id",
        outcome.alias("outcome"),
        when(is_closed, col("next.seq")).alias("logout_seq"),
        when(is_closed, col("next.minute") - col("minute")).alias("duration_minutes"),
    )


def compute_login_deltas(events: DataFrame) -> DataFrame:
    """Return logins and logouts with ``step``, the change in the login balance (1 or -1)."""
    return events.where(_IS_SESSION_EVENT).selectExpr(
        "seq",
        "student_id",
        "log_date",
        "log_time",
        f"if(activity = '{LOGIN}', 1L, -1L) as step",
    )


def find_login_alerts(ledger: DataFrame, threshold: int = 2) -> DataFrame:
    """Return the logins that leave a student with at least ``threshold`` open logins.

    The materialized ``ledger`` contains :func:`compute_login_deltas` rows, plus one row per student
    with a null ``seq`` and the ``closing_balance`` after those deltas. That row sorts first and the
    deltas are subtracted from newest to oldest, which avoids aggregating an opening balance and
    joining on a skewed student key.
    """
    df = ledger.withColumn("age", bitwise_not("seq")).drop("seq")
    change = expr("coalesce(closing_balance, -step)")
    df = df.withColumn("change", change).drop("closing_balance", "step")
    groups = OrderedGroups(df, ["student_id"], ["age"])
    balance_after_event = groups.running_total(col("change")) - col("change")
    return (
        groups.rows.withColumn("open_logins", balance_after_event)
        .where(f"age is not null and change = -1 and open_logins >= {threshold}")
        .selectExpr("~age as seq", "student_id", "log_date", "log_time", "open_logins")
    )


def summarize_file_quality(lines: DataFrame) -> DataFrame:
    """Count lines, events, rejects, invalid timestamps and duplicate events per log file.

    An event is a duplicate if an earlier event anywhere in the log has the same five fields. Lines
    are pre-aggregated by file and a 128-bit hash of those fields, so their text is never shuffled
    and each window partition holds one row per file regardless of the number of duplicates.
    """
    dedup_keys = ["high", "low", "is_event", "is_real"]
    line_counts = (
        _with_canonical_entry(lines)
        .select("seq", "log_file", "entry", *extract_entry_fields(col("entry")))
        .withColumns({"high": xxhash64("entry"), "low": xxhash64(lit(1), "entry")})
        .withColumns(
            {
                "is_event": col("entry").isNotNull(),
                "is_real": _event_minute().isNotNull(),
            }
        )
        .groupBy("log_file", *dedup_keys)
        .agg(count("*").alias("n"), F.min("seq").alias("seq"))
    )
    is_first = col("seq") == F.min("seq").over(Window.partitionBy(*dedup_keys))
    return (
        line_counts.withColumn("is_first", is_first)
        .groupBy("log_file")
        .agg(
            expr("sum(n) as n_lines"),
            expr("sum(if(is_event, n, 0)) as n_events"),
            expr("sum(if(is_event, 0, n)) as n_rejects"),
            expr("sum(if(is_event and not is_real, n, 0)) as n_impossible"),
            expr("sum(if(is_event, n - int(is_first), 0)) as n_repeats"),
        )
    )
