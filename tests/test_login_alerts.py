"""Test login alerts on edge-case micro-batches. All log lines, valid or corrupt, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from cohortlab.streaming.activity import LoginAlerts
from tests.support import assert_rows, write_rows


def make_event(seq, event_type, student_id="S1"):
    return seq, "a.log", f"{student_id} | Ola | {event_type} | 2025-01-01 | 10:00"


@pytest.fixture
def deliver(spark, tmp_path):
    def process_batch(batch_name, *rows):
        write_rows(tmp_path / "inbox" / f"{batch_name}.parquet", "activity_log", rows)
        job = LoginAlerts(spark, str(tmp_path / "out"))
        return job.catch_up(job.arrivals(str(tmp_path / "inbox"))).select(
            "seq", "open_logins"
        )

    return process_batch


def test_materialized_batch_is_not_reaggregated_for_initial_login_counts(
    deliver, written_plans
):
    assert_rows(deliver("a", make_event(2, "LOGIN"), make_event(1, "LOGIN")), [(2, 2)])
    (alerts_plan,) = (plan for plan in written_plans if "FileScan parquet" in plan)
    assert alerts_plan.count("FileScan parquet") == 1
    assert "Aggregate" not in alerts_plan


def test_handles_duplicate_null_seq_and_malformed_lines(deliver):
    assert_rows(deliver("a", (-9, "a.log", None), (-8, "a.log", "not a log line")), [])
    min_seq_event = make_event(-(2**63), "LOGIN")
    duplicates = [make_event(0, "LOGIN")] * 2
    other_events = (
        make_event(1, "LOGOUT"),
        make_event(2, "LOGOUT", "S2"),
        make_event(3, "LOGIN", "S2"),
    )
    # A login with a null ``seq`` raises no alert, but is counted in subsequent batches.
    deliver("b", *duplicates, make_event(None, "LOGIN"), min_seq_event, *other_events)
    assert_rows(deliver("c", make_event(4, "LOGIN")), [(0, 2), (0, 3), (4, 4)])
    with pytest.raises(StreamingQueryException, match="seq 4 arrived out of order"):
        deliver("d", make_event(5, "LOGIN"), make_event(4, "LOGOUT"))
