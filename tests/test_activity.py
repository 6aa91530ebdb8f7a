"""``TWO_DAYS_LOG`` and its report are golden data for parity testing and must not change.

All other log lines, including the corrupted ones, are synthetic.
"""

from __future__ import annotations

import pytest

from cohortlab.jobs.activity import StudentTotals, report_activity
from cohortlab.operators import activity
from cohortlab.plans.activity_sql import STUDENT_TOTALS_CTE
from cohortlab.sources.log_files import read_log_files
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    read_rows,
    read_text,
    settings,
)

TWO_DAYS_LOG = """\
S101 | Asha | LOGIN | 2025-03-10 | 09:15
S101 | Asha | LOGOUT | 2025-03-10 | 11:30
S102 | Ravi | LOGIN | 2025-03-10 | 10:00
S102 | Ravi | SUBMIT_ASSIGNMENT | 2025-03-10 | 22:40
S101 | Asha | LOGIN | 2025-03-11 | 08:50
S101 | Asha | SUBMIT_ASSIGNMENT | 2025-03-11 | 09:45
S103 | Priya | LOGIN | 2025-03-11 | 09:00
S103 | Priya | LOGIN | 2025-03-11 | 10:00
S103 | Priya | LOGOUT | 2025-03-11 | 11:30
"""

# Expected report for TWO_DAYS_LOG; the output must match byte for byte.
TWO_DAYS_REPORT = """\
STUDENT ACTIVITY REPORT

S101 | Asha | Logins: 2 | Submissions: 1
S102 | Ravi | Logins: 1 | Submissions: 1
S103 | Priya | Logins: 2 | Submissions: 0

Abnormal Behavior:
S101 has 1 extra LOGIN(s)
S102 has 1 extra LOGIN(s)
S103 has 1 extra LOGIN(s)

Daily Activity Statistics:
2025-03-10 - LOGIN: 2
2025-03-10 - LOGOUT: 1
2025-03-10 - SUBMIT_ASSIGNMENT: 1
2025-03-11 - LOGIN: 3
2025-03-11 - SUBMIT_ASSIGNMENT: 1
2025-03-11 - LOGOUT: 1
"""


def log(spark, *lines):
    return create_df(
        spark, "activity_log", [(seq, "a.log", line) for seq, line in enumerate(lines)]
    )


def run_report(spark, tmp_path, log_text):
    (tmp_path / "in.log").write_text(log_text, encoding="utf-8")
    report = report_activity(spark, str(tmp_path / "in.log"), str(tmp_path / "out"))
    report_text = read_text(tmp_path / "out" / "report")
    assert_rows(report.numbered_lines(), enumerate(report_text.splitlines(), 1))
    return report_text


def test_parser_validates_syntax_only(spark):
    valid_lines = [
        "S1|Zoë|LOGIN|2025-13-45|99:99",
        "\tS01 |\u3000LOGIN\x1c| LOGOUT | ２０２５-01-01 | 00:00\x85",
        "S1 | x_² | SUBMIT_ASSIGNMENT | 2025-01-01 | 10:00",
    ]
    base_line = "S1 | Ola | LOGIN | 2025-01-01 | 10:00"
    corruptions = [
        ("Ola", "Ola Vik"),
        ("Ola", "Zoe\u0308"),
        ("LOGIN", "login"),
        ("10:", "9:"),
    ]
    invalid_lines = [
        "",
        base_line + " | web",
        "\ufeff" + base_line,
        *(base_line.replace(*pair) for pair in corruptions),
    ]
    log_df = log(spark, *valid_lines, *(f" {line}\t" for line in invalid_lines), None)
    assert_rows(
        activity.parse_events(log_df).drop("seq"),
        [[field.strip() for field in line.split("|")] for line in valid_lines],
    )
    assert_rows(
        activity.get_rejected_lines(log_df).select("line", "reason"),
        [(line, f"Incorrect format: {line}") for line in [*invalid_lines, ""]],
    )


def test_lines_are_stripped_and_numbered_across_files(spark, tmp_path):
    (tmp_path / "a.log").write_text(
        "\t one \u3000\n\n  two  words\x1c\r\n", encoding="utf-8"
    )
    (tmp_path / "b.log").write_text("\ufeffthree \nfour", encoding="utf-8")
    numbered_df = activity.numbered_lines(read_log_files(spark, str(tmp_path)))
    assert_rows(
        numbered_df, enumerate(["one", "", "two  words", "\ufeffthree", "four"], 1)
    )


def test_long_lines_are_not_truncated(spark):
    name, padding = "n" * 200_000, " " * 200_000
    log_df = log(
        spark,
        f"{padding}S1 | {name} | LOGIN | 2025-01-01 | 10:00",
        f"S1{padding}x{padding}",
    )
    assert activity.parse_events(log_df).first().student_name == name
    assert activity.get_rejected_lines(log_df).first().line == f"S1{padding}x"


def test_report_matches_golden_output_and_quarantines_malformed_lines(spark, tmp_path):
    assert (
        run_report(spark, tmp_path, "not a log line\n" + TWO_DAYS_LOG)
        == TWO_DAYS_REPORT
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows(quarantine_df.select("reason"), [("Incorrect format: not a log line",)])


def test_rerun_with_empty_log_overwrites_report_with_headings_only(spark, tmp_path):
    run_report(spark, tmp_path, TWO_DAYS_LOG)
    headings = "STUDENT ACTIVITY REPORT\n\n\nAbnormal Behavior:\n\nDaily Activity Statistics:\n"
    assert run_report(spark, tmp_path, "") == headings


def test_alerts_are_ordered_by_first_login_or_logout(spark, tmp_path):
    events = [("S9", "SUBMIT_ASSIGNMENT"), ("S5", "LOGOUT"), ("S9", "LOGIN")]
    events += [("S5", "LOGIN")] * 3
    log_text = "".join(
        f"{student_id} | Bo | {event_type} | 2025-01-01 | 10:00\n"
        for student_id, event_type in events
    )
    assert "S5 has 2 extra LOGIN(s)\nS9 has 1 extra" in run_report(
        spark, tmp_path, log_text
    )


def test_large_report_preserves_order_across_part_files(spark, tmp_path):
    student_ids = [f"S{i * 7919 % 10_007}" for i in range(5000)]
    log_text = "".join(
        f"{student_id} | Bo | LOGOUT | 2025-01-01 | 10:00\n"
        for student_id in student_ids
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lines = run_report(spark, tmp_path, log_text).splitlines()
    assert len(list(tmp_path.glob("out/report/part-*"))) > 1
    assert [line.split()[0] for line in lines[2:5002]] == student_ids


@pytest.mark.parametrize("deliveries", [["543210"], ["5", "251", "1", "3402"]])
def test_incremental_totals_are_independent_of_file_batching(
    spark, awkward_dir, tmp_path, monkeypatch, deliveries
):
    monkeypatch.setattr("cohortlab.jobs.activity.MAX_LISTED_FILES", 2)
    log_rows = read_rows(awkward_dir, "activity_log")

    def merge_batch(days):
        files = {f"day-{day}.log" for day in days}
        batch_df = create_df(
            spark, "activity_log", [row for row in log_rows if row[1] in files]
        )
        StudentTotals(spark, str(tmp_path)).merge(batch_df)

    for days in deliveries:
        merge_batch(days)
    # Remove the _SUCCESS marker to simulate the last merge being interrupted just before commit.
    max(tmp_path.glob("student_totals/*/_SUCCESS")).unlink()
    merge_batch(deliveries[-1])

    expected_sql = f"WITH {STUDENT_TOTALS_CTE} SELECT * EXCLUDE (first_session_seq, n_names) FROM totals"
    assert_matches_sql(
        StudentTotals(spark, str(tmp_path)).read(), awkward_dir, expected_sql
    )
