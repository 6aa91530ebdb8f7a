"""Test that the streaming activity report matches the batch report for the same log files."""

from __future__ import annotations

import gzip
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortlab import cli
from cohortlab.jobs.activity import report_activity
from cohortlab.sources.stored import KeyedTable
from cohortlab.streaming.activity_report import ActivityReport
from tests.support import read_rows


def write_log_file(path: Path, lines: list[str], age_seconds: int = 0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    os.utime(path, (0, time.time() - age_seconds))


def read_report(output: Path) -> list[str]:
    parts = sorted((output / "report").glob("part-*"))
    return "".join(part.read_text("utf-8") for part in parts).splitlines()


def test_restart_after_partial_commit_processes_rows_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inbox, stream_output, batch_output = (
        tmp_path / name for name in ("inbox", "followed", "whole")
    )
    lines = [line for _, _, line in sorted(read_rows(awkward_dir, "activity_log"))]
    chunk_size = len(lines) // 4 + 1
    for i in range(4):
        write_log_file(
            inbox / f"{i}.log", lines[i * chunk_size :][:chunk_size], 100 - i
        )

    def run_stream() -> ActivityReport:
        job = ActivityReport(spark, str(stream_output))
        job.start(job.arrivals(str(inbox), files_per_batch=2)).awaitTermination()
        return job

    writes, original_write = [], KeyedTable._write

    def fail_after_third_write(table, *args):
        writes.append(original_write(table, *args))
        if len(writes) == 3:
            raise OSError("stopped for the test")
        return writes[-1]

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_write", fail_after_third_write)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_stream()
    rejects_df = run_stream().quarantine.read()

    report_activity(spark, str(inbox), str(batch_output))
    expected_df = spark.read.parquet(str(batch_output / "quarantine")).select(
        rejects_df.columns
    )
    assert read_report(stream_output) == read_report(batch_output) != []
    assert (
        rejects_df.sort("seq").drop("seq").collect()
        == expected_df.sort("seq").drop("seq").collect()
    )


def test_ingests_late_files_and_special_filenames_without_reprocessing(spark, tmp_path):
    # The students and log lines are synthetic.
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    command = ["stream-activity-report", "--inbox", str(inbox), "--output", str(output)]
    write_log_file(inbox / "z.log", ["S2 | Bo | LOGIN | 2026-09-02 | 09:00"])
    cli.main(command)

    bom_line = "\ufeffS3 | Cy | LOGIN | 2026-09-01 | 07:00"
    write_log_file(inbox / "z.log", ["S9 | Unread | LOGIN | 2026-09-09 | 09:00"])
    write_log_file(inbox / "empty.log", [])
    write_log_file(
        inbox / "a [1] {x,y} 100%.log",
        [bom_line, "S1 | Al | LOGIN | 2026-09-01 | 08:00"],
    )
    write_log_file(
        inbox / "day=2" / "é*.log.gz", ["S2 | Bob | LOGIN | 2026-09-02 | 10:00"], 10**8
    )
    cli.main(command)

    assert read_report(output) == [
        "STUDENT ACTIVITY REPORT",
        "",
        "S2 | Bo | Logins: 2 | Submissions: 0",
        "S1 | Al | Logins: 1 | Submissions: 0",
        "",
        "Abnormal Behavior:",
        "S2 has 2 extra LOGIN(s)",
        "S1 has 1 extra LOGIN(s)",
        "",
        "Daily Activity Statistics:",
        "2026-09-02 - LOGIN: 2",
        "2026-09-01 - LOGIN: 1",
    ]
    rejects = ActivityReport(spark, str(output)).quarantine.read().collect()
    assert [row.line for row in rejects] == [bom_line]


def test_rejects_output_path_inside_input_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="part of the log"):
        ActivityReport(spark, str(tmp_path / "out")).arrivals(str(tmp_path))


@pytest.mark.parametrize("files_per_batch", [0, 10_001])
def test_rejects_invalid_batch_size_before_stream_starts(
    spark, tmp_path, files_per_batch
):
    job = ActivityReport(spark, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="1 to 10,000 files"):
        job.arrivals(str(tmp_path / "inbox"), files_per_batch)
