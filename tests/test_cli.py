from __future__ import annotations

from pathlib import Path

import pytest

from cohortlab import cli
from cohortlab.plans.activity_sql import LOG_PARSE
from cohortlab.sources.tables import table_path
from cohortlab.streaming.activity import LogIngest
from tests.support import assert_matches_sql, read_rows, write_rows


@pytest.mark.parametrize(
    "command", [[], *([name] for name in cli.BATCH_JOBS | cli.STREAM_JOBS)]
)
def test_help_prints_usage_for_every_command(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: cohortlab" in capsys.readouterr().out


def test_batch_job_parses_typed_options_and_cleans_up_checkpoints(
    spark, awkward_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    buyers_path = table_path(awkward_dir, "buyers")
    cli.main(
        [
            "train-purchase-tree",
            "--buyers",
            buyers_path,
            "--model",
            str(tmp_path),
            "--depth",
            "1",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "nodes")).count() == 3
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_streaming_job_processes_available_data_once_and_stops(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    write_rows(
        input_dir / "first.parquet",
        "activity_log",
        read_rows(awkward_dir, "activity_log"),
    )
    for _ in range(2):
        cli.main(
            ["stream-log-ingest", "--inbox", str(input_dir), "--output", output_dir]
        )
    assert_matches_sql(
        LogIngest(spark, output_dir).events.read(), awkward_dir, LOG_PARSE
    )
