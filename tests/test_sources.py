from __future__ import annotations

import bz2
import gzip
import random
import subprocess
import sys
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import isnull

from cohortlab.jobs.activity import report_activity
from cohortlab.sources import log_files
from cohortlab.sources.log_files import read_log_files
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import materialize, scratch_path, scratch_scope
from cohortlab.sources.small import collect_at_most, typed_literal, create_small_df
from cohortlab.sources.stored import AppendTable, KeyedTable
from cohortlab.sources.tables import read_table
from tests.support import assert_rows, read_text, settings, write_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def read_ordered_lines(spark, path) -> list[str]:
    rows = read_log_files(spark, str(path)).collect()
    assert len({row.seq for row in rows}) == len(rows)
    return [row.line for row in sorted(rows)]


def test_read_log_files_preserves_order_across_splits(spark, tmp_path):
    line_counts = {"a é%20.log": 40, "b.log": 3000, "c.log": 0, "d.log": 1}
    lines = {
        name: [f"{name} {i}" for i in range(count)]
        for name, count in line_counts.items()
    }
    for name, content in lines.items():
        (tmp_path / name).write_text("\r\n".join(content), encoding="utf-8")
    (tmp_path / "e.log.gz").write_bytes(gzip.compress(b"packed\n\nlast\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert read_ordered_lines(spark, tmp_path) == [
            *sum(lines.values(), []),
            "packed",
            "",
            "last",
        ]


def test_bom_is_preserved_on_first_line(spark, tmp_path):
    (tmp_path / "a.log").write_text("\ufeffone\n\ufefftwo\nthree\n", encoding="utf-8")
    (tmp_path / "b.log").write_text("four\n", encoding="utf-8")
    (tmp_path / "c.log").write_text("\ufefffive\n", encoding="utf-8")
    expected = ["\ufeffone", "\ufefftwo", "three", "four", "\ufefffive"]
    assert read_ordered_lines(spark, tmp_path) == expected


def test_bom_is_restored_only_on_first_lines_regardless_of_splits(spark, tmp_path):
    sizes = [1, 7, 900, 14, 1, 1, 2] * 3
    files = [
        ["\ufeffsame" if i % 4 else "same", *["same"] * size]
        for i, size in enumerate(sizes)
    ]
    for index, lines in enumerate(files):
        (tmp_path / f"{index:02}.log").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "z.log.gz").write_bytes(gzip.compress("\ufeff\nsame".encode()))
    expected = [*sum(files, []), "\ufeff", "same"]
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.files.openCostInBytes": 10,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 8,
    }
    with settings(spark, spark_conf):
        assert read_ordered_lines(spark, tmp_path) == expected
        filtered_df = read_log_files(spark, str(tmp_path)).where(
            "seq % 2 = 1 and line = 'same'"
        )
        all_rows = read_log_files(spark, str(tmp_path)).collect()
        assert_rows(
            filtered_df,
            [row for row in all_rows if int(row.seq) % 2 and row.line == "same"],
        )


def test_bom_is_detected_on_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.log").write_text("\ufeffone\ntwo\n", encoding="utf-8")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.logs.link./in", tmp_path.as_uri()
    )
    assert read_ordered_lines(spark, "viewfs://logs/in") == ["\ufeffone", "two"]


def test_bom_detection_avoids_full_reads_of_large_and_compressed_files(
    spark, tmp_path, monkeypatch
):
    compressors = {"log": bytes, "log.bz2": bz2.compress, "log.gz": gzip.compress}
    cases = [("\ufeffa", 1), ("b", 1), ("\ufeffc", 99), ("d", 99)]
    expected = []
    for index, (first_line, size) in enumerate(cases):
        for suffix, compress in compressors.items():
            lines = [first_line, *[suffix] * size]
            (tmp_path / f"{index} é%20.{suffix}").write_bytes(
                compress("\n".join(lines).encode())
            )
            expected += lines
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.large.link./in", tmp_path.as_uri()
    )
    monkeypatch.setattr(log_files, "WHOLE_FILE_BYTES", 100)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 100}):
        assert read_ordered_lines(spark, "viewfs://large/in") == expected


def test_date_partitioned_logs_are_reported_in_path_order(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "logs-report"
    for name, text in {
        "2026/10/01/app.log": "\ufeffS3 | Cy | LOGIN | 2026-10-01 | 08:00",
        "2026/09/30/app.log": "S1 | Later | LOGOUT | 2026-09-30 | 08:00",
        "2026/09/02.log": "S1 | Ola | LOGIN | 2026-09-02 | 08:00",
    }.items():
        (log_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (log_dir / name).write_text(text, encoding="utf-8")
    report_activity(spark, str(log_dir), str(output_dir), recursive=True)
    student_lines = [
        line for line in read_text(output_dir / "report").splitlines() if "|" in line
    ]
    assert student_lines == ["S1 | Ola | Logins: 1 | Submissions: 0"]
    (rejected_row,) = spark.read.parquet(str(output_dir / "quarantine")).collect()
    assert rejected_row.log_file.endswith("2026/10/01/app.log")
    with pytest.raises(ValueError, match="part of the log"):
        report_activity(spark, f"{log_dir}/", str(log_dir / "out"), recursive=True)


def test_typed_literal_raises_on_type_mismatch(spark):
    with pytest.raises(Py4JJavaError):
        spark.range(1).select(typed_literal(["word"], "array<double>")).collect()


def test_single_split_text_table_is_repartitioned_without_losing_rows(spark, tmp_path):
    rng = random.Random(0)
    rows = [(key, rng.randbytes(500).hex(), None) for key in range(1500)]
    messages_df = read_table(
        spark, write_rows(tmp_path / "one file", "messages", rows), "messages"
    )
    assert messages_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_rows(messages_df, rows)


def test_write_overwrites_incomplete_output_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "result" / "_temporary").mkdir(parents=True)
    (tmp_path / "result" / "part-00009-cut-off").write_text("half a file")
    (tmp_path / "notes.txt").write_text("keep")
    assert_rows(
        OutputFolder(str(tmp_path)).write("result", spark.range(2)), [(0,), (1,)]
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "thesis.txt").write_text("keep")
    for name in ("result", "result/thesis.txt"):
        with pytest.raises(FileExistsError):
            OutputFolder(str(tmp_path)).write(name, spark.range(2))
    assert (tmp_path / "result" / "thesis.txt").read_text() == "keep"


def test_read_model_rejects_partially_overwritten_model(spark, tmp_path):
    folder = OutputFolder(str(tmp_path))
    folder.write_model({"terms": spark.range(2)}, {"classes": spark.range(1)})
    assert [df.count() for df in folder.read_model(spark, "terms", "classes")] == [2, 1]
    folder.write_model({"terms": spark.range(3)}, {})
    with pytest.raises(OSError, match="not saved completely"):
        folder.read_model(spark, "terms", "classes")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        materialize(spark.range(3))
        scratch_dir = Path(scratch_path(spark, "any")).parent
        assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert outer_df.count() == 3


def test_process_exit_deletes_scratch_tables_and_preserves_sibling_files(tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    script = (
        "import sys\n"
        "from cohortlab.session import build_session\n"
        "from cohortlab.sources.scratch import materialize\n"
        "spark = build_session('exit', 'local[1]', {'spark.checkpoint.dir': sys.argv[1]})\n"
        "materialize(spark.range(3))\n"
        "spark.stop()\n"
    )
    command = [sys.executable, "-c", script, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "notes.txt"
    ]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")


def test_keyed_table_upserts_match_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    assert_rows(table.read(), [])
    state = {}
    for version in range(8):
        previous_state = dict(state)
        changes = {
            f"k{version % 5}": version,
            f"k{(version + 3) % 5}": None,
            "always": version,
        }
        table.upsert(
            create_small_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            version,
            isnull("value"),
        )
        state = {
            key: value for key, value in (state | changes).items() if value is not None
        }
        assert_rows(table.read(), state.items())
        assert_rows(table.read(before=version), previous_state.items())
    assert len(list(tmp_path.iterdir())) == 5


def test_writer_retains_commits_from_previous_runs(spark, tmp_path):
    for version in range(4):
        table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
        table.replace(
            create_small_df(spark, [("k", version)], KEY_VALUE_SCHEMA), version
        )
    assert len(list(tmp_path.iterdir())) == 4
    assert table.superseded() == sorted(map(str, tmp_path.iterdir()))[:2]


def test_incremental_commit_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.seed(spark.range(1000).selectExpr("string(id) as key", "id as value"))
    for version in range(1, 6):
        changes_df = create_small_df(
            spark, [("7", -version), (str(version), None)], KEY_VALUE_SCHEMA
        )
        table.upsert(changes_df, version, remove_if=isnull("value"))
    assert [path.name[:12] for path in tmp_path.glob("*-snapshot-*")] == ["0" * 12]
    assert spark.read.parquet(*map(str, tmp_path.glob("*-changes-*"))).count() == 10
    assert table.read().count() == 1000 - 5
    assert_rows(table.read().where("key = '7'"), [("7", -5)])


def test_duplicate_and_incomplete_commits_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for version in (0, 0, 1):
        table.append(
            create_small_df(spark, [("k", version)], KEY_VALUE_SCHEMA), version
        )
    assert_rows(table.read(), [("k", 0), ("k", 1)])
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_rows(table.read(), [("k", 0)])
    table.append(
        create_small_df(spark, [("k", 2)], KEY_VALUE_SCHEMA), table.next_version()
    )
    assert_rows(table.read(), [("k", 0), ("k", 2)])


def test_append_rejects_stale_version_after_checkpoint_loss(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = create_small_df(spark, [("k", 1)], KEY_VALUE_SCHEMA)
    table.append(df, version=5)
    with pytest.raises(ValueError, match="version 0 is older"):
        table.append(df, version=0)
