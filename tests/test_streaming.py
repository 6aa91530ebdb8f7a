"""Check that each streaming job matches its batch counterpart when it processes micro-batches,
fails between a table write and the checkpoint commit, and restarts."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from cohortlab.functions.rules import STANDARD_SPACE
from cohortlab.jobs.text import train_spam_filter
from cohortlab.operators.version_space import filter_labelled_examples
from cohortlab.plans import (
    activity_sql,
    components,
    concepts_sql,
    scorecards_sql,
    text_sql,
)
from cohortlab.sources.stored import AppendTable, KeyedTable
from cohortlab.sources.tables import load_table, stream_table, table_path
from cohortlab.streaming.activity import (
    ActivitySummary,
    DailyActivity,
    LoginAlerts,
    LogIngest,
)
from cohortlab.streaming.components import MarksComponents
from cohortlab.streaming.concepts import VersionSpaces
from cohortlab.streaming.evidence import merge_equivalent_examples
from cohortlab.streaming.scorecards import SupportList
from cohortlab.streaming.spam import SpamScoring, SpamTraining
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    read_rows,
    write_rows,
)

N_BATCHES = 4


@pytest.fixture
def resumed(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job after its third table write, then reruns it to completion."""

    def run(job_class, *paths, in_order=False):
        rows = read_rows(awkward_dir, job_class.source_table)
        if in_order:
            rows.sort(key=lambda row: row[0])
        input_dir = tmp_path / "inbox"
        batch_size = len(rows) // N_BATCHES + 1
        for batch_id in range(N_BATCHES):
            batch_rows = rows[batch_id * batch_size : (batch_id + 1) * batch_size]
            path = write_rows(
                input_dir / f"{batch_id}.parquet", job_class.source_table, batch_rows
            )
            os.utime(path, (0, time.time() - 100 + batch_id))

        def run_stream():
            job = job_class(spark, str(tmp_path / "out"), *paths)
            job.catch_up(
                stream_table(
                    spark, str(input_dir), job_class.source_table, files_per_batch=1
                )
            )
            return job

        write_results = []
        original_write = KeyedTable._write

        def fail_after_third_write(table, *args):
            write_results.append(original_write(table, *args))
            if len(write_results) == 3:
                raise OSError("stopped for the test")
            return write_results[-1]

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "_write", fail_after_third_write)
            patch.setattr(AppendTable, "_write", fail_after_third_write)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_stream()
        return run_stream()

    return run


def read_state_store(job):
    """Read the state store from the job's checkpoint as a DataFrame."""
    return job.spark.read.format("statestore").load(f"{job.output}/checkpoint")


def test_log_ingest(resumed, awkward_dir):
    job = resumed(LogIngest)
    assert_matches_sql(job.events.read(), awkward_dir, activity_sql.LOG_PARSE)
    rejects_sql = f"SELECT * EXCLUDE line FROM ({activity_sql.LOG_REJECTS})"
    assert_matches_sql(job.quarantine.read(), awkward_dir, rejects_sql)
    lines_sql = (
        f"WITH {activity_sql.CHECKED_LINES_CTE} SELECT seq, accepted FROM checked"
    )
    assert_matches_sql(job.result().select("seq", "accepted"), awkward_dir, lines_sql)


def test_activity_summary(resumed, awkward_dir):
    expected_sql = f"""WITH {activity_sql.STUDENT_TOTALS_CTE}
        SELECT student_id, student_name, logins, submissions, logins - logouts AS login_balance,
               logins > logouts AS is_abnormal FROM totals"""
    assert_matches_sql(resumed(ActivitySummary).result(), awkward_dir, expected_sql)


def test_daily_activity(resumed, awkward_dir):
    expected_sql = f"SELECT * EXCLUDE first_seq FROM ({activity_sql.DAILY_ACTIVITY})"
    assert_matches_sql(resumed(DailyActivity).result(), awkward_dir, expected_sql)


def test_login_alerts(resumed, awkward_dir):
    expected_sql = f"""WITH {activity_sql.LOG_EVENTS_CTE}
        SELECT seq, student_id, log_date, log_time,
               sum((activity = 'LOGIN')::INT - (activity = 'LOGOUT')::INT)
                   OVER (PARTITION BY student_id ORDER BY seq) AS open_logins
        FROM log_events QUALIFY activity = 'LOGIN' AND open_logins >= 2"""
    job = resumed(LoginAlerts, in_order=True)
    assert_matches_sql(job.result(), awkward_dir, expected_sql)
    balances_sql = f"""WITH {activity_sql.STUDENT_TOTALS_CTE}
        SELECT student_id, logins - logouts AS sum FROM totals WHERE logins + logouts > 0"""
    assert_matches_sql(
        read_state_store(job).select("key.*", "value.*"), awkward_dir, balances_sql
    )


def test_support_list(resumed, awkward_dir):
    job = resumed(SupportList, table_path(awkward_dir, "score_records"))
    graded_cte = scorecards_sql.GRADED_RECORDS_CTE.replace(
        "score_records", f"({scorecards_sql.SCORE_RECORDS_UPSERT})"
    )
    expected_sql = f"""WITH {graded_cte} SELECT student_id, student_name, average, attendance, study_hours
        FROM graded WHERE risk = 'High Risk'"""
    assert_matches_sql(job.result(), awkward_dir, expected_sql)


def test_spam_scoring(spark, resumed, awkward_dir, tmp_path):
    model_path = str(tmp_path / "model")
    train_spam_filter(spark, table_path(awkward_dir, "messages"), model_path)
    expected_sql = f"SELECT * EXCLUDE confidence FROM ({text_sql.SPAM_DETECTION})"
    assert_matches_sql(
        resumed(SpamScoring, model_path).result(), awkward_dir, expected_sql
    )


def test_spam_training(spark, resumed, awkward_dir):
    job = resumed(SpamTraining)
    expected_sql = f"SELECT * FROM ({text_sql.SPAM_MODEL_FIT}) WHERE n_occurrences > 0"
    assert_matches_sql(job.result(), awkward_dir, expected_sql)
    assert_rows(
        read_state_store(job).select("key.*", "value.*"), job.table.read().collect()
    )
    unlabelled_df = load_table(spark, awkward_dir, "messages").where("label is null")
    scored_df = job.model().class_probabilities(unlabelled_df, "message_id")
    assert_matches_sql(scored_df, awkward_dir, text_sql.SPAM_CLASS_PROBABILITIES)


def test_marks_components(spark, resumed, awkward_dir):
    means_df = (
        components.marks_centered(spark, awkward_dir)
        .groupBy("subject", "subject_mean")
        .count()
    )
    variances_df = components.marks_covariance(spark, awkward_dir).where(
        "subject_i = subject_j"
    )
    pc1_df = components.marks_principal_components(spark, awkward_dir).where(
        "component = 1"
    )
    expected_df = (
        means_df.join(pc1_df, "subject")
        .join(variances_df.withColumnRenamed("subject_i", "subject"), "subject")
        .select("subject", "count", "subject_mean", "covariance", "loading")
    )
    assert_rows(resumed(MarksComponents).result(), expected_df.collect())


def test_version_spaces(resumed, awkward_dir):
    job = resumed(
        VersionSpaces, table_path(awkward_dir, "attribute_domains"), in_order=True
    )
    assert_matches_sql(job.result(), awkward_dir, concepts_sql.CANDIDATE_ELIMINATION)
    assert read_state_store(job).count() == job.concepts.read().count()


def test_skewed_concept_is_preaggregated_by_mask(spark):
    rng = random.Random(0)
    rows = [
        (
            seq,
            1,
            [rng.choice(["a", f"v{seq}"]) for _ in range(8)],
            rng.choice(["Yes", "No"]),
        )
        for seq in range(30_000)
    ]
    labelled_df = filter_labelled_examples(create_df(spark, "concept_examples", rows))
    assert (
        merge_equivalent_examples(labelled_df, STANDARD_SPACE).count() <= 3 * 2 * 2**8
    )


def test_large_examples_are_merged_in_size_limited_batches(spark):
    attrs_expr = "array_repeat(repeat('a', 100), 8) as attrs"
    labelled_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id as seq", "1L as concept_id", attrs_expr, "true as is_positive"
    )
    ranges_df = merge_equivalent_examples(labelled_df, STANDARD_SPACE).select(
        "seq_min", "seq_max"
    )
    assert_rows(ranges_df, [(0, 9999), (10_000, 19_999), (20_000, 29_999)])


def test_version_spaces_temporarily_limits_arrow_batch_size(
    spark, awkward_dir, tmp_path
):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    batch_sizes = []
    original_value = spark.conf.get(conf_key)

    class VersionSpacesSpy(VersionSpaces):
        def commit(self, batch_df, batch_id):
            batch_sizes.append(int(batch_df.sparkSession.conf.get(conf_key)))
            super().commit(batch_df, batch_id)

    negatives = [(seq, 1, [f"v{seq}", *"aaaaaaa"], "No") for seq in range(1, 2500)]
    write_rows(tmp_path / "inbox" / "no.parquet", "concept_examples", negatives)
    write_rows(
        tmp_path / "inbox" / "yes.parquet",
        "concept_examples",
        [(0, 1, ["a"] * 8, "Yes")],
    )
    job = VersionSpacesSpy(
        spark, str(tmp_path / "out"), table_path(awkward_dir, "attribute_domains")
    )
    boundaries_df = job.catch_up(job.arrivals(str(tmp_path / "inbox")))
    assert_rows(
        boundaries_df, [(1, "S", "a|a|a|a|a|a|a|a"), (1, "G", "a|?|?|?|?|?|?|?")]
    )
    assert batch_sizes == [1000] and spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("kind", [LoginAlerts, VersionSpaces])
def test_stream_fails_on_out_of_order_file(spark, awkward_dir, tmp_path, kind):
    rows = sorted(read_rows(awkward_dir, kind.source_table), key=lambda row: row[0])
    paths = [table_path(awkward_dir, "attribute_domains")] * (kind is VersionSpaces)

    def ingest_file(filename, batch_rows):
        write_rows(tmp_path / "inbox" / filename, kind.source_table, batch_rows)
        stream_df = stream_table(spark, str(tmp_path / "inbox"), kind.source_table)
        kind(spark, str(tmp_path / "out"), *paths).catch_up(stream_df)

    ingest_file("later.parquet", rows[len(rows) // 2 :])
    with pytest.raises(StreamingQueryException, match="arrived out of order"):
        ingest_file("earlier.parquet", rows[: len(rows) // 2])


def test_late_file_with_old_modification_time_is_ingested(spark, awkward_dir, tmp_path):
    first_row, *late_rows = read_rows(awkward_dir, "activity_log")
    input_dir = tmp_path / "inbox"
    job = LogIngest(spark, str(tmp_path / "out"))
    write_rows(input_dir / "first.parquet", "activity_log", [first_row])
    job.catch_up(job.arrivals(str(input_dir)))
    path = write_rows(input_dir / "late.parquet", "activity_log", late_rows)
    os.utime(path, (0, time.time() - 21 * 24 * 3600))
    assert job.catch_up(job.arrivals(str(input_dir))).count() == 1 + len(late_rows)
