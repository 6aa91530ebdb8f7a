"""Check scans and shuffles in the physical plans of queries over the largest tables."""

from __future__ import annotations

import re

import pytest

from cohortlab.jobs.activity import report_activity
from cohortlab.operators.activity import summarize_log, split_events_and_rejects
from cohortlab.operators.joins import BROADCAST_LIMIT_SETTING
from cohortlab.operators.naive_bayes import NaiveBayes
from cohortlab.plans import activity, components, text, trees
from cohortlab.sources.log_files import read_log_files
from cohortlab.sources.tables import load_table
from cohortlab.streaming.activity import LogIngest
from tests.support import assert_rows, create_df, physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda query: physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (activity.log_rejects, 0),
        (activity.daily_activity, 1),
        (activity.activity_history, 1),
        (activity.login_sessions, 1),
        (text.message_term_counts, 0),
        (text.review_holdout_split, 0),
        (text.spam_class_probabilities, 1),
        (trees.buyer_feature_table, 0),
        (components.marks_reduced, 0),
    ],
)
def test_shuffle_count(plan_of, query, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(query))) == shuffles


def test_activity_summary_parses_once_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(activity.activity_summary)
    assert plan.count("regexp_replace") == 1
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_count", plan)


def test_file_quality_parses_once_and_does_not_shuffle_raw_text(plan_of):
    plan = plan_of(activity.log_file_quality)
    assert plan.count("regexp_replace") == plan.count("FileScan") == 1
    assert not re.search(r"Exchange .*(entry|line)#", plan)


def test_log_ingest_parses_each_line_once(spark, sample_dir, tmp_path, written_plans):
    LogIngest(spark, str(tmp_path)).commit(
        load_table(spark, sample_dir, "activity_log"), 0
    )
    assert "".join(written_plans).count("regexp_replace") == 1


def test_summarize_log_does_not_shuffle_rejected_lines(
    spark, sample_dir, written_plans
):
    summary = summarize_log(load_table(spark, sample_dir, "activity_log"))
    assert "Exchange" not in physical_plan(summary.rejects)
    assert not re.search(r"Exchange .*line#", "".join(written_plans))


@pytest.mark.parametrize(("n_events", "n_rejects"), [(6, 4), (2, 0), (0, 2), (0, 0)])
def test_events_and_rejects_are_read_with_partition_pruning(spark, n_events, n_rejects):
    # Synthetic data: duplicates of one valid event and of an all-null row.
    event = (1, "a.log", "S1 | Ola | LOGIN | 2025-01-01 | 10:00")
    log_df = create_df(
        spark, "activity_log", [event] * n_events + [(None, None, None)] * n_rejects
    )
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    events_df, rejects_df = split_events_and_rejects(log_df, ["student_id"])
    assert spark.conf.get(conf_key) == original_value
    assert_rows(events_df, [(1, "S1")] * n_events)
    assert_rows(rejects_df, [(None, None, "", "Incorrect format: ")] * n_rejects)
    if n_events or n_rejects:
        for df in (events_df, rejects_df):
            assert re.search(r"PartitionFilters: \[[^]]*is_event", physical_plan(df))


def test_report_job_scans_and_parses_log_once(spark, tmp_path, written_plans):
    (tmp_path / "in.log").write_text(
        "S1 | Ola | LOGIN | 2025-01-01 | 10:00\nnot a log line\n"
    )
    report_activity(spark, str(tmp_path / "in.log"), str(tmp_path / "out"))
    (parse_plan,) = (
        plan
        for plan in written_plans
        if re.search("FileScan text|regexp_replace", plan)
    )
    assert parse_plan.count("FileScan text") == parse_plan.count("regexp_replace") == 1
    raw_text_plans = [plan for plan in written_plans if re.search(r"\bline#", plan)]
    assert len(raw_text_plans) == 2
    assert not re.search(r"\bExchange ", "".join(raw_text_plans))


def test_no_shuffle_or_sort_when_all_files_start_with_bom(spark, tmp_path):
    for i in range(20):
        (tmp_path / f"{i}.log").write_text("\ufeffone\ntwo\n", encoding="utf-8")
    plan = physical_plan(read_log_files(spark, str(tmp_path)))
    assert not re.search(r"\bExchange |Sort |Window", plan)


def test_file_list_with_long_paths_stays_within_broadcast_limit(spark, tmp_path):
    for i in range(20):
        (tmp_path / f"{i:0200}.log").write_text("one\ntwo\n")
    with settings(spark, {BROADCAST_LIMIT_SETTING: 20 * 48}):
        log_df = read_log_files(spark, str(tmp_path))
    assert not re.search(r"\bExchange ", physical_plan(log_df))
    assert log_df.count() == 40


def test_naive_bayes_fit_explodes_only_once(spark, written_plans):
    NaiveBayes.fit(
        create_df(spark, "messages", [(key, "aa bb", str(key)) for key in range(40)])
    )
    assert "".join(written_plans).count("Generate ") == 1


def test_scoring_tokenizes_once_when_model_exceeds_broadcast_limit(spark, plan_of):
    with settings(spark, {BROADCAST_LIMIT_SETTING: 1000}):
        plan = plan_of(text.spam_class_probabilities)
    assert "SortMergeJoin" in plan
    assert plan.count("regexp_extract_all") == 1


def test_label_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [IsNull(label)]" in plan_of(text.spam_class_probabilities)


def test_top_terms_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit.*Partial", plan_of(text.spam_telling_terms)
    )
