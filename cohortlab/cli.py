"""Command-line interface with one subcommand per job and options generated from its signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cohortlab.jobs import activity, components, concepts, scorecards, text, trees
from cohortlab.session import build_session
from cohortlab.sources.scratch import scratch_scope
from cohortlab.sources.tables import FILES_PER_BATCH
from cohortlab.streaming.activity import (
    ActivitySummary,
    DailyActivity,
    LoginAlerts,
    LogIngest,
)
from cohortlab.streaming.activity_report import ActivityReport
from cohortlab.streaming.components import MarksComponents
from cohortlab.streaming.concepts import VersionSpaces
from cohortlab.streaming.job import StreamJob
from cohortlab.streaming.scorecards import SupportList
from cohortlab.streaming.spam import SpamScoring, SpamTraining

BATCH_JOBS = {
    "report-activity": activity.report_activity,
    "extract-events": activity.extract_events,
    "merge-log-delivery": activity.merge_log_delivery,
    "report-performance": scorecards.report_performance,
    "apply-score-changes": scorecards.apply_score_changes,
    "trace-risk": scorecards.trace_risk,
    "detect-spam": text.detect_spam,
    "train-spam-filter": text.train_spam_filter,
    "score-messages": text.score_messages,
    "label-messages": text.label_messages,
    "analyse-sentiment": text.analyse_sentiment,
    "cross-validate-sentiment": text.cross_validate_sentiment,
    "predict-purchases": trees.predict_purchases,
    "learn-buyer-codes": trees.learn_buyer_codes,
    "train-purchase-tree": trees.train_purchase_tree,
    "score-buyers": trees.score_buyers,
    "search-tree-depth": trees.search_tree_depth,
    "warn-from-activity": trees.warn_from_activity,
    "warn-from-marks": trees.warn_from_marks,
    "analyse-marks": components.analyse_marks,
    "tabulate-scree": components.tabulate_scree,
    "analyse-review-terms": components.analyse_review_terms,
    "learn-concepts": concepts.learn_concepts,
    "choose-next-examples": concepts.choose_next_examples,
}

STREAM_JOBS = {
    "stream-activity-report": ActivityReport,
    "stream-log-ingest": LogIngest,
    "stream-activity-summary": ActivitySummary,
    "stream-daily-activity": DailyActivity,
    "stream-login-alerts": LoginAlerts,
    "stream-support-list": SupportList,
    "stream-spam-scoring": SpamScoring,
    "stream-spam-training": SpamTraining,
    "stream-marks-components": MarksComponents,
    "stream-version-spaces": VersionSpaces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session(f"cohortlab {command}")
    with scratch_scope(spark):
        if command in STREAM_JOBS:
            _run_stream(spark, STREAM_JOBS[command], **options)
        else:
            BATCH_JOBS[command](spark, **options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlab")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in {**BATCH_JOBS, **STREAM_JOBS}.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        if name in STREAM_JOBS:
            inbox_help = f"folder in which {job.describe_arrivals()} arrive"
            subparser.add_argument("--inbox", required=True, help=inbox_help)
            subparser.add_argument("--interval", help="keep running, e.g. '1 minute'")
            subparser.add_argument(
                "--files-per-batch", type=int, default=FILES_PER_BATCH
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter except ``spark`` and keyword-only parameters.

    Parameters without a default become required options.
    """
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "spark" or parameter.kind is parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(flag, required=True, metavar="PATH")
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = f"default: {default}"
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )


def _run_stream(
    spark: SparkSession,
    kind: type[StreamJob],
    inbox: str,
    interval: str | None,
    files_per_batch: int,
    **options: object,
) -> None:
    job = kind(spark, **options)
    job.start(job.arrivals(inbox, files_per_batch), interval).awaitTermination()
