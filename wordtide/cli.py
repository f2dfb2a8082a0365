"""Command-line interface with one subcommand per job, plus `query` for predefined queries."""

from __future__ import annotations

import inspect
import signal
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from threading import Thread

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wordtide.batch import count_jobs, frequencies, log_jobs, snapshots, suggestions
from wordtide.options import get_job_options
from wordtide.plans.catalog import QUERIES
from wordtide.session import build_session
from wordtide.streaming import (
    archive,
    consumer,
    counting,
    delivery,
    estimates,
    filtering,
    topics,
    totals,
    trends,
)
from wordtide.streaming.job import Job

COMMANDS: dict[str, Callable[..., Job | DataFrame]] = {
    "count": counting.count_per_batch,
    "count-windows": counting.count_per_window,
    "count-by-sender-time": counting.count_by_sender_time,
    "count-without-resends": counting.count_without_resends,
    "totals": totals.keep_totals,
    "combined-totals": totals.keep_combined_totals,
    "continue-totals": totals.continue_totals,
    "new-words": totals.report_new_words,
    "spells": totals.track_spells,
    "filter": filtering.remove_blocked,
    "flag": filtering.flag_words,
    "merge-edits": filtering.merge_edits,
    "alerts": filtering.alert_on_blocked_share,
    "sql": delivery.query_batches,
    "to-database": delivery.write_counts_to_database,
    "to-shared-table": delivery.append_to_shared_table,
    "flood-control": delivery.transform_occurrences,
    "fan-out": delivery.fan_out,
    "export": delivery.export_counts,
    "archive": archive.archive_lines,
    "top-words": trends.rank_top_words,
    "trends": trends.spot_trends,
    "vocabulary": estimates.estimate_vocabulary,
    "frequent-words": estimates.track_frequent_words,
    "consume": consumer.count_at_rate,
    "consume-with-commits": consumer.count_with_commits,
    "consume-partitions": consumer.count_per_partition,
    "consume-to-database": consumer.total_into_database,
    "count-topics": topics.count_topics,
    "count-topic-windows": topics.count_topic_windows,
    "count-latest-values": topics.count_latest_values,
    "track-positions": topics.track_positions,
    "decode-log": log_jobs.decode_log,
    "record-ranges": log_jobs.record_ranges,
    "deliver-unread": log_jobs.deliver_unread,
    "safe-positions": log_jobs.store_safe_positions,
    "snapshot-totals": snapshots.snapshot_totals,
    "compact": count_jobs.compact_counts,
    "roll-up": count_jobs.roll_up_counts,
    "reconcile": count_jobs.reconcile_counts,
    "backfill": count_jobs.backfill_counts,
    "purge": count_jobs.purge_counts,
    "load-counts": count_jobs.load_counts,
    "summarise-topics": frequencies.summarise_topics,
    "look-up-words": frequencies.look_up_words,
    "learn-shares": frequencies.learn_usual_shares,
    "score-surprise": frequencies.score_surprise,
    "learn-suggestions": suggestions.learn_suggestions,
    "score-suggestions": suggestions.score_suggestions,
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "wordtide", description="Jobs over streams of comma-separated text."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    formatter = RawDescriptionHelpFormatter

    for name, job in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=formatter,
        )
        for option in get_job_options(job):
            option.declare(job_parser)

    query_help = "\n".join(
        f"  {name}: {_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query.",
        epilog=f"queries:\n{query_help}",
        formatter_class=formatter,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; by default its top is shown"
    )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command. A streaming job runs until its input ends or it is interrupted."""
    if args.command == "query":
        result = QUERIES[args.name](spark, args.data_dir)
    else:
        job = COMMANDS[args.command]
        result = job(
            **{
                option.name: option.value(spark, args)
                for option in get_job_options(job)
            }
        )

    if isinstance(result, Job):
        print(f"Progress and outputs are kept in {result.folder}")
        _await_termination(result)
    elif getattr(args, "output", None):
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"wordtide {args.command}", args.master)
    spark.sparkContext.setLogLevel("ERROR")
    try:
        run(spark, args)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))


def _await_termination(job: Job) -> None:
    """Block until `job` terminates, stopping it on SIGINT (Ctrl-C) or SIGTERM."""

    def handle_signal(signal_number: int, frame: object) -> None:
        # Use a new thread: the interrupted one is blocked in a Spark call and cannot make another.
        Thread(target=job.stop).start()

    previous_handlers = {
        sig: signal.signal(sig, handle_signal)
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.wait()
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
