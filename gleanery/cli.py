"""Command-line interface: ``gleanery JOB [-f PARAMETER_FILE]... [-p NAME=value]...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gleanery.incremental.compaction import run_compaction
from gleanery.incremental.flights import run_flights_reload
from gleanery.incremental.posts import run_post_upsert
from gleanery.incremental.reports import run_session_report, run_traffic_report
from gleanery.incremental.sessions import run_sessions_merge
from gleanery.incremental.traffic import run_traffic_upsert
from gleanery.incremental.word_counts import run_word_counts_merge
from gleanery.models.songs import run_similar_songs
from gleanery.parameters import ParameterError, get_job_parameters, run_with_settings
from gleanery.plans.all_reports import run_all_reports
from gleanery.plans.books import run_dictionary, run_word_history
from gleanery.plans.conversions import run_conversion_sources, run_funnel
from gleanery.plans.crawl import run_crawl_load, run_inbound_links, run_trending_words
from gleanery.plans.file_profile import run_file_profile
from gleanery.plans.flights import run_carrier_delays
from gleanery.plans.lookups import run_store_lookup
from gleanery.plans.posts import run_field_profile, run_trial_samples
from gleanery.plans.searches import run_search_stats
from gleanery.plans.sentiment import run_sentiment_split, run_sentiment_words
from gleanery.plans.songs import run_densest_songs, run_hottest_songs
from gleanery.plans.spelling import run_spelling_corrections
from gleanery.plans.topics import run_topic_share
from gleanery.plans.traffic import (
    run_access_log_load,
    run_daily_traffic,
    run_daily_visitors,
)
from gleanery.plans.web_sessions import run_last_web_action
from gleanery.session import build_session
from gleanery.sources.sinks import write_parquet
from gleanery.streaming.errors import run_error_alerts, run_error_context
from gleanery.streaming.events import (
    run_event_ingest,
    run_last_action_stream,
    run_session_stream,
)
from gleanery.streaming.posts import run_mood_stream, run_topic_share_stream
from gleanery.streaming.traffic import run_traffic_stream
from gleanery.streaming.web_sessions import (
    run_last_action_report,
    run_web_session_stream,
)


def run_query(
    spark: SparkSession, name: str, input_path: str, output_path: str
) -> None:
    """Run a query on a directory of datasets and write the result as Parquet.

    Specify the query by module and function, such as ``plans.traffic.site_visits``.
    """
    module_name, _, function_name = name.rpartition(".")
    try:
        query = getattr(
            importlib.import_module(f"gleanery.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        query = None
    if not inspect.isfunction(query) or list(get_job_parameters(query)) != ["FOLDER"]:
        raise ParameterError(f"{name} is not a query")
    write_parquet(query(spark, input_path), f"{output_path}/{function_name}")


JOBS: dict[str, Callable[..., object]] = {
    "all-reports": run_all_reports,
    "carrier-delays": run_carrier_delays,
    "topic-share": run_topic_share,
    "trending-words": run_trending_words,
    "search-stats": run_search_stats,
    "dictionary": run_dictionary,
    "hottest-songs": run_hottest_songs,
    "densest-songs": run_densest_songs,
    "daily-traffic": run_daily_traffic,
    "last-web-action": run_last_web_action,
    "sentiment-words": run_sentiment_words,
    "funnel": run_funnel,
    "conversion-sources": run_conversion_sources,
    "inbound-links": run_inbound_links,
    "spelling-corrections": run_spelling_corrections,
    "similar-songs": run_similar_songs,
    "store-lookup": run_store_lookup,
    "access-log-load": run_access_log_load,
    "crawl-load": run_crawl_load,
    "daily-visitors": run_daily_visitors,
    "field-profile": run_field_profile,
    "file-profile": run_file_profile,
    "sentiment-split": run_sentiment_split,
    "trial-samples": run_trial_samples,
    "word-history": run_word_history,
    "flights-reload": run_flights_reload,
    "post-upsert": run_post_upsert,
    "sessions-merge": run_sessions_merge,
    "traffic-upsert": run_traffic_upsert,
    "word-counts-merge": run_word_counts_merge,
    "error-alerts": run_error_alerts,
    "error-context": run_error_context,
    "event-ingest": run_event_ingest,
    "last-action-stream": run_last_action_stream,
    "mood-stream": run_mood_stream,
    "session-stream": run_session_stream,
    "topic-share-stream": run_topic_share_stream,
    "traffic-stream": run_traffic_stream,
    "web-session-stream": run_web_session_stream,
    "last-action-report": run_last_action_report,
    "session-report": run_session_report,
    "traffic-report": run_traffic_report,
    "compact": run_compaction,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using its docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_settings_help(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "-f",
            "--parameter-file",
            action="append",
            default=[],
            metavar="FILE",
            help="a file of NAME=value lines",
        )
        subparser.add_argument(
            "-p",
            "--parameter",
            action="append",
            default=[],
            metavar="NAME=value",
            help="a setting, which wins over the files",
        )
    return parser


def _format_settings_help(job: Callable[..., object]) -> str:
    lines = ["settings:"]
    for name, param in get_job_parameters(job).items():
        default = (
            ",".join(param.default)
            if isinstance(param.default, tuple)
            else param.default
        )
        lines.append(
            f"  {name} (required)" if default is param.empty else f"  {name}={default}"
        )
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"gleanery {args.job}")
    try:
        run_with_settings(spark, JOBS[args.job], args.parameter_file, args.parameter)
    except ParameterError as error:
        parser.error(f"{args.job}: {error}")
