"""Run a job or a query from the command line.

Each job is exposed as a subcommand named after its function. The function's parameters become options, and its
docstring becomes the help text.
"""

import argparse
import importlib
import inspect
import pkgutil
import signal
from collections.abc import Callable, Sequence
from dataclasses import fields
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from shelfline import queries
from shelfline.jobs import (
    chain,
    dispatch,
    frames,
    intake,
    ledger_reports,
    logs,
    replenishment,
    stock,
    summaries,
    words,
)
from shelfline.models import anomalies, assortment, forecast, restock_risk, segments
from shelfline.session import build_session
from shelfline.sources.tables import write_tables
from shelfline.streaming import activity, connectors, monitoring, timer_dispatch
from shelfline.streaming import chain as live_chain
from shelfline.streaming import dispatch as live_dispatch
from shelfline.streaming import frames as live_frames
from shelfline.streaming import intake as live_intake
from shelfline.streaming import logs as live_logs
from shelfline.streaming import replenishment as live_replenishment
from shelfline.streaming import words as live_words
from shelfline.streaming.runtime import Pace


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``(spark, data_dir) -> DataFrame`` functions in ``shelfline.queries``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            if (
                list(signature.parameters) == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                queries_by_name[name] = function
    return queries_by_name


def query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Run a built-in query on a directory of retail tables and write the result to a table named after the query."""
    return write_tables(output, **{name: discover_queries()[name](spark, data_dir)})


BATCH_JOBS = [
    intake.ingest_sales,
    stock.load_stock,
    stock.import_stock,
    stock.merge_stock_edits,
    stock.find_refused_edits,
    stock.build_threshold_history,
    replenishment.replenish,
    replenishment.write_ledger,
    replenishment.close_stock,
    replenishment.find_unmatched_sales,
    replenishment.catch_up,
    replenishment.catch_up_in_runs,
    ledger_reports.write_stock_reports,
    ledger_reports.check_shelf_counts,
    ledger_reports.check_order_log,
    dispatch.batch_orders,
    dispatch.publish_batches,
    dispatch.dispatch_and_publish,
    dispatch.write_manifests,
    dispatch.write_picking_list,
    live_dispatch.close_open_batches,
    chain.run_chain,
    frames.decode_topic,
    frames.encode_topic,
    frames.migrate_archive,
    logs.compact_changelog,
    logs.backfill_log,
    logs.check_entries,
    words.count_words,
    words.rebuild_count_history,
    words.resume_word_counts,
    summaries.summarize_sales,
    forecast.train_demand_forecast,
    forecast.score_demand_forecast,
    restock_risk.train_restock_risk,
    restock_risk.score_restock_risk,
    segments.segment_shops,
    assortment.recommend_assortment,
    assortment.evaluate_assortment,
    anomalies.find_anomalies,
    query,
]

STREAMING_JOBS = [
    live_chain.start_chain,
    live_intake.start_intake,
    live_intake.start_resend_filter,
    live_replenishment.start_replenishment,
    live_replenishment.start_replenishment_with_edits,
    timer_dispatch.start_timer_dispatch,
    live_dispatch.start_clock_dispatch,
    live_dispatch.start_cumulative_batches,
    live_words.start_word_counts,
    live_words.start_restored_word_counts,
    live_words.start_daily_top_words,
    live_words.start_frequent_words,
    activity.start_sales_velocity,
    activity.start_trading_sessions,
    activity.start_order_demand,
    live_frames.start_frame_routing,
    live_frames.start_frame_export,
    live_logs.start_changelog_mirror,
    live_logs.start_watching,
    connectors.start_text_landing,
    connectors.start_kafka_import,
    connectors.start_kafka_export,
]

# Views read the data that a streaming job has persisted in its output directory.
VIEWS = [
    live_replenishment.current_stock,
    timer_dispatch.waiting_orders,
    live_dispatch.open_batches,
    live_dispatch.published_batches,
    live_words.published_word_counts,
    live_words.counter_state,
    live_words.frequent_words,
    activity.trading_sessions,
    monitoring.job_metrics,
]

_OPTION_TYPES = {str: str, str | None: str, int: int, int | None: int, float: float}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.annotation in _OPTION_TYPES
    ]


def _add_command(
    subparsers, function: Callable, runner: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    for param in _get_cli_parameters(function):
        is_required = param.default is inspect.Parameter.empty
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=_OPTION_TYPES[param.annotation],
            required=is_required,
            default=param.default,
            choices=(
                sorted(discover_queries())
                if (function, param.name) == (query, "name")
                else None
            ),
            help=None if is_required else "default: %(default)s",
        )
    subparser.set_defaults(function=function, run=runner)
    return subparser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for job in BATCH_JOBS:
        _add_command(subparsers, job, _run_batch_job)
    for job in STREAMING_JOBS:
        subparser = _add_command(subparsers, job, _run_live_job)
        subparser.add_argument(
            "--catch-up",
            action="store_true",
            help="end once the present input is worked off",
        )
        subparser.add_argument(
            "--trigger-seconds",
            type=float,
            default=0,
            help="time between micro-batches",
        )
        subparser.add_argument(
            "--max-files-per-trigger",
            type=int,
            help="only for files written in log order",
        )
        subparser.add_argument(
            "--quarantine-out-of-order",
            action="store_true",
            help="instead of failing on them",
        )
        subparser.add_argument(
            "--measure-backlog",
            action="store_true",
            help="add the waiting records to the metrics",
        )
    for view in VIEWS:
        _add_command(subparsers, view, _show_view).add_argument(
            "--rows", type=int, default=50, help="rows to print"
        )
    return parser


def _run_batch_job(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> None:
    for name, df in arguments.function(spark, **options).items():
        print(f"{arguments.output}/{name}: {df.count()} rows")


def _run_live_job(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> None:
    trigger_config = Pace(
        **{field.name: getattr(arguments, field.name) for field in fields(Pace)}
    )
    stop_event = (
        None
        if trigger_config.catch_up
        else _register_signal_handlers(signal.SIGINT, signal.SIGTERM)
    )
    streams = arguments.function(spark, **options, pace=trigger_config)
    monitoring.supervise(
        streams if isinstance(streams, list) else [streams], stop_event
    )


def _show_view(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> None:
    arguments.function(spark, **options).show(arguments.rows, truncate=False)


def _register_signal_handlers(*signums: int) -> Event:
    stop_event = Event()
    for signum in signums:
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def execute(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        param.name: getattr(arguments, param.name)
        for param in _get_cli_parameters(arguments.function)
    }
    arguments.run(spark, arguments, options)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    with build_session(f"shelfline {arguments.command}") as spark:
        execute(spark, arguments)
