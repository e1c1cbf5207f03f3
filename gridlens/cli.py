"""Command-line interface: `python -m gridlens <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gridlens.analytics import balance
from gridlens.analytics import queries as analytics_queries
from gridlens.forecasting import daily as daily_forecast
from gridlens.forecasting import queries as forecasting_queries
from gridlens.ingest import queries as ingest_queries
from gridlens.ingest.curated import Curated
from gridlens.ingest.manifest import load_manifest
from gridlens.outcomes import Action, Outcome
from gridlens.periods import INGEST_WINDOW, DateWindow, TimeRange, utc_midnight
from gridlens.plans import queries as plans_queries
from gridlens.plans.dashboard import build_zone_panels
from gridlens.plans.refresh import TASKS, refresh
from gridlens.quality import queries as quality_queries
from gridlens.session import build_session
from gridlens.sinks.replica import resolve_replica_target, replicate
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.files import FileLanding
from gridlens.sources.landing import Landing
from gridlens.streaming import balance as balance_streams
from gridlens.streaming import load as load_streams
from gridlens.streaming import municipal as municipal_streams
from gridlens.streaming import queries as streaming_queries
from gridlens.streaming.running import Streams

_QUERY_MODULES = (
    ingest_queries,
    analytics_queries,
    quality_queries,
    forecasting_queries,
    streaming_queries,
    plans_queries,
)
_STREAM_JOBS = {
    "hourly-load": load_streams.keep_hourly_load,
    "timely-load": load_streams.pass_on_once,
    "delivery-sessions": load_streams.keep_delivery_sessions,
    "energy-balance": balance_streams.keep_energy_balance,
    "daily-advice": balance_streams.keep_daily_advice,
    "band-alerts": balance_streams.keep_band_alerts,
}
_MUNICIPAL_STREAM = "municipal-files"


def discover_reports(
    modules: Sequence[ModuleType] = _QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the report functions that run directly on a landing directory, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridlens").setLevel(logging.INFO)
    if options.command == "list":
        for name, function in discover_reports().items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return 0
    if options.command == "show":
        discover_reports()[options.name](
            spark or build_session(), options.landing
        ).show(options.rows, truncate=False)
        return 0

    # The remaining commands reuse their tables across runs, so they need a persistent catalog.
    spark = spark or build_session(settings={"spark.sql.catalogImplementation": "hive"})
    return options.run(options, Warehouse(spark, options.database, options.warehouse))


def _refresh(options: argparse.Namespace, warehouse: Warehouse) -> int:
    window = DateWindow(options.start, options.end)
    kwargs = {
        "one_at_a_time": options.one_at_a_time,
        "unprofiled": options.unprofiled,
        "compress": not options.plain_text,
    }
    statuses = refresh(
        _get_landing(options, warehouse),
        warehouse,
        window,
        options.force,
        options.tasks,
        **kwargs,
    )
    for status in statuses:
        print(
            f"{status.task}: {'succeeded' if status.succeeded else 'failed'} (attempts: {status.attempts})"
        )
        for outcome in status.outcomes:
            print(f"  {outcome}")
    return 0 if all(status.succeeded for status in statuses) else 1


def _load(options: argparse.Namespace, warehouse: Warehouse) -> int:
    return _print_outcomes(
        load_manifest(warehouse, dict(options.files), options.force, options.multi_line)
    )


def _stream(options: argparse.Namespace, warehouse: Warehouse) -> int:
    landing = Landing(warehouse.spark, options.landing)
    context = Streams(landing, warehouse, options.every, options.files_per_batch)
    if options.job == _MUNICIPAL_STREAM:
        query = municipal_streams.keep_municipal_production(
            context, Curated(landing).municipality_lookup()
        )
    else:
        query = _STREAM_JOBS[options.job](context)
    query.awaitTermination()
    return 0


def _forecast(options: argparse.Namespace, warehouse: Warehouse) -> int:
    forecasts_df = _get_landing(options, warehouse).read("weather_forecasts")
    return _print_outcomes(
        daily_forecast.run(warehouse, forecasts_df, utc_midnight(options.day))
    )


def _dashboard(options: argparse.Namespace, warehouse: Warehouse) -> int:
    time_range = TimeRange.last_days(utc_midnight(options.until), options.days)
    for title, panel_df in build_zone_panels(
        warehouse, options.zone, time_range
    ).items():
        print(title)
        panel_df.show(options.rows, truncate=False)
    return 0


def _replicate(_: argparse.Namespace, warehouse: Warehouse) -> int:
    master_df = warehouse.read(balance.ENERGY_BALANCE).select(*balance.MASTER_COLUMNS)
    return _print_outcomes(
        [
            replicate(
                master_df,
                resolve_replica_target(warehouse.spark, warehouse.spark.conf.getAll),
            )
        ]
    )


def _get_landing(options: argparse.Namespace, warehouse: Warehouse) -> Landing:
    if options.raw_files:
        return FileLanding(
            warehouse.spark, options.landing, dict(options.rename), options.multi_line
        )
    return Landing(warehouse.spark, options.landing)


def _print_outcomes(outcomes: Sequence[Outcome]) -> int:
    print(*outcomes, sep="\n")
    return int(any(outcome.action is Action.FAILED for outcome in outcomes))


def _pair(text: str) -> tuple[str, str]:
    key, value = text.rsplit("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(UTC).date()
    landing_args = argparse.ArgumentParser(add_help=False)
    landing_args.add_argument(
        "--landing", required=True, help="folder with the raw deliveries"
    )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV cells may hold line breaks",
    )
    source_args = argparse.ArgumentParser(
        add_help=False, parents=[landing_args, csv_args]
    )
    source_args.add_argument(
        "--raw-files",
        action="store_true",
        help="it holds CSV and JSON files, not Parquet",
    )
    source_args.add_argument(
        "--rename",
        type=_pair,
        action="append",
        default=[],
        metavar="THEIRS=OURS",
        help="a header or file name",
    )
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder for tables, exports and archives"
    )
    warehouse_args.add_argument(
        "--database", default="energy", help="catalog database (default: %(default)s)"
    )

    parser = argparse.ArgumentParser(
        prog="gridlens", description="Energy data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the reports")

    show_parser = subparsers.add_parser(
        "show", parents=[landing_args], help="print a report"
    )
    show_parser.add_argument("name", choices=discover_reports(), metavar="name")
    show_parser.add_argument("--rows", type=int, default=30)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[source_args, warehouse_args],
        help="load, publish, export and advise",
    )
    refresh_parser.add_argument(
        "--start", type=date.fromisoformat, default=INGEST_WINDOW.start
    )
    refresh_parser.add_argument("--end", type=date.fromisoformat, default=today)
    refresh_parser.add_argument(
        "--force",
        action="store_true",
        help="also reload the tables that are already stored",
    )
    refresh_parser.add_argument("--tasks", nargs="+", choices=TASKS, default=TASKS)
    refresh_parser.add_argument(
        "--one-at-a-time",
        action="store_true",
        help="run the tasks in order, not side by side",
    )
    refresh_parser.add_argument(
        "--unprofiled",
        nargs="+",
        default=(),
        metavar="PATTERN",
        help="tables to leave unprofiled",
    )
    refresh_parser.add_argument(
        "--plain-text",
        action="store_true",
        help="do not gzip the exports and the feed archive",
    )
    refresh_parser.set_defaults(run=_refresh)

    load_parser = subparsers.add_parser(
        "load",
        parents=[warehouse_args, csv_args],
        help="store CSV or JSON files as tables",
    )
    load_parser.add_argument("files", type=_pair, nargs="+", metavar="PATH=TABLE")
    load_parser.add_argument(
        "--force",
        action="store_true",
        help="also replace the tables that are already stored",
    )
    load_parser.set_defaults(run=_load)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[landing_args, warehouse_args],
        help="keep a table current as files land",
    )
    stream_parser.add_argument("job", choices=[*_STREAM_JOBS, _MUNICIPAL_STREAM])
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(run=_stream)

    forecast_parser = subparsers.add_parser(
        "forecast",
        parents=[source_args, warehouse_args],
        help="retrain as needed and predict",
    )
    forecast_parser.add_argument("--day", type=date.fromisoformat, default=today)
    forecast_parser.set_defaults(run=_forecast)

    dashboard_parser = subparsers.add_parser(
        "dashboard", parents=[warehouse_args], help="print one zone's panels"
    )
    dashboard_parser.add_argument("--zone", type=int, required=True)
    dashboard_parser.add_argument("--until", type=date.fromisoformat, default=today)
    dashboard_parser.add_argument("--days", type=int, default=90)
    dashboard_parser.add_argument("--rows", type=int, default=30)
    dashboard_parser.set_defaults(run=_dashboard)

    replicate_parser = subparsers.add_parser(
        "replicate",
        parents=[warehouse_args],
        help="copy the balance to the configured database",
    )
    replicate_parser.set_defaults(run=_replicate)
    return parser
