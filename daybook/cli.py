"""Run Daybook's jobs and reports from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from types import NoneType, UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.routing import RouteRule
from daybook.plans import (
    extraction,
    loading,
    monitoring,
    nightly,
    recovery,
    reprocessing,
    transactions,
    upkeep,
    zones,
)
from daybook.queries.catalog import discover_queries
from daybook.schemas import INPUT_TABLES
from daybook.session import build_session
from daybook.sources.database import JdbcTable, get_jdbc_table
from daybook.sources.https import FetchPolicy, load_fetch_policy
from daybook.sources.inputs import stream_parquet
from daybook.storage.zones import read_zone, write_zone
from daybook.streaming.alerts import stream_alert_groups, stream_rollback_days
from daybook.streaming.customers import (
    stream_clean_customers,
    stream_daily_metrics,
    stream_upsert_customers,
)
from daybook.streaming.incoming import stream_deliveries, stream_folder
from daybook.streaming.logs import stream_error_rates, stream_log_folder, stream_logs
from daybook.streaming.metrics import stream_cpu_usage
from daybook.streaming.transactions import stream_transactions

# Each job becomes a subcommand named after it, with its parameters exposed as options.
BATCH_JOBS = (
    extraction.fetch_api_pages,
    extraction.extract_api_records,
    extraction.extract_database,
    extraction.export_days,
    extraction.ingest_deliveries,
    extraction.ingest_folder,
    extraction.quarantine_feeds,
    extraction.extract_and_land,
    extraction.land_sources,
    extraction.land_new_arrivals,
    extraction.sources_to_metrics,
    zones.clean_zone,
    zones.enrich_zone,
    zones.aggregate_zone,
    zones.build_zones,
    zones.refresh_zones,
    loading.adopt_warehouse,
    loading.daily_load,
    loading.daily_load_from_database,
    loading.backfill,
    nightly.nightly_run,
    reprocessing.reprocess_day,
    loading.reprice_customers,
    loading.fill_staging_table,
    loading.load_customers,
    loading.load_metrics,
    loading.append_checks,
    transactions.partition_transactions,
    transactions.load_transactions,
    transactions.append_transactions,
    transactions.drain_default_partition,
    recovery.import_zone,
    recovery.backup_customers,
    recovery.backup_zone_day,
    recovery.rollback_day,
    recovery.rollback_on_alerts,
    recovery.restore_warehouse,
    recovery.restore_zone_day,
    recovery.rehearse_rollback,
    monitoring.write_log_index,
    monitoring.append_log_index,
    monitoring.refresh_dashboard,
    monitoring.downsample_metrics,
    monitoring.extend_summaries,
    monitoring.export_quality_metrics,
    upkeep.compact_table,
    upkeep.retired_folders,
)
STREAMING_JOBS = (
    stream_deliveries,
    stream_folder,
    stream_clean_customers,
    stream_daily_metrics,
    stream_upsert_customers,
    stream_transactions,
    stream_logs,
    stream_log_folder,
    stream_error_rates,
    stream_cpu_usage,
    stream_alert_groups,
    stream_rollback_days,
)


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _route_rule(text: str) -> RouteRule:
    return RouteRule(*_pair(text))


# argparse settings by parameter type. Parameters of other types keep their defaults.
_OPTIONS: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int, "metavar": "N"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {
        "type": _utc_time,
        "metavar": "ISO_TIME",
        "help": "UTC unless it has an offset",
    },
    timedelta: {"type": _seconds, "metavar": "SECONDS"},
    DataFrame: {"metavar": "PATH", "help": "a Parquet file or folder"},
    JdbcTable: {
        "metavar": "TABLE",
        "help": "in the database that spark.daybook.jdbc.url names",
    },
    Sequence[RouteRule]: {
        "type": _route_rule,
        "nargs": "+",
        "metavar": "ROUTE=PATTERN",
    },
}


def _get_parameter_types(job: Callable) -> dict[str, Any]:
    """Return each parameter's type hint, unwrapping ``T | None`` to ``T``."""
    hints = {
        name: hint for name, hint in get_type_hints(job).items() if name != "return"
    }
    return {
        name: (
            next(arg for arg in get_args(hint) if arg is not NoneType)
            if isinstance(hint, UnionType)
            else hint
        )
        for name, hint in hints.items()
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, metavar="N", help="print the first N rows of the result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    query_command = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of input tables."
    )
    query_subparsers = query_command.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        command = _add_command(query_subparsers.add_parser, name, query)
        command.add_argument(
            "--output-dir",
            help="store the result as Parquet instead of printing its first rows",
        )
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        _add_command(subparsers.add_parser, job.__name__.replace("_", "-"), job)
    return parser


def _add_command(
    add_parser: Callable, name: str, job: Callable
) -> argparse.ArgumentParser:
    command = add_parser(
        name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
    )
    command.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    for param_name, param_type in _get_parameter_types(job).items():
        if param_type in _OPTIONS:
            default = parameters[param_name].default
            flag = f"--{param_name.replace('_', '-')}"
            command.add_argument(
                flag,
                required=default is inspect.Parameter.empty,
                default=default,
                **_OPTIONS[param_type],
            )
    return command


def _build_job_arguments(
    spark: SparkSession, job: Callable, given: dict[str, Any]
) -> dict[str, Any]:
    arguments = {}
    for name, param_type in _get_parameter_types(job).items():
        if param_type is SparkSession:
            arguments[name] = spark
        elif param_type is FetchPolicy:
            arguments[name] = load_fetch_policy(spark)
        elif param_type is JdbcTable:
            arguments[name] = get_jdbc_table(spark, given[name])
        elif param_type is DataFrame and job in STREAMING_JOBS:
            arguments[name] = stream_parquet(spark, given[name], INPUT_TABLES[name])
        elif param_type is DataFrame and name in INPUT_TABLES:
            arguments[name] = spark.read.schema(INPUT_TABLES[name]).parquet(given[name])
        elif param_type is DataFrame:
            arguments[name] = read_zone(spark, given[name])
        elif name in given:
            arguments[name] = given[name]
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session(f"daybook {options.job.__name__}", dict(options.conf))
    result = options.job(**_build_job_arguments(spark, options.job, vars(options)))

    is_query = "output_dir" in options
    if is_query and options.output_dir:
        result = write_zone(result, options.output_dir)
    if isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None and (options.show or (is_query and not options.output_dir)):
        result.show(options.show or 20, truncate=60)
