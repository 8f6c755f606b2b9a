"""Queries for routing, grouping and analysing alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import alerts
from daybook.session import new_run_dir
from daybook.sources.inputs import read_input, stream_input
from daybook.streaming import alerts as streams


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.parse_alerts(read_input(spark, data_dir, "alerts"))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each alert a receiver based on its severity."""
    return alerts.route_alerts(_read_alerts(spark, data_dir))


def group_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the routed alerts by receiver and alert name."""
    return alerts.group_alerts(route_alerts(spark, data_dir))


def rollback_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each notification triggers a rollback, along with the request body."""
    return alerts.rollback_requests(read_input(spark, data_dir, "alerts"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident, from its first firing alert to its resolution."""
    return alerts.alert_episodes(_read_alerts(spark, data_dir))


def errors_before_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the errors logged by each firing alert's host in the preceding fifteen minutes."""
    return alerts.errors_before_alerts(
        _read_alerts(spark, data_dir), read_input(spark, data_dir, "log_lines")
    )


def stream_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alerts and return the final firing state of each alert group."""
    return streams.stream_alert_groups(
        stream_input(spark, data_dir, "alerts"), new_run_dir(spark, "groups")
    )


def stream_rollback_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alerts and return one rollback request per day on which a critical alert fired."""
    return streams.stream_rollback_days(
        stream_input(spark, data_dir, "alerts"), new_run_dir(spark, "requests")
    )
