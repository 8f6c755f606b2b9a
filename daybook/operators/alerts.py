"""Parse, route and analyse alert notifications. Results are DataFrames; nothing is sent."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from daybook.functions.parsing import parse_json_object
from daybook.functions.times import MINUTE, seconds_between, shift_timestamp, utc_day
from daybook.operators.frames import union_sources, with_column_computed_once
from daybook.operators.logs import extract_error_events
from daybook.operators.ordered import running, find_state_runs
from daybook.schemas import STRING, build_schema

FIRING = "firing"
RESOLVED = "resolved"
CRITICAL = "critical"

# The two alert receivers.
AUTOMATION_RECEIVER = "rollback-automation"
TEAM_RECEIVER = "rollback-team"

ALERT_KEYS = ("alertname", "severity", "instance")

_PAYLOAD_SCHEMA = build_schema(
    status=STRING, labels=build_schema(**dict.fromkeys(ALERT_KEYS, STRING))
)


def parse_alerts(notifications: DataFrame) -> DataFrame:
    """Extract the timestamp, alert key and status of each notification whose payload is a valid JSON object."""
    parsed = with_column_computed_once(
        notifications, "alert", parse_json_object(col("payload"), _PAYLOAD_SCHEMA)
    )
    return parsed.dropna(subset=["alert"]).select(
        "received_at", "alert.labels.*", "alert.status"
    )


def _is_firing() -> Column:
    return col("status") == FIRING


def _receiver() -> Column:
    return (
        when(col("severity") == CRITICAL, AUTOMATION_RECEIVER)
        .otherwise(TEAM_RECEIVER)
        .alias("receiver")
    )


def route_alerts(alerts: DataFrame) -> DataFrame:
    """Route critical alerts to the automation receiver, which ignores resolved ones, and all others to the team."""
    is_ignored = (col("receiver") == AUTOMATION_RECEIVER) & col("status").eqNullSafe(
        RESOLVED
    )
    return alerts.select("*", _receiver()).filter(~is_ignored)


def group_alerts(routed: DataFrame) -> DataFrame:
    """Aggregate alerts by receiver and alert name. A group is firing if any of its alerts is."""
    firing_count = count_if(_is_firing())
    return routed.groupBy("receiver", "alertname").agg(
        count("*").alias("alert_count"),
        firing_count.alias("firing_count"),
        (firing_count > 0).alias("is_firing"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def _filter_state_changes(alerts: DataFrame) -> DataFrame:
    return alerts.filter(col("status").isin(FIRING, RESOLVED))


def _arrival_order() -> Column:
    """Return the arrival-time sort key. On ties, "resolved" sorts after "firing" and so counts as the latest."""
    return struct("received_at", "status")


def get_latest_alert_states(alerts: DataFrame) -> DataFrame:
    """Return the latest status for each alert key."""
    latest = (
        _filter_state_changes(alerts)
        .groupBy(*ALERT_KEYS)
        .agg(F.max(_arrival_order()).alias("latest"))
    )
    return latest.select(*ALERT_KEYS, "latest.*")


def aggregate_group_states(alert_states: DataFrame) -> DataFrame:
    """Compute each group's current firing state from the output of ``get_latest_alert_states``."""
    groups = group_alerts(alert_states.select("*", _receiver())).drop(
        "first_received_at"
    )
    return groups.withColumnsRenamed(
        {"alert_count": "member_count", "firing_count": "firing_members"}
    )


def update_group_states(
    groups: DataFrame, old_states: DataFrame, new_states: DataFrame
) -> DataFrame:
    """Incrementally update the output of ``aggregate_group_states`` from the affected alerts' old and new states."""
    count_columns = ("member_count", "firing_members")
    retractions = aggregate_group_states(old_states).withColumns(
        {name: -col(name) for name in count_columns}
    )
    return (
        union_sources(groups, retractions, aggregate_group_states(new_states))
        .groupBy("receiver", "alertname")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            (F.sum("firing_members") > 0).alias("is_firing"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )


def request_body(day: Column) -> Column:
    """Build the JSON body of the scheduler request to roll back ``day``."""
    return to_json(struct(struct(day.cast("string").alias("date")).alias("conf")))


def rollback_requests(notifications: DataFrame) -> DataFrame:
    """Add the rollback hook's response to each notification: any firing alert requests a rollback of its arrival day."""
    is_firing = (
        parse_json_object(col("payload"), build_schema(status=STRING))["status"]
        == FIRING
    )
    return notifications.withColumn("fires", is_firing).select(
        *notifications.columns,
        when(col("fires"), "rollback triggered")
        .otherwise("no action")
        .alias("outcome"),
        when(col("fires"), request_body(utc_day("received_at"))).alias("request_body"),
    )


def filter_rollback_triggers(alerts: DataFrame) -> DataFrame:
    """Return the firing alerts routed to the automation receiver."""
    return alerts.filter((_receiver() == AUTOMATION_RECEIVER) & _is_firing())


def daily_rollback_requests(alerts: DataFrame) -> DataFrame:
    """Build one request per day that has alerts matching ``filter_rollback_triggers``, with the alert count."""
    by_day = filter_rollback_triggers(alerts).groupBy(
        utc_day("received_at").alias("rollback_date")
    )
    daily_counts = by_day.agg(count("*").alias("alert_count"))
    return daily_counts.withColumn("request_body", request_body(col("rollback_date")))


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Return the firing intervals of each alert key, from the first firing alert to its resolution, if any."""
    changes = (
        _filter_state_changes(alerts)
        .select(*ALERT_KEYS, "received_at", "status")
        .distinct()
    )
    runs = find_state_runs(changes, ALERT_KEYS, _arrival_order(), col("status"))
    episodes = runs.filter(col("state") == FIRING).select(
        *ALERT_KEYS,
        col("run_start.received_at").alias("started_at"),
        col("next_run_start.received_at").alias("resolved_at"),
        col("row_count").alias("firing_count"),
    )
    return episodes.withColumn(
        "duration_seconds", seconds_between("started_at", "resolved_at")
    )


def errors_before_alerts(
    alerts: DataFrame, log_lines: DataFrame, lookback: timedelta = 15 * MINUTE
) -> DataFrame:
    """For each firing alert, count the errors its host logged in the lookback window and return the latest.

    This avoids a range join. The start and end of each alert's window are merged with the errors
    in one ordered scan, and the count is the difference between the running totals at those boundaries.
    """
    # On equal timestamps, errors sort between the window start and end, so both bounds are inclusive.
    window_start, error_event, window_end = -1, 0, 1
    alert_key = [*ALERT_KEYS, "received_at"]
    firing = alerts.filter(_is_firing()).select(*alert_key).distinct()
    boundaries = firing.withColumn("side", explode(lit([window_start, window_end])))
    side = col("side")
    boundary_time = when(
        side == window_start, shift_timestamp("received_at", -lookback)
    ).otherwise(col("received_at"))
    errors = extract_error_events(log_lines).select(
        col("host").alias("instance"),
        col("event_time").alias("moment"),
        lit(error_event).alias("side"),
        struct("event_time", "message").alias("error"),
        lit(1).alias("errors_so_far"),
    )
    timeline = union_sources(boundaries.withColumn("moment", boundary_time), errors)
    cumulative = running(
        timeline,
        ["instance", "moment", "side", "error"],
        totals=["errors_so_far"],
        latest=["error"],
    )
    error_count = F.sum(side * col("errors_so_far"))
    last_error = when(error_count > 0, max_by("error", side))
    return (
        cumulative.filter(side != error_event)
        .groupBy(*alert_key)
        .agg(
            error_count.alias("error_count"),
            last_error["event_time"].alias("last_error_at"),
            last_error["message"].alias("last_message"),
        )
    )
