"""Edge-case tests for reports and streams, using small inputs and hand-computed expected results.

All customers, log lines and alerts are synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from daybook.functions.times import DAY, MICROSECOND, utc_datetime
from daybook.queries import (
    alerts,
    customers,
    logs,
    metrics,
    recovery,
    transactions,
    warehouse,
)
from tests.helpers import assert_rows_equal, write_inputs

FEB_28, FEB_29, MAR_1, MAR_2 = (
    utc_datetime(2024, 2, 28) + days * DAY for days in range(4)
)
LAST_STEP = utc_datetime(2024, 3, 1, 8)
HOUR = timedelta(hours=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_inputs(tmp_path / query.__name__, **tables)
    )


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def at(seconds):
    return LAST_STEP + timedelta(seconds=seconds)


def make_series(metric, labels, *points):
    return [
        {"metric": metric, "labels": labels, "ts": at(seconds), "value": value}
        for seconds, value in points
    ]


def log_lines(*lines):
    rows = [
        (host, "a.log", line_no, MAR_2, f"2024-03-01 {text}")
        for host, line_no, text in lines
    ]
    return table("host log_file line_no ingested_at raw", *rows)


def alert(seconds, status, **labels):
    return {
        "received_at": at(seconds),
        "payload": json.dumps({"status": status, "labels": labels}),
    }


def test_cleaning_audit(run):
    raw_rows = table(
        "id email phone status landed_at",
        (1, "a@b.co\n", "12", "unknown", MAR_2 - MICROSECOND),
        (None, "bad", "+1", "Active", MAR_1),
        (1, "a@b.c", "1 2", None, MAR_2),
    )
    expected = [(MAR_1.date(), 2, 1, 0, 0, 0, 1), (MAR_2.date(), 1, 0, 1, 1, 1, 0)]
    assert_rows_equal(run(customers.cleaning_audit, raw_customers=raw_rows), expected)


def test_late_rows_report(run):
    run_start = MAR_1 + 2 * HOUR
    late_arrival = MAR_1 + 2 * HOUR + MICROSECOND
    rows = (
        (1, MAR_1, run_start),
        (2, MAR_1, late_arrival),
        (None, MAR_1, late_arrival),
        (3, MAR_1 + MICROSECOND, late_arrival),
        (4, None, late_arrival),
    )
    result_df = run(
        customers.late_rows_report,
        raw_customers=table("id updated_at landed_at", *rows),
    )
    assert_rows_equal(
        result_df,
        [(MAR_1.date(), 3, 2, 1, late_arrival), (MAR_2.date(), 1, 0, 0, late_arrival)],
    )


def test_duplicate_conflicts(run):
    conflicting_rows = (
        (1, "a", MAR_1, None),
        (1, "a", MAR_1, None),
        (1, "A", MAR_1, None),
        (1, None, None, None),
    )
    raw_rows = table(
        "id name updated_at value",
        *conflicting_rows,
        *[(2, "b", None, math.nan)] * 2,
        (3, ""),
        (3, None),
    )
    expected = [(1, 4, 3, 2, ["name", "updated_at"]), (3, 2, 2, 2, ["name"])]
    assert_rows_equal(
        run(customers.duplicate_conflicts, raw_customers=raw_rows), expected
    )


def test_customer_history(run):
    versions = (
        (FEB_28, None),
        (FEB_29, 500),
        (MAR_1, 1),
        (MAR_1, 1000),
        (MAR_2, 0),
        (None, 2000),
    )
    raw_rows = table("id updated_at value", *((1, *version) for version in versions))
    assert_rows_equal(
        run(customers.customer_history, raw_customers=raw_rows),
        [
            (1, FEB_28, MAR_1, "unknown", "low_value", 2),
            (1, MAR_1, MAR_2, "unknown", "medium_value", 1),
            (1, MAR_2, None, "unknown", "low_value", 1),
        ],
    )


def test_stream_daily_metrics(run):
    rows = (
        (3, FEB_28, FEB_28, math.nan),
        (3, MAR_1, MAR_1, 100),
        (6, MAR_2 - MICROSECOND, None, None),
        (-1,),
    )
    result_df = run(
        customers.stream_daily_metrics,
        raw_customers=table("id created_at updated_at value", *rows),
    )
    assert_rows_equal(
        result_df,
        [
            ("2024-03-01", "low_value", "premium", 2, 80.0, 0.2),
            (None, "low_value", None, 1, None, None),
        ],
    )


def test_customer_constraint_violations(run):
    # The " (ID: 1)" suffix adds eight characters to a name, and id 2 has no discount.
    raw_rows = table(
        "id name value",
        (1, "é" * 247, 99_999_999.994),
        (2, "é" * 248, math.inf),
        (3, None, -99_999_999.995),
    )
    assert_rows_equal(
        run(warehouse.customer_constraint_violations, raw_customers=raw_rows),
        [
            (2, "full_name", "too_long", 256),
            (2, "value", "not_finite", None),
            (2, "discounted_value", "not_finite", None),
            (3, "value", "overflow", None),
        ],
    )


def test_load_change_set_and_segment_migration(run):
    warehouse_rows = table(
        "customer_id email status tier_name customer_segment updated_at original_value",
        (2, None, "unknown", "basic", "low_value", MAR_1),
        (5, "a@b.co", "active", "basic", "low_value", MAR_2),
        (9, None, None, None, None, None, Decimal("1.50")),
    )
    tables = {
        "dwh_customers": warehouse_rows,
        "raw_customers": table("id updated_at", (2, MAR_1), (5, MAR_1), (8, MAR_1)),
    }
    assert_rows_equal(
        run(warehouse.load_change_set, **tables),
        [
            (2, "unchanged", [], False, 0),
            (5, "update", ["email", "status"], True, 1),
            (8, "insert", [], False, 0),
        ],
    )
    assert_rows_equal(
        run(warehouse.segment_migration, **tables),
        [
            ("both", "low_value", "low_value", 2, None),
            ("stored_only", None, None, 1, Decimal("1.50")),
            ("incoming_only", None, "low_value", 1, None),
        ],
    )


def test_rolling_calendar_metrics(run):
    warehouse_rows = table(
        "customer_id created_at discounted_value",
        (1, MAR_1, Decimal(2)),
        (2, utc_datetime(2024, 3, 7, 23)),
        (3,),
    )
    result_df = run(
        warehouse.rolling_calendar_metrics, dwh_customers=warehouse_rows
    ).drop("customer_segment", "tier_name")
    expected_metrics = [(1, 1, 2), *[(0, 1, 2)] * 5, (1, 2, 2), *[(0, 1, None)] * 6]
    assert_rows_equal(
        result_df,
        [(date(2024, 3, day), *row) for day, row in enumerate(expected_metrics, 1)],
    )


def test_recheck_quality_history(run):
    logged_checks = table(
        "check_date check_name passed",
        *((MAR_1.date(), "null_emails", passed) for passed in (True, False)),
    )
    warehouse_rows = table(
        "customer_id email load_date",
        (1, None, MAR_1),
        (2, "", MAR_2 - MICROSECOND),
        (3, None, None),
    )
    assert_rows_equal(
        run(
            warehouse.recheck_quality_history,
            dwh_customers=warehouse_rows,
            dq_checks=logged_checks,
        ).filter("month(check_date) = 3"),
        [
            (MAR_1.date(), "customer_count", True, 2, 0, 0),
            (MAR_1.date(), "null_emails", False, 1, 2, 1),
            (MAR_2.date(), "customer_count", False, 0, 0, 0),
            (MAR_2.date(), "null_emails", True, 0, 0, 0),
        ],
    )


def test_link_duplicate_customers(run):
    rows = (
        (1, "A@x", ""),
        (2, "a@x", "55"),
        (3, None, "55"),
        (4, "55", ""),
        (5, "É@x"),
        (6, "é@x"),
    )
    result_df = run(
        warehouse.link_duplicate_customers,
        dwh_customers=table("customer_id email phone", *rows),
    )
    assert_rows_equal(
        result_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    )


def test_load_then_rollback(run):
    warehouse_rows = table(
        "customer_id load_date", (1, MAR_1), (2, FEB_29), (3, FEB_29), (4, FEB_29)
    )
    backup_rows = table("customer_id load_date", (4, MAR_1), (6, MAR_1))
    raw_rows = table(
        "id updated_at", (1, MAR_2), (2, MAR_2), (3, MAR_1), (4, MAR_2), (5, MAR_2)
    )
    assert_rows_equal(
        run(
            recovery.load_then_rollback,
            dwh_customers=warehouse_rows,
            customers_backup=backup_rows,
            raw_customers=raw_rows,
        ),
        [
            (1, "same", MAR_1, MAR_1),
            (2, "lost", FEB_29, None),
            (3, "same", FEB_29, FEB_29),
            (4, "changed", FEB_29, MAR_1),
            (6, "gained", None, MAR_1),
        ],
    )


def test_rollback_impact(run):
    warehouse_rows = table(
        "customer_id load_date",
        (1, MAR_1),
        (2, MAR_1),
        (3, MAR_2 - MICROSECOND),
        (4, MAR_2),
    )
    before_restore_window = FEB_29 - MICROSECOND
    backup_rows = table(
        "customer_id load_date",
        (1, FEB_29),
        (1, FEB_28),
        (2, before_restore_window),
        (3, MAR_1),
        (3, None),
    )
    result_df = run(
        recovery.rollback_impact,
        dwh_customers=warehouse_rows,
        customers_backup=backup_rows,
    )
    assert_rows_equal(
        result_df.drop("customer_segment", "discounted_value"),
        [
            (1, 2, FEB_29, "restorable"),
            (2, 1, before_restore_window, "older_copy_only"),
            (3, 0, None, "no_copy"),
        ],
    )


def test_reconcile_zone_warehouse(run):
    day = MAR_1.date()
    values = (1, 1.005), (2, math.nan), (3,), (4,)
    zone_rows = table(
        "zone_copy run_date id value", *(("live", day, *row) for row in values)
    )
    loads = (
        (1, MAR_1, Decimal("1.01")),
        (2, MAR_1),
        (3, MAR_2),
        (4, None),
        (5, MAR_1),
        (6, FEB_29),
    )
    warehouse_rows = table("customer_id load_date original_value", *loads)
    assert_rows_equal(
        run(
            recovery.reconcile_zone_warehouse,
            enriched_zone=zone_rows,
            dwh_customers=warehouse_rows,
        ),
        [(2, day, "differs"), (4, day, "not_loaded"), (5, day, "not_in_zone")],
    )


def test_verify_and_refresh_zone_backup(run):
    previous_day, day = FEB_29.date(), MAR_1.date()
    zone_rows = table(
        "zone_copy run_date id name value",
        *(
            ("live", *row)
            for row in ((previous_day, 1, None, math.nan), (day, 1, ""), (day, 2))
        ),
        *(
            ("backup", *row)
            for row in ((previous_day, 1, None, math.nan), (day, 1, None), (day, 3))
        ),
    )
    verification_df = run(recovery.verify_zone_backup, enriched_zone=zone_rows)
    assert_rows_equal(
        verification_df, [(previous_day, 1, 0, 0, 0, True), (day, 0, 1, 1, 1, False)]
    )
    refreshed_df = run(recovery.backup_zone_day, enriched_zone=zone_rows)
    assert_rows_equal(
        refreshed_df.select("run_date", "id", "name"),
        [(previous_day, 1, None), (day, 1, ""), (day, 2, None)],
    )


def test_transaction_constraint_violations_and_stream_deduplication(run):
    last_in_range = utc_datetime(2024, 3, 23) - MICROSECOND
    out_of_range = utc_datetime(2024, 3, 23)
    rows = (
        (1, MAR_1),
        (1, MAR_1),
        (1, last_in_range, "é" * 100),
        (None, MAR_1),
        (None, MAR_1),
        (2, None, " " * 101),
    )
    transaction_rows = table(
        "transaction_id transaction_date category", *rows, (3, out_of_range)
    )
    violations_df = run(
        transactions.transaction_constraint_violations,
        customer_transactions=transaction_rows,
    )
    assert_rows_equal(
        violations_df.select(
            "transaction_id", "null_key", "duplicate_key", "category_too_long"
        ),
        [(1, False, True, False), (1, False, True, False), (2, True, False, True)],
    )
    assert_rows_equal(
        run(
            transactions.stream_transactions, customer_transactions=transaction_rows
        ).select("transaction_id", "partition_name"),
        [
            (1, "2024-03-01"),
            (1, "2024-03-22"),
            (None, "2024-03-01"),
            (2, "default"),
            (3, "default"),
        ],
    )


def test_transactions_by_segment(run):
    rows = (
        (1, 7, Decimal(5)),
        (1, 7, Decimal(5)),
        (2, 7, Decimal(-2)),
        (3, 8),
        (4, None),
    )
    transaction_rows = table(
        "transaction_date transaction_id customer_id amount",
        *((MAR_1, *row) for row in rows),
    )
    result_df = run(
        transactions.transactions_by_segment,
        customer_transactions=transaction_rows,
        dwh_customers=[{"customer_id": 7}],
    )
    assert_rows_equal(
        result_df,
        [
            (MAR_1.date(), True, None, None, 2, 1, 3),
            (MAR_1.date(), False, None, None, 2, 1, None),
        ],
    )


def test_task_attempts_and_reliability(run):
    lines = log_lines(
        ("a", 1, "08:00:00 INFO - started task=t run=r attempt=1"),
        ("a", 2, "08:00:01,500 INFO - succeeded task=t run=r attempt=1"),
        ("b", 1, "08:00:01.5 ERROR - failed task=t run=r attempt=01"),
        ("a", 3, "08:00:09 INFO - succeeded task=t run=r attempt=2"),
        ("a", 4, "08:00:10 INFO - started task=t run=s attempt=1"),
        ("a", 5, "08:00:11 INFO - Failed task=t run=s attempt=1"),
    )
    assert_rows_equal(
        run(logs.task_attempts, log_lines=lines),
        [
            ("t", "r", 1, at(0), at(1.5), "failed", 1.5),
            ("t", "r", 2, None, at(9), "succeeded", None),
            ("t", "s", 1, at(10), None, "unfinished", None),
        ],
    )
    assert_rows_equal(
        run(logs.task_reliability, log_lines=lines), [("t", 2, 1, 0, 1, 1, 1.5)]
    )


def test_error_signatures_and_rates(run):
    lines = log_lines(
        *[("a", 1, "08:00:00 ERROR - disk 12 full")] * 2,
        ("a", 2, "08:04:59 INFO - fine"),
        ("a", 3, "08:05:00 ERROR - Disk full"),
        ("b", 1, "25:00:00 ERROR - no time"),
        ("b", 2, "08:00:01 ERROR - disk 3 full"),
    )
    day = MAR_1.date()
    assert_rows_equal(
        run(logs.error_signatures, log_lines=lines).filter("signature != 'no time'"),
        [(day, 1, "disk # full", 2, 2, at(0)), (day, 2, "Disk full", 1, 1, at(300))],
    )
    assert_rows_equal(
        run(logs.stream_error_rates, log_lines=lines),
        [
            ("a", at(-300), 2, 1, 0.5),
            ("a", at(0), 3, 2, 2 / 3),
            ("a", at(300), 1, 1, 1.0),
            ("b", at(-300), 1, 1, 1.0),
            ("b", at(0), 1, 1, 1.0),
        ],
    )


def test_alert_groups_and_rollback_requests(run):
    alert_rows = [
        alert(1, "firing", alertname="Down", severity="critical"),
        alert(1, "resolved", alertname="Down", severity="critical"),
        alert(3, "firing", instance="a"),
        alert(2, "resolved", instance="a"),
        alert(4, "Firing", instance="b"),
        {"received_at": at(5), "payload": '{"status":"firing"'},
    ]
    assert_rows_equal(
        run(alerts.group_alerts, alerts=alert_rows),
        [
            ("rollback-automation", "Down", 1, 1, True, at(1), at(1)),
            ("rollback-team", None, 3, 1, True, at(2), at(4)),
        ],
    )
    assert_rows_equal(
        run(alerts.stream_alert_groups, alerts=alert_rows),
        [
            ("rollback-automation", "Down", 1, 0, False, at(1)),
            ("rollback-team", None, 1, 1, True, at(3)),
        ],
    )
    assert_rows_equal(
        run(alerts.rollback_requests, alerts=alert_rows).select(
            "outcome", "request_body"
        ),
        [("rollback triggered", '{"conf":{"date":"2024-03-01"}}')] * 2
        + [("no action", None)] * 4,
    )


def test_panels_use_latest_finite_sample_in_five_minute_lookback(run):
    samples = [
        *make_series(
            "airflow_task_duration",
            {"task_id": "clean_raw_data", "x": ""},
            (-15, 1),
            (-15, 2),
            (0, math.nan),
        ),
        *make_series("airflow_task_duration", {"task_id": "other"}, (0, 9)),
        *make_series("airflow_dagrun", {"state": "failed", "run_id": "1"}, (-300, 0)),
        *make_series("airflow_dagrun", {"state": "failed", "run_id": "2"}, (-16, 5)),
        *make_series("airflow_dagrun", {"state": "Running"}, (0, 1)),
        *make_series("dq_checks_passed", {"dataset": "a"}, (-1, 1), (1, 7)),
        *make_series("dq_checks_passed", {"dataset": "b"}, (-15, 0)),
    ]
    assert_rows_equal(
        run(metrics.select_series, metric_samples=samples),
        [
            ("Cleaning", "task_id=clean_raw_data", at(seconds), 2.0)
            for seconds in (-15, 0)
        ],
    )
    assert_rows_equal(
        run(metrics.run_state_counts, metric_samples=samples),
        [
            ("failed", at(seconds), 2 if seconds == -15 else 1)
            for seconds in range(-300, 1, 15)
        ],
    )
    assert_rows_equal(
        run(metrics.checks_passed, metric_samples=samples),
        [(None, at(-15), 0.0), (None, at(0), 1.0)],
    )


def test_label_values(run):
    values = "prod", "prod", "Prod", "", None
    samples = [
        row
        for value in values
        for row in make_series("up", {"environment": value}, (9, 0))
    ]
    result_df = run(
        metrics.label_values,
        metric_samples=samples + make_series("up", {"instance": "a"}, (0, 1)),
    )
    assert_rows_equal(
        result_df, [("up", "environment", "Prod"), ("up", "environment", "prod")]
    )


def test_scrape_gaps(run):
    samples = make_series(
        "up", {"job": "a"}, (0, 1), (22.5, math.nan), (60, 1), (360, 1), (661, 1)
    )
    assert_rows_equal(
        run(metrics.scrape_gaps, metric_samples=samples).drop("metric", "label_set"),
        [
            (at(22.5), at(60), 2, False),
            (at(60), at(360), 19, False),
            (at(360), at(661), 19, True),
        ],
    )


def test_counter_throughput_and_downsampling(run):
    points = (-1, 10), (0, 14), (0, 15), (100, math.inf), (299, 3), (7_200, 3)
    samples = make_series("spark_metrics_records_processed_total", {}, *points)
    throughput_df = run(metrics.records_throughput, metric_samples=samples)
    assert_rows_equal(throughput_df, [(None, at(0), 8.0, 1), (None, at(7_200), 0.0, 0)])
    assert_rows_equal(
        run(metrics.downsample_metrics, metric_samples=samples).drop(
            "metric", "label_set"
        ),
        [
            (at(-300), 1, 10.0, 10.0, 10.0, 10.0),
            (at(0), 2, 3.0, 15.0, 9.0, 3.0),
            (at(7_200), 1, 3.0, 3.0, 3.0, 3.0),
        ],
    )


def test_stream_cpu_usage(run):
    def make_idle_series(cpu, *points):
        return make_series(
            "node_cpu_seconds_total",
            {"instance": "a", "mode": "idle", "cpu": cpu},
            *points,
        )

    # Idle rates are 0.5 for CPU 0 and 0.25 for CPU 1 (after a counter reset). CPU 2 has only one sample per window.
    samples = (
        make_idle_series("0", (-30, 0), (-10, 1), (0, 6))
        + make_idle_series("1", (-20, 90), (0, 5))
        + make_idle_series("2", (-300, 0), (-1, 9))
    )
    assert_rows_equal(
        run(metrics.stream_cpu_usage, metric_samples=samples), [("a", at(0), 62.5)]
    )
