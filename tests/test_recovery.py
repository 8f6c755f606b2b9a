"""Rollbacks and restores affect only the targeted data, use atomic commits and are idempotent."""

from __future__ import annotations

import json
from datetime import date

import pytest

from daybook.functions.times import utc_datetime
from daybook.operators.enrichment import enrich_customers
from daybook.operators.recovery import delete_days
from daybook.plans import recovery
from daybook.plans.loading import load_customers
from daybook.queries.warehouse import create_warehouse
from daybook.schemas import CUSTOMER
from daybook.storage.store import TableStore
from daybook.storage.tables import (
    CUSTOMERS,
    ENRICHED_ZONE,
    METRICS,
    ROLLBACK_NOTICES,
    ROLLBACK_REQUESTS,
)
from tests.helpers import frame, collect_sorted_rows, stopping_at_commit, write_inputs

EARLY_DAY, DAY_BEFORE, BAD_DAY = (date(2024, 3, day) for day in (1, 2, 3))

CUSTOMER_ROWS = [
    {"customer_id": 1, "load_date": utc_datetime(2024, 3, 3)},
    {"customer_id": 2, "load_date": utc_datetime(2024, 3, 3, 23, 59, 59, 999999)},
    {"customer_id": 3, "load_date": utc_datetime(2024, 3, 2, 2), "status": "live"},
    {"customer_id": 4, "load_date": None},
]
METRIC_ROWS = [
    {"metric_date": day, "segment": "s", "tier": "t"} for day in (DAY_BEFORE, BAD_DAY)
]
BACKUP_ROWS = [
    {
        "customer_id": 1,
        "load_date": utc_datetime(2024, 3, 2, 2),
        "status": "older copy",
    },
    {
        "customer_id": 1,
        "load_date": utc_datetime(2024, 3, 2, 9),
        "status": "latest copy",
    },
    {
        "customer_id": 2,
        "load_date": utc_datetime(2024, 3, 1, 2),
        "status": "out of reach",
    },
    {
        "customer_id": 3,
        "load_date": utc_datetime(2024, 3, 2, 9),
        "status": "copy of a live row",
    },
]


@pytest.fixture
def warehouse_dir(spark, tmp_path):
    tables = {
        "dwh_customers": CUSTOMER_ROWS,
        "customer_metrics": METRIC_ROWS,
        "customers_backup": BACKUP_ROWS,
    }
    folder = create_warehouse(spark, write_inputs(tmp_path / "inputs", **tables))
    TableStore(spark, folder).commit(
        marks={"finished_days": [str(DAY_BEFORE), str(BAD_DAY)]}
    )
    return folder


def create_lake(spark, folder, *rows):
    zone_df = frame(
        spark,
        "enriched_zone",
        [
            {"run_date": day, "id": customer_id, "name": name}
            for day, customer_id, name in rows
        ],
    )
    recovery.import_zone(zone_df, str(folder))
    return str(folder)


@pytest.fixture
def lake_dir(spark, tmp_path):
    return create_lake(
        spark,
        tmp_path / "lake",
        *((day, n, "live") for day in (EARLY_DAY, DAY_BEFORE, BAD_DAY) for n in (1, 2)),
    )


def sizes(spark, warehouse_dir, lake_dir):
    warehouse = TableStore(spark, warehouse_dir)
    lake = TableStore(spark, lake_dir)
    tables = (
        warehouse.read(CUSTOMERS),
        warehouse.read(METRICS),
        lake.read(ENRICHED_ZONE),
        warehouse.read(ROLLBACK_NOTICES),
    )
    return tuple(table.count() for table in tables)


def test_rollback_commits_warehouse_tables_then_lake_then_notice(
    spark, warehouse_dir, lake_dir
):
    for commit_number, expected in (
        (1, (4, 2, 6, 0)),
        (2, (2, 1, 6, 0)),
        (3, (2, 1, 4, 0)),
    ):
        with stopping_at_commit(commit_number):
            recovery.rollback_day(spark, warehouse_dir, lake_dir, BAD_DAY)
        assert sizes(spark, warehouse_dir, lake_dir) == expected
    recovery.rollback_day(spark, warehouse_dir, lake_dir, BAD_DAY)
    assert sizes(spark, warehouse_dir, lake_dir) == (2, 1, 4, 1)
    assert TableStore(spark, warehouse_dir).marks["finished_days"] == [str(DAY_BEFORE)]


def test_rollback_on_alerts_is_idempotent_across_retries(
    spark, warehouse_dir, lake_dir
):
    # Synthetic alert payload.
    payload = json.dumps({"status": "firing", "labels": {"severity": "critical"}})
    alerts_df = frame(
        spark,
        "alerts",
        [{"received_at": utc_datetime(2024, 3, 3, 5), "payload": payload}] * 3,
    )
    for commit_number in (2, 3, 4):
        with stopping_at_commit(commit_number):
            recovery.rollback_on_alerts(alerts_df, warehouse_dir, lake_dir)
    assert collect_sorted_rows(
        recovery.rollback_on_alerts(alerts_df, warehouse_dir, lake_dir)
    ) == [(BAD_DAY, 3, 2, 1, 2)]
    assert sizes(spark, warehouse_dir, lake_dir) == (2, 1, 4, 1)

    create_lake(spark, lake_dir, (BAD_DAY, 1, "reloaded"))
    assert collect_sorted_rows(
        recovery.rollback_on_alerts(alerts_df, warehouse_dir, lake_dir)
    ) == [(BAD_DAY, 3, 2, 1, 2)]
    assert collect_sorted_rows(
        TableStore(spark, lake_dir).read(ENRICHED_ZONE), "name"
    ) == [("reloaded",)]
    requests_df = TableStore(spark, warehouse_dir).read(ROLLBACK_REQUESTS)
    assert collect_sorted_rows(requests_df) == [
        (BAD_DAY, '{"conf":{"date":"2024-03-03"}}')
    ]


def test_new_alert_rolls_back_reloaded_day(spark, warehouse_dir, lake_dir):
    # Synthetic alert payload.
    payload = json.dumps({"status": "firing", "labels": {"severity": "critical"}})

    def process_alerts_at(*hours):
        alerts_df = frame(
            spark,
            "alerts",
            [
                {"received_at": utc_datetime(2024, 3, 3, hour), "payload": payload}
                for hour in hours
            ],
        )
        return collect_sorted_rows(
            recovery.rollback_on_alerts(alerts_df, warehouse_dir, lake_dir)
        )

    assert process_alerts_at(5) == [(BAD_DAY, 1, 2, 1, 2)]
    reloaded_df = enrich_customers(
        frame(spark, CUSTOMER, [{"id": customer_id} for customer_id in range(10, 15)])
    )
    load_customers(reloaded_df, warehouse_dir, utc_datetime(2024, 3, 3, 8))
    assert (
        process_alerts_at(5) == [(BAD_DAY, 1, 2, 1, 2)]
        and sizes(spark, warehouse_dir, lake_dir)[0] == 7
    )
    assert process_alerts_at(5, 9) == process_alerts_at(5, 9) == [(BAD_DAY, 2, 5, 0, 0)]
    assert sizes(spark, warehouse_dir, lake_dir) == (2, 1, 4, 2)


def test_missing_directory_raises_without_modifying_data(
    spark, warehouse_dir, lake_dir
):
    with pytest.raises(FileNotFoundError):
        recovery.rollback_day(spark, warehouse_dir, f"{lake_dir}-typo", BAD_DAY)
    with pytest.raises(FileNotFoundError):
        recovery.restore_zone_day(spark, lake_dir, f"{lake_dir}-typo", BAD_DAY)
    assert sizes(spark, warehouse_dir, lake_dir) == (4, 2, 6, 0)


def test_restore_looks_back_one_day_and_skips_existing_customers(spark, warehouse_dir):
    for _ in range(2):
        restored_df = recovery.restore_warehouse(spark, warehouse_dir, BAD_DAY)
        assert collect_sorted_rows(restored_df, "customer_id", "status") == [
            (1, "latest copy"),
            (3, "live"),
            (4, None),
        ]
    assert collect_sorted_rows(
        TableStore(spark, warehouse_dir).read(METRICS), "metric_date"
    ) == [(DAY_BEFORE,)]


def test_zone_restore_modifies_only_two_partitions_and_preserves_backup(
    spark, lake_dir, tmp_path
):
    backup_dir = create_lake(
        spark,
        tmp_path / "backup",
        (DAY_BEFORE, 2, None),
        (DAY_BEFORE, 3, "copy"),
        (EARLY_DAY, 1, "copy"),
    )
    backup_files = sorted((tmp_path / "backup").rglob("*"))
    early_day_files = set(
        TableStore(spark, lake_dir).read(ENRICHED_ZONE, [EARLY_DAY]).inputFiles()
    )
    for _ in range(2):
        zone_df = recovery.restore_zone_day(spark, lake_dir, backup_dir, BAD_DAY)
        assert collect_sorted_rows(
            zone_df.filter(zone_df.run_date > EARLY_DAY), "id", "name"
        ) == [(1, "live"), (2, None), (3, "copy")]
    assert early_day_files < set(zone_df.inputFiles())
    assert sorted((tmp_path / "backup").rglob("*")) == backup_files


def test_first_backup_starts_from_empty_table(spark, tmp_path):
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(
        {
            CUSTOMERS: write_inputs(tmp_path, dwh_customers=CUSTOMER_ROWS)
            + "/dwh_customers.parquet"
        }
    )
    assert collect_sorted_rows(
        recovery.backup_customers(spark, warehouse.root, BAD_DAY), "customer_id"
    ) == [(1,), (2,)]


def test_exact_match_deletes_only_rows_loaded_at_midnight(spark):
    tables = frame(spark, "dwh_customers", CUSTOMER_ROWS), frame(
        spark, "customer_metrics", METRIC_ROWS
    )
    customers_df, _ = delete_days(*tables, [BAD_DAY], match="exact")
    assert collect_sorted_rows(customers_df, "customer_id") == [(2,), (3,), (4,)]
