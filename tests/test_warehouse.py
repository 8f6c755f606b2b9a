"""Tests for upserts, data quality checks and the daily load, including interrupted runs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from daybook.functions.times import date_range, utc_datetime
from daybook.operators.enrichment import enrich_customers
from daybook.operators.quality import run_quality_checks
from daybook.plans.loading import backfill, daily_load, load_customers, load_metrics
from daybook.queries import warehouse_sql
from daybook.queries.warehouse import read_daily_sources, create_warehouse
from daybook.schemas import CUSTOMER
from daybook.storage.store import TableStore
from daybook.storage.tables import (
    CLEANED_ZONE,
    CUSTOMER_REJECTS,
    CUSTOMERS,
    ENRICHED_ZONE,
    METRIC_REJECTS,
    METRICS,
    QUALITY_CHECKS,
)
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    stopping_at_commit,
    write_inputs,
)

RUN_DAY = date(2024, 3, 2)


def test_initial_load_stores_rejects_and_is_idempotent(spark, tmp_path):
    rows = [
        {"id": 1, "value": 1.65, "updated_at": utc_datetime(2024, 3, 1)},
        {"id": 2, "value": 1e8, "phone": "1" * 51},
    ]
    for _ in range(2):
        customers_df = load_customers(
            enrich_customers(frame(spark, CUSTOMER, rows)),
            str(tmp_path),
            utc_datetime(2024, 3, 2, 2),
        )
        metrics_df = load_metrics(spark, str(tmp_path), RUN_DAY)
    assert collect_sorted_rows(customers_df, "customer_id", "discounted_value") == [
        (1, Decimal("1.49"))
    ]
    assert collect_sorted_rows(metrics_df) == [
        (RUN_DAY, "low_value", "standard", 1, Decimal("1.49"), Decimal("9.70"))
    ]
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read(CUSTOMER_REJECTS),
        "id",
        "run_date",
        "reason",
    ) == [(2, RUN_DAY, "phone:too_long,value:overflow,discounted_value:overflow")]


def test_metrics_skip_zero_values_and_reject_constraint_violations(spark, tmp_path):
    amounts = [
        ("a", 100, 80),
        ("a", 0, 0),
        ("half", 200, "175.31"),
        ("overflow", 1, 50),
        (None, 1, 1),
    ]
    customer_rows = [
        {
            "customer_id": customer_id,
            "customer_segment": "s",
            "tier_name": tier,
            "updated_at": utc_datetime(2024, 3, 1),
        }
        | {"original_value": Decimal(original), "discounted_value": Decimal(discounted)}
        for customer_id, (tier, original, discounted) in enumerate(amounts)
    ]
    existing_metrics = [
        {"metric_date": RUN_DAY, "segment": "s", "tier": tier, "customer_count": 9}
        for tier in ("a", "overflow")
    ]
    warehouse_dir = create_warehouse(
        spark,
        write_inputs(
            tmp_path, dwh_customers=customer_rows, customer_metrics=existing_metrics
        ),
    )
    assert collect_sorted_rows(
        load_metrics(spark, warehouse_dir, RUN_DAY),
        "tier",
        "customer_count",
        "avg_discount",
    ) == [
        ("a", 2, Decimal("20.00")),
        ("half", 1, Decimal("12.35")),
        ("overflow", 9, None),
    ]
    rejects_df = TableStore(spark, warehouse_dir).read(METRIC_REJECTS)
    assert collect_sorted_rows(rejects_df, "reason") == [
        ("avg_discount:overflow",),
        ("tier:missing",),
    ]


@pytest.mark.parametrize(
    ("match", "expected"),
    [
        ("day", [("customer_count", True, 1), ("null_emails", False, 1)]),
        ("exact", [("customer_count", False, 0), ("null_emails", True, 0)]),
    ],
)
def test_quality_checks_match_load_date_by_day_or_exact_timestamp(
    spark, match, expected
):
    customers_df = frame(
        spark,
        "dwh_customers",
        [{"customer_id": 1, "load_date": utc_datetime(2024, 3, 2, 9, 30)}],
    )
    assert (
        collect_sorted_rows(
            run_quality_checks(customers_df, RUN_DAY, RUN_DAY, match).drop("check_date")
        )
        == expected
    )


def test_daily_load_can_be_retried_after_failure_at_each_commit(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = create_warehouse(spark, awkward_dir)

    def run_daily_load():
        sources = read_daily_sources(spark, awkward_dir)
        return daily_load(
            *sources, f"{tmp_path}/exports", f"{tmp_path}/lake", warehouse_dir, RUN_DAY
        )

    for commit_number in (1, 2, 3, 4):
        with stopping_at_commit(commit_number):
            run_daily_load()
    assert_matches_sql(run_daily_load(), awkward_dir, warehouse_sql.DAILY_LOAD)

    warehouse = TableStore(spark, warehouse_dir)
    lake = TableStore(spark, f"{tmp_path}/lake")
    checks = dict(
        collect_sorted_rows(
            warehouse.read(QUALITY_CHECKS).filter("check_date = '2024-03-02'"),
            "check_name",
            "passed",
        )
    )
    assert checks == {"customer_count": True, "null_emails": False}
    assert (
        warehouse.read(QUALITY_CHECKS).filter("check_date = '2024-03-02'").count() == 2
    )
    for table_df in (
        lake.read(CLEANED_ZONE),
        lake.read(ENRICHED_ZONE),
        warehouse.read(CUSTOMER_REJECTS),
    ):
        assert table_df.count() == table_df.select("id").distinct().count() > 0
    assert list(tmp_path.glob("exports/source_data_2024-03-02/*.csv"))


def test_interrupted_backfill_resumes_and_matches_sequential_daily_loads(
    spark, awkward_dir, tmp_path
):
    sources = read_daily_sources(spark, awkward_dir)
    last_day = date(2024, 3, 5)
    daily_dir = create_warehouse(spark, awkward_dir)
    backfilled_dir = create_warehouse(spark, awkward_dir)
    for day in date_range(RUN_DAY, last_day):
        daily_load(*sources, str(tmp_path), f"{daily_dir}-lake", daily_dir, day)

    def run_backfill():
        backfill(
            *sources,
            f"{backfilled_dir}-lake",
            backfilled_dir,
            RUN_DAY,
            last_day,
            days_per_commit=3,
        )

    with stopping_at_commit(4):
        run_backfill()
    assert TableStore(spark, backfilled_dir).marks["finished_days"] == [
        "2024-03-02",
        "2024-03-03",
        "2024-03-04",
    ]
    run_backfill()
    run_backfill()

    for table in (CUSTOMERS, METRICS, QUALITY_CHECKS, CUSTOMER_REJECTS, METRIC_REJECTS):
        assert_rows_equal(
            TableStore(spark, backfilled_dir).read(table),
            TableStore(spark, daily_dir).read(table),
        )
    lakes = [
        TableStore(spark, f"{warehouse_dir}-lake")
        for warehouse_dir in (backfilled_dir, daily_dir)
    ]
    assert_rows_equal(*(lake.read(ENRICHED_ZONE) for lake in lakes))


def test_backfilling_earlier_day_preserves_latest_record(spark, tmp_path):
    versions = [{"id": 1, "updated_at": utc_datetime(2024, 3, day)} for day in (2, 3)]
    sources = frame(spark, "raw_customers", versions), frame(spark, "api_responses", [])
    for first_day in (date(2024, 3, 3), RUN_DAY):
        backfill(
            *sources,
            f"{tmp_path}/lake",
            f"{tmp_path}/warehouse",
            first_day,
            date(2024, 3, 3),
        )
    assert collect_sorted_rows(
        TableStore(spark, f"{tmp_path}/warehouse").read(CUSTOMERS), "updated_at"
    ) == [(utc_datetime(2024, 3, 3),)]
