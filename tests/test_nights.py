"""Test nightly runs, reprocessing of past days and repricing against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from daybook.functions.times import utc_datetime
from daybook.plans.loading import (
    adopt_warehouse,
    backfill,
    daily_load,
    reprice_customers,
)
from daybook.plans.nightly import nightly_run
from daybook.plans.recovery import rollback_day
from daybook.plans.reprocessing import reprocess_day
from daybook.plans.transactions import partition_transactions
from daybook.schemas import DOUBLE, INT, STRING, build_schema
from daybook.storage.store import TableStore
from daybook.storage.tables import (
    CUSTOMER_REJECTS,
    CUSTOMERS_BACKUP,
    METRICS,
    QUALITY_CHECKS,
)
from tests.helpers import frame, collect_sorted_rows, stopping_at_commit, write_inputs
from tests.test_transactions import feed

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
TIER_SCHEMA = build_schema(tier_id=INT, tier_name=STRING, discount=DOUBLE)


def set_up_folders(spark, tmp_path, *customers):
    folders = [f"{tmp_path}/{name}" for name in ("exports", "lake", "warehouse")]
    adopt_warehouse(
        spark, write_inputs(tmp_path / "given", dwh_customers=customers), folders[-1]
    )
    return folders


def make_sources(spark, *versions):
    """Build raw customers and empty API responses. Each version is (id, March update day, update hour, value, January creation day)."""
    rows = [
        {
            "id": customer_id,
            "updated_at": utc_datetime(2024, 3, day, hour),
            "value": value,
            "created_at": utc_datetime(2024, 1, created_day),
        }
        for customer_id, day, hour, value, created_day in versions
    ]
    return frame(spark, "raw_customers", rows), frame(spark, "api_responses", [])


def test_nightly_run_resumed_after_each_step_matches_uninterrupted_run(spark, tmp_path):
    folders = set_up_folders(
        spark,
        tmp_path,
        {"customer_id": 1, "load_date": utc_datetime(2024, 3, 1, 2)},
        {"customer_id": 9},
    )
    transactions_df = feed(
        spark, (1, 9, "a"), (1, 9, "a"), (2, 10, "b"), (3, None, "c")
    )
    partition_transactions(transactions_df, folders[-1], FIRST, FIRST)
    versions = (
        (1, 1, 5, 10, 1),
        (2, 1, 5, 10, 1),
        (2, 1, 6, 20, 1),
        (3, 1, 5, 1e12, 1),
        (None, 1, 5, 0, 1),
    )
    sources = make_sources(spark, *versions)
    # The load step makes three commits: one per zone, then one for the customers table.
    for commit_count in (1, 1, 3, 1, 1):
        with stopping_at_commit(commit_count, published=True):
            nightly_run(*sources, *folders, SECOND)
    assert collect_sorted_rows(nightly_run(*sources, *folders, SECOND)) == [
        (SECOND, 1, 5, 1, 1, 1, date(2024, 3, 9), 2, 2, 2)
    ]
    warehouse = TableStore(spark, folders[-1])
    assert (
        warehouse.read(CUSTOMERS_BACKUP).count(),
        warehouse.read(QUALITY_CHECKS).count(),
    ) == (1, 2)

    rollback_day(spark, folders[-1], folders[1], SECOND)
    assert collect_sorted_rows(
        nightly_run(*sources, *folders, SECOND), "inserted", "updated", "rows_moved"
    ) == [(2, 0, 0)]


@pytest.mark.parametrize("is_backfilled", [False, True])
def test_reprocessing_applies_late_rows_without_overwriting_later_loads(
    spark, tmp_path, is_backfilled
):
    folders = set_up_folders(
        spark, tmp_path, {"customer_id": 3, "original_value": Decimal(7)}
    )
    on_time_rows = (
        (3, 1, 5, 2000, 1),
        (6, 1, 5, 10, 1),
        (9, 2, 5, 30, 2),
        (12, 1, 5, 40, 1),
    )
    # Customers 3 and 6 are rejected for out-of-range values, 9 gets an earlier created_at, and 15 is new.
    late_rows = (
        (3, 1, 6, 1e12, 1),
        (6, 1, 6, 1e12, 1),
        (9, 1, 6, 20, 1),
        (15, 1, 6, 50, 1),
    )
    if is_backfilled:
        backfill(*make_sources(spark, *on_time_rows), *folders[1:], SECOND, THIRD)
    else:
        for day in (SECOND, THIRD):
            daily_load(*make_sources(spark, *on_time_rows), *folders, day)

    def reprocess():
        customers_df = reprocess_day(
            *make_sources(spark, *on_time_rows, *late_rows), *folders, SECOND
        )
        return collect_sorted_rows(
            customers_df, "customer_id", "original_value", "created_at", "corrected"
        )

    with stopping_at_commit(3):
        reprocess()
    created_at = utc_datetime(2024, 1, 1)
    expected = {
        (3, 7, None, True),
        (9, 30, created_at, True),
        (12, 40, created_at, False),
        (15, 50, created_at, True),
    }
    assert set(reprocess()) == expected
    assert set(reprocess()) == {(*row[:3], False) for row in expected}
    warehouse = TableStore(spark, folders[-1])
    assert collect_sorted_rows(
        warehouse.read(METRICS),
        "metric_date",
        "segment",
        "customer_count",
        "total_value",
    ) == [
        (SECOND, "low_value", 3, 88),
        (THIRD, "low_value", 1, 24),
    ]
    assert collect_sorted_rows(warehouse.read(CUSTOMER_REJECTS), "id") == [(3,), (6,)]
    with pytest.raises(ValueError, match="no load of 2024-03-01"):
        reprocess_day(*make_sources(spark), *folders, FIRST)


def test_repricing_rounds_half_up_and_rejects_duplicate_tier_ids(spark, tmp_path):
    original_values = {3: "0.06", -3: "-0.06", 1: "1.65", -1: "5", 2: None}
    customer_rows = [
        {
            "customer_id": customer_id,
            "original_value": value and Decimal(value),
            "discounted_value": Decimal(1),
        }
        for customer_id, value in original_values.items()
    ]
    warehouse_dir = set_up_folders(spark, tmp_path, *customer_rows)[-1]

    def reprice(*tiers):
        tiers_df = frame(
            spark, TIER_SCHEMA, (dict(zip(TIER_SCHEMA.names, tier)) for tier in tiers)
        )
        customers_df = reprice_customers(tiers_df, warehouse_dir)
        return set(
            collect_sorted_rows(
                customers_df,
                "customer_id",
                "tier_name",
                "discounted_value",
                "previous_discounted_value",
            )
        )

    tiers = (1, "gold", 0.25), (2, "silver", 0.1), (3, "plain", 0.0)
    with pytest.raises(ValueError, match="distinct ids"):
        reprice(*tiers, (1, "again", 0.5))
    expected_prices = [
        (3, "gold", Decimal("0.05")),
        (-3, "gold", Decimal("-0.05")),
        (1, "silver", Decimal("1.49")),
        (-1, None, None),
        (2, "plain", None),
    ]
    assert reprice(*tiers) == {(*row, 1) for row in expected_prices}
    assert reprice(*tiers) == {(*row, row[-1]) for row in expected_prices}
