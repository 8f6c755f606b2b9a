"""The partitioned transactions table."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from daybook.functions.times import DAY, utc_datetime
from daybook.operators.forecast import forecast_partition_rows
from daybook.plans.transactions import (
    drain_default_partition,
    load_transactions,
    partition_transactions,
)
from daybook.storage.store import TableStore
from daybook.storage.tables import TRANSACTION_REJECTS, TRANSACTIONS
from tests.helpers import assert_rows_equal, frame, get_query_plan, collect_sorted_rows

FIRST_DAY = date(2024, 3, 1)


def feed(spark, *rows):
    records = [
        {
            "transaction_id": txn_id,
            "transaction_date": day and utc_datetime(2024, 3, day),
            "category": category,
        }
        for txn_id, day, category in rows
    ]
    return frame(spark, "customer_transactions", records)


def test_load_records_reject_reasons_and_generates_ids_above_rejected_ids(
    spark, tmp_path
):
    rows = [
        (1, 1, "twice"),
        (1, 1, "twice"),
        (1, 1, "x" * 101),
        (2, 1, "a"),
        (2, 1, "b"),
        (90, None, "undated"),
    ]
    transactions_df = load_transactions(
        feed(spark, *rows, (None, 9, "late"), (None, 8, "new")),
        str(tmp_path),
        FIRST_DAY,
        FIRST_DAY,
    )
    assert collect_sorted_rows(
        transactions_df, "transaction_id", "category", "partition_name"
    ) == [
        (1, "twice", "2024-03-01"),
        (91, "new", "2024-03-08"),
        (92, "late", "default"),
    ]
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read(TRANSACTION_REJECTS),
        "transaction_id",
        "reason",
    ) == [
        (1, "category:too_long"),
        (2, "transaction_id:duplicate_key"),
        (2, "transaction_id:duplicate_key"),
        (90, "transaction_date:missing"),
    ]


def test_partitioning_is_idempotent_and_supports_partition_pruning(spark, tmp_path):
    for _ in range(2):
        transactions_df = partition_transactions(
            feed(spark, (1, 1, "a"), (2, 2, "b")), str(tmp_path), FIRST_DAY, FIRST_DAY
        )
    assert transactions_df.count() == 2
    assert "PartitionFilters: [isnotnull(partition_name" in get_query_plan(
        transactions_df.filter("partition_name = '2024-03-02'")
    )


def test_drain_empties_default_partition_without_rewriting_existing_partitions(
    spark, tmp_path
):
    partition_transactions(
        feed(spark, (1, 1, "a"), (2, 9, "b"), (2, 9, "b")),
        str(tmp_path),
        FIRST_DAY,
        FIRST_DAY,
    )
    original_files = (
        TableStore(spark, str(tmp_path)).read(TRANSACTIONS, [FIRST_DAY]).inputFiles()
    )

    def drain():
        report_df = drain_default_partition(spark, str(tmp_path), date(2024, 3, 2))
        return collect_sorted_rows(
            report_df.filter("rows_before + rows_after > 0").drop("total_amount")
        )

    assert drain() == [("2024-03-01", 1, 1), ("2024-03-09", 0, 2), ("default", 2, 0)]
    assert drain() == [("2024-03-01", 1, 1), ("2024-03-09", 2, 2)]
    assert (
        TableStore(spark, str(tmp_path)).read(TRANSACTIONS, [FIRST_DAY]).inputFiles()
        == original_files
    )


def test_drain_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="no partitioned transactions"):
        drain_default_partition(spark, str(tmp_path), FIRST_DAY)


def test_forecast_matches_least_squares_fit(spark):
    counts = np.random.default_rng(0).integers(0, 6, 23)
    design_matrix = np.column_stack([np.arange(30), np.eye(7)[np.arange(30) % 7]])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:23], counts)[0]
    rmse = float(np.sqrt(np.mean((fitted[:23] - counts) ** 2)))

    transactions_df = feed(
        spark,
        *(
            (None, day + 1, None)
            for day, count in enumerate([*counts, 50])
            for _ in range(count)
        ),
    )
    forecast_df = forecast_partition_rows(
        transactions_df, FIRST_DAY, date(2024, 3, 23), until=date(2024, 3, 30)
    )
    assert_rows_equal(
        forecast_df,
        [(FIRST_DAY + day * DAY, float(fitted[day]), rmse) for day in range(23, 30)],
    )
