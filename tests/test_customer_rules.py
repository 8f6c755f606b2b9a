"""Tests for customer cleaning, enrichment and aggregation against hand-computed expected values."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from daybook.functions.amounts import to_money
from daybook.functions.customers import (
    ascii_lower,
    normalize_phone,
    normalize_status,
    validate_email,
    value_segment,
)
from daybook.functions.times import utc_datetime
from daybook.operators.aggregation import rolling_customer_metrics
from daybook.operators.cleaning import clean_customers
from daybook.operators.enrichment import Tier, enrich_customers
from daybook.plans.zones import (
    aggregate_zone,
    build_zones,
    clean_zone,
    enrich_zone,
    refresh_zones,
)
from daybook.schemas import CUSTOMER, DOUBLE, INT, STRING, build_schema
from daybook.sources.inputs import read_input
from tests.helpers import assert_rows_equal, evaluate, frame, collect_sorted_rows


# All email addresses and phone numbers are synthetic.
@pytest.mark.parametrize(
    ("rule", "kind", "expected"),
    [
        (
            validate_email,
            STRING,
            {
                "a.b+c@example.com": "a.b+c@example.com",
                "a@example.com\r\n": "a@example.com\r\n",
                "a@example.com\n\n": None,
                "a@example.c": None,
                " a@example.com": None,
                None: None,
            },
        ),
        (
            normalize_phone,
            STRING,
            {"+1 (555) 010-99": "155501099", "n/a": "", "５５５": "", None: None},
        ),
        (
            normalize_status,
            STRING,
            {"pending": "pending", "Active": "unknown", None: "unknown"},
        ),
        (ascii_lower, STRING, {"A@X": "a@x", "ÉA": "Éa"}),
        (
            value_segment,
            DOUBLE,
            {
                500.0: "low_value",
                500.01: "medium_value",
                1000.0: "medium_value",
                1000.01: "high_value",
                math.nan: "high_value",
                None: "low_value",
            },
        ),
        (
            to_money,
            DOUBLE,
            {
                1.65 * 0.9: Decimal("1.49"),
                -1.005: Decimal("-1.01"),
                99999999.994: Decimal("99999999.99"),
                99999999.995: None,
                1e300: None,
                math.nan: None,
            },
        ),
    ],
    ids=lambda parameter: getattr(parameter, "__name__", ""),
)
def test_field_rule(spark, rule, kind, expected):
    assert evaluate(spark, rule, kind, expected) == list(expected.values())


def test_deduplication_keeps_latest_version_and_breaks_ties_on_cleaned_values(spark):
    raw_rows = [
        {"id": None, "name": "no id"},
        {"id": 1, "name": "undated"},
        {"id": 1, "name": "dated", "updated_at": utc_datetime(2020, 1, 1)},
        {"id": 2, "name": "finite", "value": 1e308},
        {"id": 2, "name": "NaN", "value": math.nan},
        {"id": 3, "name": "tie", "email": "z is not an address"},
        {"id": 3, "name": "tie", "email": "a@example.com"},
    ]
    cleaned_df = clean_customers(frame(spark, CUSTOMER, raw_rows))
    assert collect_sorted_rows(cleaned_df, "id", "name", "email") == [
        (1, "dated", None),
        (2, "NaN", None),
        (3, "tie", "a@example.com"),
    ]


def test_cleaning_is_idempotent_and_ignores_row_order_and_duplicates(spark, sample_dir):
    raw_df = read_input(spark, sample_dir, "raw_customers")
    cleaned_df = clean_customers(raw_df)
    assert_rows_equal(clean_customers(cleaned_df), cleaned_df)
    assert_rows_equal(
        clean_customers(raw_df.union(raw_df).repartition(5, "phone")), cleaned_df
    )


def test_tier_is_assigned_by_signed_remainder_of_id(spark):
    customers_df = frame(
        spark,
        CUSTOMER,
        [{"id": i, "name": "Ada", "value": 100.0} for i in (3, 1, 2, -1, -3)],
    )
    assert_rows_equal(
        enrich_customers(customers_df).select(
            "full_name", "tier_name", "discounted_value"
        ),
        [
            ("Ada (ID: 3)", "premium", 80.0),
            ("Ada (ID: 1)", "standard", 90.0),
            ("Ada (ID: 2)", "basic", 100.0),
            ("Ada (ID: -1)", None, None),
            ("Ada (ID: -3)", "premium", 80.0),
        ],
    )
    assert set(
        collect_sorted_rows(
            enrich_customers(customers_df, [Tier(1, "flat", 0.5)]), "discounted_value"
        )
    ) == {(50.0,)}


def test_rolling_window_spans_seven_rows_regardless_of_date_gaps(spark):
    monthly = [
        {"id": 3 * month + 2, "created_at": utc_datetime(2023, month, 1), "value": 10.0}
        for month in range(1, 9)
    ]
    metrics_df = rolling_customer_metrics(
        enrich_customers(frame(spark, CUSTOMER, monthly))
    )
    by_date = collect_sorted_rows(metrics_df, "metric_date", "rolling_7d_value")
    assert [value for _, value in by_date] == [10, 20, 30, 40, 50, 60, 70, 70]


def test_zone_jobs_overwrite_output_and_read_missing_columns_as_null(spark, tmp_path):
    raw, cleaned, enriched, aggregated = (
        str(tmp_path / name) for name in ("raw", "cleaned", "enriched", "aggregated")
    )
    for ids in ([1, 2], [5]):
        frame(spark, build_schema(id=INT), [{"id": i} for i in ids]).write.parquet(
            raw, mode="overwrite"
        )
        cleaned_df = clean_zone(spark, raw, cleaned)
        enrich_zone(spark, cleaned, enriched)
        metrics_df = aggregate_zone(spark, enriched, aggregated)
    assert collect_sorted_rows(cleaned_df) == [
        (5, None, None, None, None, None, "unknown", None)
    ]
    assert collect_sorted_rows(metrics_df) == [
        (None, "low_value", "basic", 1, None, 0.0, None, 0.0)
    ]


def test_refresh_retracts_nan_and_drops_empty_group(spark, tmp_path):
    def make_row(customer_id, created_day, updated_day, value):
        timestamps = {
            "created_at": utc_datetime(2024, 1, created_day),
            "updated_at": utc_datetime(2024, 3, updated_day),
        }
        return {"id": customer_id, "value": value, **timestamps}

    old = [
        make_row(2, 1, 5, math.nan),
        make_row(5, 1, 5, 2000.0),
        make_row(8, 2, 5, 3000.0),
        make_row(11, 4, 5, 1500.0),
    ]
    new = [
        make_row(2, 1, 6, 4000.0),
        make_row(8, 3, 6, 3000.0),
        make_row(5, 1, 4, 9999.0),
    ]
    build_zones(frame(spark, CUSTOMER, old), f"{tmp_path}/old")
    refreshed_df = refresh_zones(
        frame(spark, CUSTOMER, new), f"{tmp_path}/old", f"{tmp_path}/new"
    )
    assert collect_sorted_rows(
        refreshed_df, "metric_date", "total_value", "rolling_7d_value", "previous_count"
    ) == [
        ("2024-01-01", 6000.0, 6000.0, 2),
        ("2024-01-03", 3000.0, 9000.0, 0),
        ("2024-01-04", 1500.0, 10500.0, 1),
    ]
