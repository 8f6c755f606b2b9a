"""Test the physical plan properties required for performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from daybook.functions.times import utc_datetime
from daybook.operators.cleaning import clean_customers
from daybook.operators.enrichment import enrich_customers
from daybook.operators.logs import build_index_entries
from daybook.operators.quality import run_quality_checks
from daybook.operators.routing import extract_window
from daybook.queries import alerts, metrics, transactions
from daybook.sources.api import api_records
from daybook.sources.inputs import read_input
from tests.helpers import get_query_plan

DAY = date(2024, 3, 2)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_cleaning_and_enrichment_share_one_shuffle_after_partial_aggregation(
    spark, sample_dir
):
    operators = get_plan_operators(
        enrich_customers(
            clean_customers(read_input(spark, sample_dir, "raw_customers"))
        )
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_date_filters_are_pushed_down_to_scan(spark, sample_dir):
    extract_plan = get_query_plan(
        extract_window(read_input(spark, sample_dir, "raw_customers"), DAY, DAY)
    )
    assert (
        "GreaterThan(updated_at" in extract_plan
        and "LessThanOrEqual(updated_at" in extract_plan
    )
    quality_plan = get_query_plan(
        run_quality_checks(read_input(spark, sample_dir, "dwh_customers"), DAY, DAY)
    )
    assert "LessThan(load_date" in quality_plan
    assert re.findall(r"ReadSchema: (.*)", quality_plan) == [
        "struct<customer_id:bigint,email:string,load_date:timestamp>"
    ]


def test_dashboard_scans_once_and_pushes_down_metric_and_time_filters(
    spark, sample_dir
):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)",
        get_query_plan(metrics.dashboard_refresh(spark, sample_dir)),
    )
    assert (
        "In(metric, [airflow_dagrun," in pushed_filters
        and "GreaterThan(ts" in pushed_filters
    )


def test_json_payloads_and_log_lines_are_parsed_once(spark, sample_dir):
    assert (
        get_query_plan(alerts.route_alerts(spark, sample_dir)).count("from_json") == 1
    )
    assert (
        get_query_plan(
            api_records(read_input(spark, sample_dir, "api_responses"))
        ).count("from_json")
        == 1
    )
    errors_df = build_index_entries(read_input(spark, sample_dir, "log_lines")).where(
        "log_level = 'ERROR'"
    )
    assert get_query_plan(errors_df).count("regexp_extract") == 1


@pytest.mark.parametrize(
    "query",
    [
        alerts.errors_before_alerts,
        transactions.transactions_as_of_segment,
        metrics.sample_series,
    ],
)
def test_temporal_lookups_avoid_expensive_joins_and_python_udfs(
    spark, sample_dir, query
):
    operators = " ".join(get_plan_operators(query(spark, sample_dir)))
    assert not re.search(
        "Cartesian|NestedLoop|SortMergeJoin|Python|Pandas|Arrow", operators
    )
