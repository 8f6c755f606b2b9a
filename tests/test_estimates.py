"""Tests that sketches stay within their error bounds and models recover known patterns in synthetic data."""

from __future__ import annotations

import math
import os
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from daybook.functions.times import utc_datetime
from daybook.operators.anomalies import detect_metric_anomalies
from daybook.operators.inactivity import predict_inactive_customers
from daybook.operators.log_templates import learn_log_templates
from daybook.operators.sketches import find_hot_customer_ids
from daybook.operators.value_bands import learn_value_bands
from daybook.queries import estimates
from daybook.queries.calendar import CURRENT_RUN_DAY
from daybook.sources.inputs import read_input
from tests.helpers import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def large_dir(samples_root):
    return os.path.join(samples_root, "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="pyarrow")


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_column_profile(spark, data_dir):
    rows_by_day = dict(
        list(
            table(data_dir, "raw_customers").pipe(
                lambda pdf: pdf.groupby(pdf.landed_at.dt.date)
            )
        )
    )
    profile = collect_sorted_rows(estimates.approx_column_profile(spark, data_dir))
    assert len(profile) == 8 * len(rows_by_day)
    for day, column_name, row_count, null_count, distinct_count in profile:
        column = rows_by_day[day][column_name]
        assert (row_count, null_count) == (len(column), column.isna().sum())
        assert is_close(distinct_count, column.nunique())


def test_approx_active_customers(spark, data_dir):
    transactions = table(data_dir, "customer_transactions").dropna(
        subset=["customer_id", "transaction_date"]
    )
    ids_by_day = {
        day: list(ids)
        for day, ids in transactions.groupby(
            transactions.transaction_date.dt.date
        ).customer_id
    }
    estimated = collect_sorted_rows(estimates.approx_active_customers(spark, data_dir))
    assert {day: row_count for day, row_count, *_ in estimated} == {
        day: len(ids) for day, ids in ids_by_day.items()
    }
    for day, _, daily_active, weekly_active in estimated:
        assert is_close(daily_active, len(set(ids_by_day[day])))
        assert is_close(
            weekly_active,
            len(
                {
                    i
                    for d in ids_by_day
                    if 0 <= (day - d).days < 7
                    for i in ids_by_day[d]
                }
            ),
        )


def test_approx_value_quantiles(spark, data_dir):
    customers_df = read_input(spark, data_dir, "dwh_customers").dropna(
        subset=["discounted_value"]
    )
    cohorts = {}
    for *cohort, value in collect_sorted_rows(
        customers_df, "customer_segment", "tier_name", "discounted_value"
    ):
        cohorts.setdefault(tuple(cohort), []).append(value)
    estimated = collect_sorted_rows(estimates.approx_value_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        cohort: len(values) for cohort, values in cohorts.items()
    }
    for segment, tier, size, *quantiles in estimated:
        ranked = list(enumerate(sorted(cohorts[segment, tier]), 1))
        for level, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in {
                value
                for rank, value in ranked
                if abs(rank - level * size) <= 0.005 * size + 1
            }


def test_approx_series_cardinality(spark, data_dir):
    samples_by_label = {}
    for metric, labels in collect_sorted_rows(
        read_input(spark, data_dir, "metric_samples"), "metric", "labels"
    ):
        label_set = frozenset(pair for pair in labels if pair[1])
        for name, value in label_set:
            samples_by_label.setdefault((metric, name), []).append((value, label_set))
    estimated = collect_sorted_rows(
        estimates.approx_series_cardinality(spark, data_dir)
    )
    assert {row[:2]: row[2] for row in estimated} == {
        key: len(samples) for key, samples in samples_by_label.items()
    }
    for metric, name, _, value_count, series_count in estimated:
        exact_values, exact_series = map(set, zip(*samples_by_label[metric, name]))
        assert is_close(value_count, len(exact_values)) and is_close(
            series_count, len(exact_series)
        )


def test_id_with_exactly_one_percent_of_non_null_rows_is_hot(spark):
    row_id = col("id")
    ids = (
        when(row_id >= 100_000, None)
        .when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .otherwise(row_id)
    )
    raw_df = spark.range(150_000, numPartitions=7).select(ids.alias("id"))
    assert collect_sorted_rows(find_hot_customer_ids(raw_df)) == [(-1, 1_000, 100_000)]


def band_cost(*bands):
    return sum(len(band) * np.var(band) for band in bands if len(band))


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(0).lognormal(6, 1, 150),
        [0.01, *np.random.default_rng(1).normal(9e7, 5, 100)],
        [5] * 3000 + [5.01] * 2000 + [5.02, 5.03, 5.04, 6],
        [1, 1, 2],
        [3],
    ],
    ids=[
        "spread",
        "outlier and tight cluster",
        "frequent values",
        "two values",
        "one value",
    ],
)
def test_value_bands_are_near_optimal(spark, values):
    amounts = sorted(Decimal(f"{value:.2f}") for value in values)
    log_amounts = np.log(np.array(amounts, float))
    splits = [i for i in range(len(amounts)) if i == 0 or amounts[i] != amounts[i - 1]]
    min_cost = min(
        band_cost(*np.split(log_amounts, [low, high]))
        for low in splits
        for high in splits
        if low <= high
    )

    customers_df = frame(
        spark,
        "dwh_customers",
        [{"original_value": value} for value in [*amounts, None, Decimal(0)]],
    )
    bands = collect_sorted_rows(learn_value_bands(customers_df))
    members = [
        log_amounts[[low <= amount <= high for amount in amounts]]
        for _, low, high, _, _ in bands
    ]
    assert [band[0] for band in bands] == list(range(1, min(3, len(splits)) + 1))
    assert [band[3] for band in bands] == list(map(len, members)) and sum(
        map(len, members)
    ) == len(amounts)
    assert [band[4] for band in bands] == pytest.approx(
        [math.exp(band.mean()) for band in members]
    )
    assert band_cost(*members) <= 1.05 * min_cost + 1e-24


def area_under_curve(scores, labels):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_inactivity_model_outperforms_baselines_on_holdout(spark, large_dir):
    customers_df = read_input(spark, large_dir, "dwh_customers").select(
        "customer_id", "original_value"
    )
    scored = (
        estimates.predict_inactive_customers(spark, large_dir)
        .join(customers_df, "customer_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(scored) == customers_df.count()
        and scored.p_inactive.between(0, 1, inclusive="neither").all()
    )

    holdout = scored[scored.data_split == "holdout"]
    base_rate = scored[scored.data_split == "train"].is_inactive.mean()
    labels = holdout.is_inactive.astype(bool)
    baseline_scores = -holdout.original_value.astype(float).fillna(0)
    assert log_loss(holdout.p_inactive, labels) < log_loss(base_rate, labels)
    assert area_under_curve(holdout.p_inactive, labels) > area_under_curve(
        baseline_scores, labels
    )


def test_holdout_labels_do_not_leak_into_model(spark, awkward_dir):
    customers_df, transactions_df = (
        read_input(spark, awkward_dir, name)
        for name in ("dwh_customers", "customer_transactions")
    )
    relabelled_df = customers_df.withColumn(
        "status", expr("if(customer_id % 5 = 0, 'inactive', status)")
    )
    before, after = (
        dict(
            collect_sorted_rows(
                predict_inactive_customers(df, transactions_df, CURRENT_RUN_DAY),
                "customer_id",
                "p_inactive",
            )
        )
        for df in (customers_df, relabelled_df)
    )
    assert after == before


def test_scores_all_customers_with_single_class_training_data(spark):
    customers_df = frame(
        spark,
        "dwh_customers",
        [{"customer_id": 1, "status": "active"}, {"customer_id": 2}],
    )
    scored_df = predict_inactive_customers(
        customers_df, frame(spark, "customer_transactions", []), CURRENT_RUN_DAY
    )
    assert collect_sorted_rows(scored_df) == [
        (1, False, "train", pytest.approx(1 / 3)),
        (2, None, "unlabelled", pytest.approx(1 / 3)),
    ]


def test_log_templates_are_learned_and_flagged_as_new_on_first_day(spark):
    # The log lines are synthetic.
    users = ("al", "bo", "cy", "di")
    lines = [
        *(
            f"2024-03-0{day} 10:00:00 INFO - user {user} left node-{day}"
            for day in (1, 2)
            for user in users
        ),
        *(
            f"2024-03-01 10:00:00 INFO - job {status} id={status}"
            for status in ("started", "failed")
        ),
        "2024-03-02 10:00:00 ERROR - disk  93.5 full",
        *("word " * 3000 + suffix for suffix in ("north", "south")),
        *("alpha", "beta", "gamma", "delta", ""),
    ]
    metadata = {
        "host": "hub",
        "log_file": "a.log",
        "ingested_at": utc_datetime(2024, 3, 3),
    }
    rows = [
        {**metadata, "line_no": line_no, "raw": line}
        for line_no, line in enumerate(lines)
    ]
    templates_df = learn_log_templates(frame(spark, "log_lines", rows + rows[:3]))
    assert set(
        collect_sorted_rows(
            templates_df, "log_date", "template", "line_count", "error_count", "is_new"
        )
    ) == {
        (date(2024, 3, 1), "user <*> left <*>", 4, 0, True),
        (date(2024, 3, 2), "user <*> left <*>", 4, 0, False),
        (date(2024, 3, 1), "job started id=<*>", 1, 0, True),
        (date(2024, 3, 1), "job failed id=<*>", 1, 0, True),
        (date(2024, 3, 2), "disk <*> full", 1, 1, True),
        *((date(2024, 3, 3), line, 1, 0, True) for line in lines[-7:]),
    }
