"""Approximate queries based on sketches and ML models. They have error bounds instead of exact reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import inactivity, sketches, value_bands
from daybook.queries.calendar import CURRENT_RUN_DAY
from daybook.sources.inputs import read_input


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each raw column, per landing day."""
    return sketches.profile_columns(read_input(spark, data_dir, "raw_customers"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct purchasing customers per day and over the trailing week."""
    return sketches.estimate_active_customers(
        read_input(spark, data_dir, "customer_transactions")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of discounted value per segment and tier."""
    return sketches.estimate_value_quantiles(
        read_input(spark, data_dir, "dwh_customers")
    )


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customer ids that account for at least 1% of the rows in the raw zone."""
    return sketches.find_hot_customer_ids(read_input(spark, data_dir, "raw_customers"))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values and series per metric and label."""
    return sketches.estimate_series_cardinality(
        read_input(spark, data_dir, "metric_samples")
    )


def learn_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers into three value bands."""
    return value_bands.learn_value_bands(read_input(spark, data_dir, "dwh_customers"))


def predict_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of being inactive."""
    customers, transactions = (
        read_input(spark, data_dir, name)
        for name in ("dwh_customers", "customer_transactions")
    )
    return inactivity.predict_inactive_customers(
        customers, transactions, CURRENT_RUN_DAY
    )
