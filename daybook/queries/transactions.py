"""Queries that load, partition and report on the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.times import DAY, on_day, within_days
from daybook.operators import forecast
from daybook.operators import transactions as operators
from daybook.plans import transactions as jobs
from daybook.queries.calendar import (
    CURRENT_RUN_DAY,
    FIRST_PARTITION_DAY,
    MIDWAY_RUN_DAY,
)
from daybook.session import new_run_dir
from daybook.sources.inputs import read_input, stream_input
from daybook.streaming import transactions as streams


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_transactions")


def partition_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unmodified feed to daily partitions."""
    warehouse_dir = new_run_dir(spark, "warehouse")
    return jobs.partition_transactions(
        _read_transactions(spark, data_dir),
        warehouse_dir,
        FIRST_PARTITION_DAY,
        CURRENT_RUN_DAY,
    )


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated transactions into the partitioned table, assigning any missing IDs."""
    warehouse_dir = new_run_dir(spark, "warehouse")
    return jobs.load_transactions(
        _read_transactions(spark, data_dir),
        warehouse_dir,
        FIRST_PARTITION_DAY,
        CURRENT_RUN_DAY,
    )


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after two weekly loads. The second also replays rows with IDs from the day before its week."""
    feed = _read_transactions(spark, data_dir)
    warehouse_dir = new_run_dir(spark, "warehouse")
    event_time = col("transaction_date")
    in_last_week = within_days(event_time, MIDWAY_RUN_DAY, CURRENT_RUN_DAY - DAY)
    is_replayed = (
        on_day(event_time, MIDWAY_RUN_DAY - DAY) & col("transaction_id").isNotNull()
    )
    first_batch = feed.filter(~in_last_week | event_time.isNull())
    second_batch = feed.filter(in_last_week | is_replayed)
    jobs.append_transactions(
        first_batch, warehouse_dir, FIRST_PARTITION_DAY, MIDWAY_RUN_DAY
    )
    return jobs.append_transactions(
        second_batch, warehouse_dir, FIRST_PARTITION_DAY, CURRENT_RUN_DAY
    )


def drain_default_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's row count before and after extending the daily partitions by a week."""
    warehouse_dir = new_run_dir(spark, "warehouse")
    jobs.partition_transactions(
        _read_transactions(spark, data_dir),
        warehouse_dir,
        FIRST_PARTITION_DAY,
        CURRENT_RUN_DAY,
    )
    return jobs.drain_default_partition(spark, warehouse_dir, CURRENT_RUN_DAY + 7 * DAY)


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the partitioned table, dropping duplicate rows."""
    feed = stream_input(spark, data_dir, "customer_transactions")
    warehouse_dir = new_run_dir(spark, "warehouse")
    return streams.stream_transactions(
        feed, warehouse_dir, FIRST_PARTITION_DAY, CURRENT_RUN_DAY
    )


def transaction_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that violate the table's key or length constraints."""
    return operators.find_transaction_violations(_read_transactions(spark, data_dir))


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to transactions without one, starting after the maximum existing ID."""
    feed = _read_transactions(spark, data_dir)
    return operators.assign_transaction_ids(
        feed, after=operators.get_max_transaction_id(feed)
    )


def transactions_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily transaction counts and amounts by customer segment and tier."""
    return operators.aggregate_transactions_by_segment(
        _read_transactions(spark, data_dir),
        read_input(spark, data_dir, "dwh_customers"),
    )


def transactions_as_of_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer's segment as of the transaction time."""
    return operators.join_segment_as_of(
        _read_transactions(spark, data_dir),
        read_input(spark, data_dir, "raw_customers"),
    )


def forecast_partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the row count of each pre-created partition."""
    forecast_end = operators.last_partition_day(CURRENT_RUN_DAY)
    return forecast.forecast_partition_rows(
        _read_transactions(spark, data_dir),
        FIRST_PARTITION_DAY,
        CURRENT_RUN_DAY - DAY,
        forecast_end,
    )
