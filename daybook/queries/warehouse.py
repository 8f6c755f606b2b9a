"""Warehouse load, data quality and customer reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.times import DAY, date_range, utc_midnight
from daybook.operators import aggregation, comparison, linking, quality, warehouse
from daybook.operators.cleaning import clean_customers
from daybook.operators.constraints import constraint_violations
from daybook.operators.enrichment import enrich_customers
from daybook.plans import loading, nightly, reprocessing, transactions
from daybook.queries.calendar import (
    CURRENT_LOAD_TIME,
    CURRENT_RUN_DAY,
    FIRST_CHECKED_DAY,
    FIRST_PARTITION_DAY,
    LAST_LOADED_DAY,
    NEXT_RUN_DAY,
)
from daybook.session import checkpoint_to_shared_dir, new_run_dir
from daybook.sources.database import get_jdbc_table
from daybook.sources.inputs import read_input, stream_input
from daybook.streaming import customers as streams


def create_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Create a warehouse seeded from the tables in ``data_dir`` and return its directory."""
    warehouse_dir = new_run_dir(spark, "warehouse")
    loading.adopt_warehouse(spark, data_dir, warehouse_dir)
    return warehouse_dir


def read_daily_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name) for name in ("raw_customers", "api_responses")
    ]


def _build_enriched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_customers(
        clean_customers(read_input(spark, data_dir, "raw_customers"))
    )


def customer_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per enriched customer and column that violates a warehouse constraint."""
    return constraint_violations(
        _build_enriched_customers(spark, data_dir),
        warehouse.CUSTOMER_LIMITS,
        keep=["id"],
    )


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid enriched customers into the JDBC staging table and return its contents."""
    enriched_df = checkpoint_to_shared_dir(_build_enriched_customers(spark, data_dir))
    staging_table = get_jdbc_table(spark, "staged_customers")
    # Checkpoint the result because the next run overwrites the same table.
    return checkpoint_to_shared_dir(
        loading.fill_staging_table(
            enriched_df, staging_table, new_run_dir(spark, "rejects")
        )
    )


def load_warehouse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all enriched customers and return the customer table."""
    enriched_df = checkpoint_to_shared_dir(_build_enriched_customers(spark, data_dir))
    return loading.load_customers(
        enriched_df, create_warehouse(spark, data_dir), CURRENT_LOAD_TIME
    )


def load_warehouse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the metrics for the last loaded day and return the metrics table."""
    return loading.load_metrics(
        spark, create_warehouse(spark, data_dir), LAST_LOADED_DAY
    )


def record_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the last load and return the updated check log."""
    return loading.append_checks(
        spark, create_warehouse(spark, data_dir), LAST_LOADED_DAY
    )


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next daily load and return the customer table."""
    export_dir = new_run_dir(spark, "exports")
    lake_dir = new_run_dir(spark, "lake")
    warehouse_dir = create_warehouse(spark, data_dir)
    return loading.daily_load(
        *read_daily_sources(spark, data_dir),
        export_dir,
        lake_dir,
        warehouse_dir,
        NEXT_RUN_DAY,
    )


def backfill_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two weeks of daily loads and return the metrics table."""
    lake_dir = new_run_dir(spark, "lake")
    warehouse_dir = create_warehouse(spark, data_dir)
    return loading.backfill(
        *read_daily_sources(spark, data_dir),
        lake_dir,
        warehouse_dir,
        NEXT_RUN_DAY,
        CURRENT_RUN_DAY,
    )


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history after three full nightly runs: backup, load, partition maintenance and checks."""
    sources = read_daily_sources(spark, data_dir)
    warehouse_dir = create_warehouse(spark, data_dir)
    output_dirs = (
        new_run_dir(spark, "exports"),
        new_run_dir(spark, "lake"),
        warehouse_dir,
    )
    transactions_df = read_input(spark, data_dir, "customer_transactions")
    transactions.partition_transactions(
        transactions_df, warehouse_dir, FIRST_PARTITION_DAY, LAST_LOADED_DAY
    )
    for run_day in date_range(NEXT_RUN_DAY, NEXT_RUN_DAY + 2 * DAY):
        history_df = nightly.nightly_run(*sources, *output_dirs, run_day)
    return history_df


def reprocess_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily loads without late-arriving rows, reprocess the first and return the customer table."""
    raw_df, responses_df = read_daily_sources(spark, data_dir)
    output_dirs = (
        new_run_dir(spark, "exports"),
        new_run_dir(spark, "lake"),
        create_warehouse(spark, data_dir),
    )
    for run_day in (NEXT_RUN_DAY, NEXT_RUN_DAY + DAY):
        on_time_df = raw_df.filter(
            col("landed_at") <= lit(utc_midnight(run_day) + loading.LOAD_DELAY)
        )
        loading.daily_load(on_time_df, responses_df, *output_dirs, run_day)
    return reprocessing.reprocess_day(raw_df, responses_df, *output_dirs, NEXT_RUN_DAY)


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert of the raw customer rows and return the customer table."""
    changes_df = stream_input(spark, data_dir, "raw_customers")
    return streams.stream_upsert_customers(
        changes_df, create_warehouse(spark, data_dir), CURRENT_LOAD_TIME
    )


def load_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what upserting all enriched customers would insert, update or overwrite."""
    staged_df, _ = warehouse.stage_customers(_build_enriched_customers(spark, data_dir))
    return comparison.preview_upsert(
        read_input(spark, data_dir, "dwh_customers"), staged_df
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the next load would move customers between value segments."""
    return comparison.segment_migration(
        read_input(spark, data_dir, "dwh_customers"),
        _build_enriched_customers(spark, data_dir),
    )


def rolling_calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new customer count and value over a rolling window of seven calendar days, by segment and tier."""
    return aggregation.rolling_calendar_metrics(
        read_input(spark, data_dir, "dwh_customers")
    )


def recheck_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun both quality checks for each day of the year to date and join the logged results."""
    customers_df, check_log_df = (
        read_input(spark, data_dir, name) for name in ("dwh_customers", "dq_checks")
    )
    return quality.recheck_history(
        customers_df, check_log_df, FIRST_CHECKED_DAY, NEXT_RUN_DAY
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared email address or phone number."""
    return linking.link_duplicate_customers(
        read_input(spark, data_dir, "dwh_customers")
    )
