"""Queries for cleaning, enriching, aggregating and reporting on raw customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.times import DAY, utc_midnight
from daybook.operators import raw_reports
from daybook.plans.loading import LOAD_DELAY
from daybook.plans.zones import (
    ZonePaths,
    build_zones,
    clean_zone,
    enrich_zone,
    refresh_zones,
)
from daybook.queries.calendar import CURRENT_RUN_DAY
from daybook.session import new_run_dir
from daybook.sources.inputs import input_path, read_input, stream_input
from daybook.streaming import customers as streams


def build_enriched_zone(
    spark: SparkSession, data_dir: str, zones: ZonePaths
) -> DataFrame:
    clean_zone(spark, input_path(data_dir, "raw_customers"), zones.cleaned)
    return enrich_zone(spark, zones.cleaned, zones.enriched)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned zone: each customer's latest version, with email, phone and status validated."""
    return clean_zone(
        spark, input_path(data_dir, "raw_customers"), new_run_dir(spark, "cleaned")
    )


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched zone: cleaned customers with tier, discounted value, segment and display name."""
    return build_enriched_zone(
        spark, data_dir, ZonePaths.under(new_run_dir(spark, "zones"))
    )


def rolling_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregated zone: daily and seven-row rolling metrics by creation day, segment and tier."""
    return build_zones(
        read_input(spark, data_dir, "raw_customers"), new_run_dir(spark, "zones")
    )


def refresh_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregated zone as of the previous day, then incrementally refresh it with rows landed since."""
    raw = read_input(spark, data_dir, "raw_customers")
    run_dir = new_run_dir(spark, "refresh")
    is_new = col("landed_at") >= lit(utc_midnight(CURRENT_RUN_DAY - DAY))
    build_zones(raw.filter(~is_new), f"{run_dir}/previous")
    return refresh_zones(
        raw.filter(is_new), f"{run_dir}/previous", f"{run_dir}/refreshed"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that each cleaning rule drops or modifies, per landing day."""
    return raw_reports.audit_cleaning_rules(
        read_input(spark, data_dir, "raw_customers")
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving updates that each daily run missed because they landed after it started."""
    return raw_reports.report_late_rows(
        read_input(spark, data_dir, "raw_customers"), LOAD_DELAY
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with conflicting raw versions and the columns in which they differ."""
    return raw_reports.find_duplicate_conflicts(
        read_input(spark, data_dir, "raw_customers")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's status and segment."""
    return raw_reports.build_customer_history(
        read_input(spark, data_dir, "raw_customers")
    )


def stream_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned customers from a stream of raw rows."""
    return streams.stream_clean_customers(
        stream_input(spark, data_dir, "raw_customers"), new_run_dir(spark, "cleaned")
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily metrics from a stream of raw rows."""
    return streams.stream_daily_metrics(
        stream_input(spark, data_dir, "raw_customers"), new_run_dir(spark, "metrics")
    )
