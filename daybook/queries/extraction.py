"""Queries that extract customer records from the API, file and database feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.times import utc_midnight
from daybook.operators import routing
from daybook.plans import extraction
from daybook.queries.calendar import (
    CURRENT_LOAD_TIME,
    CURRENT_RUN_DAY,
    LAST_EXTRACTION,
    MIDWAY_RUN_DAY,
    NEXT_RUN_DAY,
)
from daybook.session import new_run_dir
from daybook.sources.inputs import read_input, stream_input
from daybook.streaming.incoming import stream_deliveries

DELIVERY_ROUTES = (
    routing.RouteRule("changes", r"_delta\z"),
    routing.RouteRule("customers", "customer"),
)


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name)
        for name in ("api_responses", "incoming_files", "raw_customers")
    ]


def extract_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed customer records from the accepted API responses."""
    responses = read_input(spark, data_dir, "api_responses")
    run_dir = new_run_dir(spark, "api")
    return extraction.extract_api_records(
        responses, f"{run_dir}/records", f"{run_dir}/quarantine"
    )


def ingest_incoming_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed customer records from the delivered CSV, JSON and Parquet files."""
    deliveries = read_input(spark, data_dir, "incoming_files")
    run_dir = new_run_dir(spark, "files")
    return extraction.ingest_deliveries(
        deliveries, f"{run_dir}/records", f"{run_dir}/quarantine"
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined response, delivery and line with its rejection reason."""
    responses, deliveries = (
        read_input(spark, data_dir, name)
        for name in ("api_responses", "incoming_files")
    )
    quarantined = extraction.quarantine_feeds(
        responses, deliveries, new_run_dir(spark, "quarantine")
    )
    return quarantined.select("feed", "source_id", "line_no", "file_name", "reason")


def route_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery a route based on the data type declared by its sender."""
    deliveries = read_input(spark, data_dir, "incoming_files").select(
        "delivery_id", "file_name", "data_type"
    )
    return routing.route_content(deliveries, DELIVERY_ROUTES)


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two weeks of the source table to daily CSV files and read them back."""
    source = read_input(spark, data_dir, "raw_customers")
    return extraction.export_days(
        source, new_run_dir(spark, "exports"), NEXT_RUN_DAY, CURRENT_RUN_DAY
    )


def extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three feeds and return the raw zone."""
    return extraction.extract_and_land(
        *_read_feeds(spark, data_dir), new_run_dir(spark, "lake"), LAST_EXTRACTION
    )


def land_new_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone after two incremental loads: arrivals through the first week, then the full feeds."""
    feeds = _read_feeds(spark, data_dir)
    lake_dir = new_run_dir(spark, "lake")
    cutoff = utc_midnight(MIDWAY_RUN_DAY)
    arrival_cols = ("fetched_at", "arrived_at", "landed_at")
    initial_feeds = (
        feed.filter(col(arrival_col) <= lit(cutoff))
        for feed, arrival_col in zip(feeds, arrival_cols)
    )
    extraction.land_new_arrivals(*initial_feeds, lake_dir, LAST_EXTRACTION, cutoff)
    return extraction.land_new_arrivals(
        *feeds, lake_dir, LAST_EXTRACTION, CURRENT_LOAD_TIME
    )


def sources_to_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the three feeds through every zone and return the aggregated zone."""
    run_dir = new_run_dir(spark, "chain")
    return extraction.sources_to_metrics(
        *_read_feeds(spark, data_dir),
        f"{run_dir}/lake",
        f"{run_dir}/zones",
        LAST_EXTRACTION,
    )


def stream_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into the raw zone and return its contents."""
    return stream_deliveries(
        stream_input(spark, data_dir, "incoming_files"), new_run_dir(spark, "lake")
    )
