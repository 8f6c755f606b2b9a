"""Queries for the monitoring dashboard and other reports on scraped metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import anomalies, panels, series, series_reports
from daybook.plans import monitoring
from daybook.queries.calendar import DASHBOARD_TIME
from daybook.session import new_run_dir
from daybook.sources.inputs import read_input, stream_input
from daybook.streaming import metrics as streams

GRID = series.TimeGrid.ending(DASHBOARD_TIME)

# The (metric, label) pairs that populate the dashboard's drop-down lists.
SELECTOR_LOOKUPS = ((panels.TARGET_UP, "environment"), (panels.CPU_SECONDS, "instance"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")


def _with_label_set(samples: DataFrame) -> DataFrame:
    return series.with_series_key(samples).select("metric", "label_set", "ts", "value")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every panel over the dashboard's six-hour time range."""
    return panels.dashboard(_read_samples(spark, data_dir), GRID)


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series onto the dashboard's time grid."""
    points = series.resample_series(
        _read_samples(spark, data_dir), GRID
    ).withColumnRenamed("ts", "sample_time")
    return points.select("metric", "label_set", "step_time", "sample_time", "value")


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the series for the task duration, records processed and null value panels."""
    return panels.select_series(_read_samples(spark, data_dir), GRID)


def run_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running, failed and successful job runs for the run state panel."""
    return panels.run_state_counts(_read_samples(spark, data_dir), GRID)


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-instance CPU usage panel."""
    return panels.cpu_usage(_read_samples(spark, data_dir), GRID)


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the memory usage panel."""
    return panels.memory_usage(_read_samples(spark, data_dir), GRID)


def checks_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the panel of passed data quality checks."""
    return panels.checks_passed(_read_samples(spark, data_dir), GRID)


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the environment and instance values for the dashboard's drop-down lists."""
    return series.get_label_values(_read_samples(spark, data_dir), SELECTOR_LOOKUPS)


def relabel_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scrape relabeling rules to derive labels from each sample's target address."""
    return _with_label_set(series.relabel(_read_samples(spark, data_dir)))


def add_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add default environment and team labels to outgoing samples that lack them."""
    return _with_label_set(series.add_default_labels(_read_samples(spark, data_dir)))


def evaluate_down_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a target was down for at least one minute."""
    return series_reports.evaluate_down_rule(_read_samples(spark, data_dir))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed scrapes in each series."""
    return series_reports.scrape_gaps(_read_samples(spark, data_dir))


def records_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records processed per instance in five-minute windows."""
    return series_reports.records_throughput(_read_samples(spark, data_dir))


def downsample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every series to five-minute aggregates and return the stored result."""
    return monitoring.downsample_metrics(
        _read_samples(spark, data_dir), new_run_dir(spark, "summaries")
    )


def export_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse's data quality metrics per load date as samples for the dashboard."""
    customers = read_input(spark, data_dir, "dwh_customers")
    return _with_label_set(
        monitoring.export_quality_metrics(customers, new_run_dir(spark, "samples"))
    )


def stream_cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU usage per instance at five-minute intervals from streamed samples."""
    return streams.stream_cpu_usage(
        stream_input(spark, data_dir, "metric_samples"), new_run_dir(spark, "cpu")
    )


def detect_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of unusually high CPU usage, memory usage or task duration per instance."""
    return anomalies.detect_metric_anomalies(_read_samples(spark, data_dir))
