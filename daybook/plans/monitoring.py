"""Jobs that store the pipeline's own logs and metrics for querying."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from daybook.functions.times import on_day, utc_day
from daybook.operators.logs import build_index_entries
from daybook.operators.panels import dashboard
from daybook.operators.quality import build_quality_samples
from daybook.operators.series import DASHBOARD_RANGE, TimeGrid, add_default_labels
from daybook.operators.series_reports import downsample
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.folders import Folder
from daybook.storage.zones import write_zone


def write_log_index(log_lines: DataFrame, index_dir: str) -> DataFrame:
    """Overwrite the log index with all lines, including unparsed ones, partitioned by event date."""
    entries = build_index_entries(log_lines, "ingested_at")
    return write_zone(entries, index_dir, partition_by="index_name").drop("ingested_at")


def append_log_index(log_lines: DataFrame, index_dir: str) -> DataFrame:
    """Append lines to their daily partitions in the log index, preserving existing entries.

    Entries keep their ``ingested_at``, so a redelivered line is appended again, while a retry appends
    only the entries that earlier attempts did not write. The index scan is limited to this batch's
    days and ingestion time range.
    """
    spark, entries = log_lines.sparkSession, checkpoint_to_shared_dir(
        build_index_entries(log_lines, "ingested_at")
    )

    def read_index() -> DataFrame:
        return spark.read.schema(entries.schema).parquet(index_dir)

    if Folder(spark, index_dir).names():
        existing = read_index().filter(_build_overlap_filter(entries))
        if not existing.isEmpty():
            entries = checkpoint_to_shared_dir(entries.exceptAll(existing))
    entries.hint("rebalance", "index_name").write.partitionBy("index_name").parquet(
        index_dir, mode="append"
    )
    return read_index()


def _build_overlap_filter(entries: DataFrame) -> Column:
    """Build a scan predicate matching the daily partitions and ingestion time range of ``entries``."""
    ingested_at = col("ingested_at")
    bound_exprs = (unix_micros(agg_fn(ingested_at)) for agg_fn in (F.min, F.max))
    partitions, null_count, *bounds = entries.agg(
        collect_set("index_name"), count_if(ingested_at.isNull()), *bound_exprs
    ).first()
    in_range = ingested_at.between(
        *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    )
    return col("index_name").isin(partitions) & (
        in_range | ingested_at.isNull() if null_count else in_range
    )


def refresh_dashboard(
    metric_samples: DataFrame,
    panels_dir: str,
    until: datetime,
    length: timedelta = DASHBOARD_RANGE,
) -> DataFrame:
    """Recompute and overwrite the dashboard panels for the time range ending at ``until``."""
    return write_zone(
        dashboard(metric_samples, TimeGrid.ending(until, length)), panels_dir
    )


def downsample_metrics(metric_samples: DataFrame, summaries_dir: str) -> DataFrame:
    """Overwrite the five-minute summaries for long-range dashboards, partitioned by day."""
    summaries = downsample(metric_samples).withColumn("day", utc_day("period_start"))
    return write_zone(summaries, summaries_dir, partition_by="day").drop("day")


def extend_summaries(
    metric_samples: DataFrame, summaries_dir: str, day: date
) -> DataFrame:
    """Add or overwrite one day's five-minute summaries, leaving other partitions unchanged."""
    return write_zone(
        downsample(metric_samples.filter(on_day(col("ts"), day))),
        f"{summaries_dir}/day={day}",
    )


def export_quality_metrics(dwh_customers: DataFrame, samples_dir: str) -> DataFrame:
    """Export each load day's check results and null counts as metric samples for the dashboard."""
    return write_zone(
        add_default_labels(build_quality_samples(dwh_customers)), samples_dir
    )
