"""Streaming jobs for log indexing and error rate aggregation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.times import DAY, period_index
from daybook.operators.keyed import find_new_rows
from daybook.operators.logs import (
    build_index_entries,
    build_log_events,
    count_lines_by_sliding_window,
    merge_line_counts,
)
from daybook.schemas import LONG
from daybook.session import checkpoint_to_shared_dir
from daybook.sources.files import percent_decode
from daybook.sources.inputs import file_stream
from daybook.storage.store import Change, TableStore, append, replace
from daybook.storage.tables import COUNTED_LINES, ERROR_RATES
from daybook.streaming.batches import run, run_into_store, touched

LOG_SUFFIX = ".log"


def stream_logs(
    log_lines: DataFrame, index_dir: str, every: timedelta | None = None
) -> DataFrame:
    """Append lines from ``.log`` files to the index for their event date, including late arrivals."""
    entries = build_index_entries(
        log_lines.filter(col("log_file").endswith(LOG_SUFFIX))
    )
    # Rebalancing writes one file per batch for low-volume days and splits high-volume days across tasks.
    rebalanced = entries.hint("rebalance", "index_name")
    writer = (
        rebalanced.writeStream.format("parquet")
        .partitionBy("index_name")
        .option("path", index_dir)
    )
    run(writer, f"{index_dir}/_checkpoint", every)
    return log_lines.sparkSession.read.schema(entries.schema).parquet(index_dir)


def stream_log_folder(
    spark: SparkSession,
    log_dir: str,
    host: str,
    index_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Index one host's completed (rotated) text logs from a directory. ``line_no`` is set to null."""
    raw_lines = file_stream(spark).text(log_dir, pathGlobFilter=f"*{LOG_SUFFIX}")
    lines = raw_lines.select(
        lit(host).alias("host"),
        percent_decode("_metadata.file_name").alias("log_file"),
        lit(None).cast(LONG).alias("line_no"),
        col("_metadata.file_modification_time").alias("ingested_at"),
        col("value").alias("raw"),
    )
    return stream_logs(lines, index_dir, every)


def stream_error_rates(
    log_lines: DataFrame, store_dir: str, every: timedelta | None = None
) -> DataFrame:
    """Maintain line and error counts per host over sliding ten-minute event-time windows.

    Redelivered lines are deduplicated. Counted lines are partitioned by day, so each batch
    reads and rewrites only the affected partitions and no state accumulates in memory.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> list[Change]:
        incoming = checkpoint_to_shared_dir(batch)
        line_days = touched(incoming, "day")
        new_lines = checkpoint_to_shared_dir(
            find_new_rows(
                incoming, line_days.total(), store.read(COUNTED_LINES, line_days)
            )
        )
        # Include the previous day: a window starting just before midnight extends into the next day.
        window_days = {*line_days, *(day - 1 for day in line_days)}
        existing_rates = store.read(ERROR_RATES, window_days).drop("day")
        rates = merge_line_counts(
            count_lines_by_sliding_window(new_lines).unionByName(existing_rates)
        )
        return [
            append(COUNTED_LINES, new_lines),
            replace(
                ERROR_RATES,
                rates.withColumn("day", period_index("period_start", DAY)),
                window_days,
            ),
        ]

    events = build_log_events(log_lines).dropna(subset=["logged_at"])
    lines = events.withColumn("day", period_index("logged_at", DAY)).select(
        *COUNTED_LINES.schema.names
    )
    return (
        run_into_store(lines, store_dir, ERROR_RATES.name, process_batch, every)
        .read(ERROR_RATES)
        .drop("day")
    )
