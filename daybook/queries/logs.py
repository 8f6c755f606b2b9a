"""Queries that index and analyse the pipeline's logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.operators import log_templates, logs
from daybook.plans import monitoring
from daybook.queries.calendar import FIRST_INDEXING_TIME
from daybook.session import new_run_dir
from daybook.sources.inputs import read_input, stream_input
from daybook.streaming import logs as streams


def index_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and tag every log line and write it to its daily index."""
    return monitoring.write_log_index(
        read_input(spark, data_dir, "log_lines"), new_run_dir(spark, "log-index")
    )


def append_log_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the logs in two batches and report the initial and appended line counts per daily index."""
    lines = read_input(spark, data_dir, "log_lines")
    index_dir = new_run_dir(spark, "log-index")
    in_first_batch = col("ingested_at") < lit(FIRST_INDEXING_TIME)
    monitoring.append_log_index(lines.filter(in_first_batch), index_dir)
    return logs.summarize_index_growth(
        monitoring.append_log_index(lines.filter(~in_first_batch), index_dir),
        FIRST_INDEXING_TIME,
    )


def stream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``.log`` files into the daily indexes and return the indexed lines."""
    return streams.stream_logs(
        stream_input(spark, data_dir, "log_lines"), new_run_dir(spark, "log-index")
    )


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed lines and errors per host over ten-minute sliding windows."""
    return streams.stream_error_rates(
        stream_input(spark, data_dir, "log_lines"), new_run_dir(spark, "rates")
    )


def log_multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stack traces and other continuation lines into their log events."""
    return logs.merge_multiline_events(read_input(spark, data_dir, "log_lines"))


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, outcome and duration of each task attempt."""
    return logs.extract_task_attempts(read_input(spark, data_dir, "log_lines"))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each task fails permanently and how often it succeeds on retry."""
    return logs.summarize_task_reliability(task_attempts(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent error signatures per day."""
    return logs.rank_error_signatures(read_input(spark, data_dir, "log_lines"))


def learn_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each day's message templates and flag those seen for the first time."""
    return log_templates.learn_log_templates(read_input(spark, data_dir, "log_lines"))
