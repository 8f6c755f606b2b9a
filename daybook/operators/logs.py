"""Parse shipped log lines into events and build reports from them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    left,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from daybook.functions.times import (
    LOCAL_TIME_PATTERN,
    MINUTE,
    parse_iso_time,
    period_start,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from daybook.operators.frames import with_column_computed_once
from daybook.operators.ordered import aggregate_consecutive_runs, sqrt_bucket

# Recognized log levels, matched in lowercase, uppercase or capitalized form.
LOG_LEVELS = "trace debug info notice warn warning err error crit critical alert fatal severe emerg emergency".split()
ERROR_LEVEL = "ERROR"

# The tags and the index prefix that log searches rely on.
ERROR_TAG = "error"
UNPARSED_TAG = "_grokparsefailure"
BAD_TIME_TAG = "_dateparsefailure"
INDEX_PREFIX = "etl-logs-"

LINE_KEY = ("host", "log_file", "line_no")

_SEPARATOR = " - "
_LEVEL_PATTERN = "|".join(
    case_fn(level)
    for case_fn in (str.upper, str.lower, str.capitalize)
    for level in LOG_LEVELS
)
_ENTRY_PATTERN = (
    rf"(?s){LOCAL_TIME_PATTERN}(?:Z|[+-]\d\d:?\d\d)? (?:{_LEVEL_PATTERN}){_SEPARATOR}.*"
)
_ATTEMPT_PATTERN = (
    r"\A(started|succeeded|failed) task=(\S+) run=(\S+) attempt=([0-9]{1,9})\z"
)


def parse_logs(lines: DataFrame) -> DataFrame:
    """Parse the first ``<time> <level> - <message>`` in ``raw``. Unmatched lines are kept and tagged."""
    entry = col("_entry")
    matched_entry = when(entry != "", entry)
    header = substring_index(matched_entry, _SEPARATOR, 1)
    level = substring_index(header, " ", -1)
    fields = {
        "log_time": left(header, F.length(header) - F.length(level) - 1),
        "log_level": level,
        "message": substr(matched_entry, F.length(header) + len(_SEPARATOR) + 1),
        "tags": when(entry == "", lit([UNPARSED_TAG])).otherwise(array()),
    }
    extracted = with_column_computed_once(
        lines, "_entry", regexp_extract("raw", _ENTRY_PATTERN, 0)
    )
    return extracted.withColumns(fields).drop("_entry")


def _append_tag_if(condition: Column, tag: str) -> Column:
    return when(condition, concat("tags", lit([tag]))).otherwise(col("tags"))


def tag_errors(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "tags", _append_tag_if(col("log_level") == ERROR_LEVEL, ERROR_TAG)
    )


def add_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``logged_at``, the line's timestamp if valid, and ``event_time``, which is never null.

    ``event_time`` falls back to the ingestion time when the timestamp is missing or invalid.
    """
    timestamped = with_column_computed_once(
        parsed, "logged_at", parse_iso_time(col("log_time"))
    )
    is_invalid_time = col("log_time").isNotNull() & col("logged_at").isNull()
    return timestamped.withColumns(
        {
            "event_time": coalesce("logged_at", "ingested_at"),
            "tags": _append_tag_if(is_invalid_time, BAD_TIME_TAG),
        }
    )


def build_log_events(lines: DataFrame) -> DataFrame:
    """Parse, tag and timestamp every log line. Also supports streaming DataFrames."""
    return add_event_time(tag_errors(parse_logs(lines)))


def build_index_entries(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each line to a log index entry, with ``index_name`` derived from its event date."""
    day = replace(utc_day("event_time").cast("string"), lit("-"), lit("."))
    index_name = concat(lit(INDEX_PREFIX), day).alias("index_name")
    return build_log_events(lines).select(
        *LINE_KEY,
        "raw",
        "event_time",
        "log_level",
        "message",
        "tags",
        *extra_cols,
        index_name,
    )


def summarize_index_growth(entries: DataFrame, since: datetime) -> DataFrame:
    """Report each index's lines ingested before and from ``since``, errors, unparsed lines and time range."""
    is_earlier = coalesce(col("ingested_at") < lit(since), lit(False))
    return entries.groupBy("index_name").agg(
        count_if(is_earlier).alias("lines_before"),
        count_if(~is_earlier).alias("lines_added"),
        count_if(array_contains("tags", ERROR_TAG)).alias("error_lines"),
        count_if(array_contains("tags", UNPARSED_TAG)).alias("unparsed_lines"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def deduplicate_log_lines(lines: DataFrame) -> DataFrame:
    """Keep the first ingested copy of each line, since log shippers resend lines after a restart."""
    earliest = lines.groupBy(*LINE_KEY).agg(
        F.min(struct("ingested_at", "raw")).alias("first_read")
    )
    return earliest.select(*LINE_KEY, "first_read.*")


def extract_error_events(lines: DataFrame) -> DataFrame:
    """Return deduplicated error events. Text that cannot be an error is set to null before the shuffle."""
    raw = col("raw")
    candidates = lines.withColumn(
        "raw", when(raw.contains(f" {ERROR_LEVEL}{_SEPARATOR}"), raw)
    )
    return build_log_events(
        deduplicate_log_lines(candidates).filter(raw.isNotNull())
    ).filter(col("log_level") == ERROR_LEVEL)


def merge_multiline_events(lines: DataFrame) -> DataFrame:
    """Append each unparsed line, such as a stack frame, to the preceding event in the same file."""
    events = build_log_events(deduplicate_log_lines(lines)).withColumnRenamed(
        "raw", "event_text"
    )
    sorted_texts = sort_array(collect_list(struct("position", "event_text")))[
        "event_text"
    ]
    merged = aggregate_consecutive_runs(
        events,
        keys=["host", "log_file"],
        position=col("line_no"),
        slice_of=sqrt_bucket("line_no"),
        state=col("log_level").isNotNull(),
        continues=lambda _, is_parsed: ~is_parsed,
        measures={
            "event_time": min_by("event_time", "position"),
            "log_level": min_by("log_level", "position"),
            "event_text": array_join(sorted_texts, "\n"),
        },
    )
    renamed = merged.withColumnsRenamed(
        {"run_start": "first_line_no", "row_count": "line_count"}
    )
    return renamed.select(
        "host",
        "log_file",
        "first_line_no",
        "event_time",
        "log_level",
        "line_count",
        "event_text",
    )


def extract_task_attempts(lines: DataFrame) -> DataFrame:
    """Extract each task attempt's start, end, outcome and duration from the available log lines."""
    attempt_events = build_log_events(
        lines.filter(col("raw").contains(" attempt="))
    ).filter(col("logged_at").isNotNull() & col("message").rlike(_ATTEMPT_PATTERN))
    status, task, run, attempt = (
        regexp_extract("message", _ATTEMPT_PATTERN, group) for group in (1, 2, 3, 4)
    )
    parsed = attempt_events.withColumns(
        {
            "word": status,
            "task_id": task,
            "run_id": run,
            "attempt": attempt.try_cast("int"),
        }
    )

    def get_status_time(target_status: str) -> Column:
        return when(col("word") == target_status, col("logged_at"))

    failed_at = F.max(get_status_time("failed"))
    ended_at = greatest(failed_at, F.max(get_status_time("succeeded")))
    outcome = (
        when(ended_at.isNull(), "unfinished")
        .when(ended_at == failed_at, "failed")
        .otherwise("succeeded")
    )
    attempts = parsed.groupBy("task_id", "run_id", "attempt").agg(
        F.min(get_status_time("started")).alias("started_at"),
        ended_at.alias("ended_at"),
        outcome.alias("outcome"),
    )
    return attempts.withColumn(
        "duration_seconds", seconds_between("started_at", "ended_at")
    )


def summarize_task_reliability(attempts: DataFrame) -> DataFrame:
    """Summarize each task's run outcomes, runs that succeeded on retry, and time spent in failed attempts.

    A run's outcome is that of its highest-numbered attempt.
    """
    has_failed = col("outcome") == "failed"
    runs = attempts.groupBy("task_id", "run_id").agg(
        max_by("outcome", "attempt").alias("ending"),
        bool_or(has_failed).alias("had_failure"),
        F.sum(when(has_failed, col("duration_seconds"))).alias("failed_seconds"),
    )
    run_outcome = col("ending")
    return runs.groupBy("task_id").agg(
        count("*").alias("run_count"),
        *(
            count_if(run_outcome == outcome).alias(f"{outcome}_runs")
            for outcome in ("succeeded", "failed", "unfinished")
        ),
        count_if((run_outcome == "succeeded") & col("had_failure")).alias(
            "saved_by_retry"
        ),
        F.sum("failed_seconds").alias("failed_seconds"),
    )


def rank_error_signatures(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most frequent error signatures (messages with their numbers masked).

    Spark applies the rank limit within each task before shuffling by day.
    """
    signature = regexp_replace("message", "[0-9]+", "#").alias("signature")
    signature_stats = (
        extract_error_events(lines)
        .groupBy(utc_day("event_time").alias("log_date"), signature)
        .agg(
            count("*").alias("line_count"),
            count_distinct("host").alias("host_count"),
            F.min("event_time").alias("first_seen"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("log_date").orderBy(desc("line_count"), "signature")
    )
    ranked = signature_stats.select(
        "log_date",
        rank.alias("day_rank"),
        "signature",
        "line_count",
        "host_count",
        "first_seen",
    )
    return ranked.filter(col("day_rank") <= top_n)


def count_lines_by_sliding_window(
    events: DataFrame, length: timedelta = 10 * MINUTE, slide: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count lines and errors per host in sliding windows over ``logged_at``. ``slide`` must divide ``length``."""
    bucket_counts = events.groupBy(
        "host", period_start("logged_at", slide).alias("slot")
    ).agg(
        count("*").alias("line_count"),
        count_if(col("log_level") == ERROR_LEVEL).alias("error_count"),
    )
    window_starts = array(
        *(shift_timestamp("slot", -offset * slide) for offset in range(length // slide))
    )
    return merge_line_counts(
        bucket_counts.withColumn("period_start", explode(window_starts))
    )


def merge_line_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts per host and period, and derive ``error_share``."""
    totals = partial_counts.groupBy("host", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("error_count").alias("error_count"),
    )
    return totals.withColumn("error_share", col("error_count") / col("line_count"))
