"""Detect intervals in which an instance's load is far above its baseline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, percentile_approx, when

from daybook.functions.amounts import signed_log
from daybook.functions.labels import label
from daybook.functions.times import DAY, MINUTE, period_start, shift_timestamp
from daybook.operators.frames import union_sources
from daybook.operators.keyed import with_group_aggregates
from daybook.operators.ordered import aggregate_consecutive_runs
from daybook.operators.panels import (
    IDLE_CPU,
    MEMORY,
    TASK_DURATION,
    cpu_percent,
    memory_percent,
)
from daybook.operators.series import (
    LOOKBACK,
    SeriesSelector,
    is_reset,
    select_samples,
    deduplicate_samples,
    with_previous_point,
)
from daybook.session import checkpoint_to_shared_dir

SIGNAL_KEY = ("instance", "signal", "task_id")

# Assume at least five percent variation, so that minor noise in a steady signal isn't flagged as an anomaly.
_MIN_SPREAD = 0.05


def _log_scaled_signal() -> Column:
    """Map signals to a common log scale that reflects the factor by which duration grew or resource headroom shrank."""
    value = col("value")
    headroom = greatest(100 - value, lit(0.1))
    return when(col("signal") == "task_seconds", signed_log(value)).otherwise(
        -log(headroom)
    )


def instance_signals(samples: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Aggregate CPU usage, memory usage and each task's duration to one ``value`` per instance and period."""
    start = period_start("ts", period).alias("period_start")
    instance = label("instance")

    counters = with_previous_point(
        deduplicate_samples(select_samples(samples, IDLE_CPU), instance=instance)
    )
    is_valid = ~is_reset() & (col("previous.ts") > shift_timestamp("ts", -LOOKBACK))
    cpu = (
        counters.filter(is_valid)
        .groupBy("instance", start)
        .agg(cpu_percent().alias("value"))
    )

    gauges = deduplicate_samples(select_samples(samples, MEMORY), instance=instance)
    memory_by_labels = gauges.groupBy("labels_hash", "instance", start).agg(
        memory_percent().alias("value")
    )
    memory = memory_by_labels.groupBy("instance", "period_start").agg(
        F.max("value").alias("value")
    )

    tasks = deduplicate_samples(
        select_samples(samples, SeriesSelector(TASK_DURATION)),
        instance=instance,
        task_id=label("task_id"),
    )
    durations = tasks.groupBy("instance", "task_id", start).agg(
        avg("value").alias("value")
    )

    signals = {"cpu_percent": cpu, "memory_percent": memory, "task_seconds": durations}
    tagged_signals = (
        df.withColumn("signal", lit(name)) for name, df in signals.items()
    )
    return union_sources(*tagged_signals).dropna(subset=["value"])


def detect_metric_anomalies(
    samples: DataFrame,
    threshold: float = 3.0,
    min_periods: int = 2,
    period: timedelta = MINUTE,
) -> DataFrame:
    """Find runs of at least ``min_periods`` consecutive periods that score ``threshold`` or more.

    The score is a robust z-score: the distance above the signal's median, in standard deviations. The
    deviation is estimated from the lower half of its distribution, so that incidents don't inflate it.
    """
    signals = checkpoint_to_shared_dir(
        instance_signals(samples, period).withColumn("strain", _log_scaled_signal())
    )
    with_baseline = with_group_aggregates(
        signals,
        SIGNAL_KEY,
        usual_value=percentile_approx("value", 0.5),
        # In a normal distribution, 15.87 percent of values lie more than one standard deviation below the median.
        calm_and_usual=percentile_approx("strain", [0.1587, 0.5]),
    )
    lower_quantile = col("calm_and_usual")[0]
    median = col("calm_and_usual")[1]
    stddev = greatest(median - lower_quantile, lit(_MIN_SPREAD))
    outliers = with_baseline.withColumns(
        {
            "peak_score": (col("strain") - median) / stddev,
            "peak_value": col("value"),
            "ended_at": shift_timestamp("period_start", period),
        }
    ).filter(col("peak_score") >= threshold)

    measures = ("ended_at", "usual_value", "peak_value", "peak_score")
    start = col("period_start")
    runs = aggregate_consecutive_runs(
        outliers,
        SIGNAL_KEY,
        position=start,
        slice_of=period_start(start, DAY),
        state=start,
        continues=lambda previous, current: current
        == shift_timestamp(previous, period),
        measures={name: F.max(name) for name in measures},
    )
    sustained_runs = runs.filter(col("row_count") >= min_periods)
    return sustained_runs.select(
        *SIGNAL_KEY, col("run_start").alias("started_at"), *measures
    )
