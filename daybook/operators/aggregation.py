"""Aggregate the data lake's customer metrics by creation date, value segment and tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from daybook.functions.times import utc_day
from daybook.schemas import DAILY_METRIC

COHORT_KEYS = ("customer_segment", "tier_name")
ROLLING_WINDOW_SIZE = 7


def _metric_date() -> Column:
    return utc_day("created_at").alias("metric_date")


def daily_metrics(enriched: DataFrame) -> DataFrame:
    """Compute customer count, discounted value and mean discount per day and cohort, including null keys."""
    daily = enriched.groupBy(_metric_date(), *COHORT_KEYS).agg(
        count("*"), F.sum("discounted_value"), avg("discount")
    )
    return daily.toDF(*DAILY_METRIC.names).to(DAILY_METRIC)


def _rolling_window(window_size: int) -> WindowSpec:
    """Build a trailing window per cohort. Partitions hold one row per day, regardless of customer count."""
    return (
        Window.partitionBy(*COHORT_KEYS)
        .orderBy("metric_date")
        .rowsBetween(1 - window_size, Window.currentRow)
    )


def rolling_total_value(window_size: int = ROLLING_WINDOW_SIZE) -> Column:
    """Sum the value over a cohort's trailing rows. Days without customers have no row and widen the date range."""
    return F.sum("total_value").over(_rolling_window(window_size))


def rolling_avg_discount(window_size: int = ROLLING_WINDOW_SIZE) -> Column:
    """Return the unweighted mean of the daily mean discounts over a cohort's trailing rows."""
    return avg("avg_discount").over(_rolling_window(window_size))


def with_rolling_metrics(daily: DataFrame) -> DataFrame:
    return daily.withColumns(
        {
            "rolling_7d_value": rolling_total_value(),
            "rolling_7d_avg_discount": rolling_avg_discount(),
        }
    )


def rolling_customer_metrics(enriched: DataFrame) -> DataFrame:
    """Build the aggregated zone: daily metrics with their seven-row rolling aggregates."""
    return with_rolling_metrics(daily_metrics(enriched))


def refresh_metrics(
    aggregated: DataFrame, enriched: DataFrame, changed: DataFrame
) -> DataFrame:
    """Incrementally refresh ``aggregated`` for the ``changed`` customers (old and new versions).

    The affected days are recomputed from ``enriched``, since subtraction cannot undo adding a NaN
    or a huge value. Other days keep their sums. ``previous_count`` is a group's customer count
    before the refresh. The affected days are broadcast, as the date range bounds their number.
    """
    stale_days = broadcast(
        changed.select(utc_day("created_at").alias("stale_day")).distinct()
    )
    stale_day = col("stale_day")
    recomputed = daily_metrics(
        enriched.join(
            stale_days, stale_day.eqNullSafe(utc_day("created_at")), "left_semi"
        )
    )
    unchanged = aggregated.join(
        stale_days, stale_day.cast("string").eqNullSafe(col("metric_date")), "left_anti"
    )
    group_key = struct("metric_date", *COHORT_KEYS).alias("group")
    previous = aggregated.select(
        group_key, col("customer_count").alias("previous_count")
    )
    refreshed = with_rolling_metrics(unchanged.to(DAILY_METRIC).unionByName(recomputed))
    return (
        refreshed.select("*", group_key)
        .join(previous, "group", "left")
        .drop("group")
        .fillna({"previous_count": 0})
    )


def rolling_calendar_metrics(customers: DataFrame) -> DataFrame:
    """Aggregate new warehouse customers and their value over seven calendar days, including days with none."""
    daily = (
        customers.dropna(subset=["created_at"])
        .groupBy(_metric_date(), *COHORT_KEYS)
        .agg(count("*").alias("customers"), F.sum("discounted_value").alias("value"))
    )
    exploded = daily.withColumn(
        "days_later", explode(sequence(lit(0), lit(ROLLING_WINDOW_SIZE - 1)))
    )
    return exploded.groupBy(
        date_add("metric_date", "days_later").alias("metric_date"), *COHORT_KEYS
    ).agg(
        F.sum(when(col("days_later") == 0, col("customers")).otherwise(0)).alias(
            "customer_count"
        ),
        F.sum("customers").alias("rolling_7d_count"),
        F.sum("value").cast("decimal(20,2)").alias("rolling_7d_value"),
    )
