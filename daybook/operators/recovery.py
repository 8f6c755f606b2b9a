"""Roll back a bad daily load in the warehouse and the lake, and restore the previous day's data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from daybook.functions.times import DAY, DayMatch, utc_midnight, on_day, utc_day
from daybook.operators.keyed import dedupe_by_key, upsert_by_key


def loaded_on(customers: DataFrame, day: date, match: DayMatch = "day") -> DataFrame:
    """Return the rows last loaded on ``day``, which are the rows a daily backup copies."""
    return customers.filter(on_day(col("load_date"), day, match))


def _exclude_rows(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(~condition.eqNullSafe(True))


def exclude_load_days(
    df: DataFrame, days: Collection[date], match: DayMatch = "day"
) -> DataFrame:
    """Filter out rows whose ``load_date`` matches any of ``days``."""
    if match == "exact":
        return _exclude_rows(
            df, col("load_date").isin([utc_midnight(day) for day in days])
        )
    return _exclude_rows(df, utc_day("load_date").isin(*days))


def delete_days(
    customers: DataFrame,
    metrics: DataFrame,
    days: Collection[date],
    match: DayMatch = "day",
) -> tuple[DataFrame, DataFrame]:
    """Return customers and metrics without the loads for ``days``. Rows with a null date are kept."""
    return exclude_load_days(customers, days, match), _exclude_rows(
        metrics, col("metric_date").isin(*days)
    )


def restore_customers(
    remaining: DataFrame,
    backup: DataFrame,
    rollback_date: date,
    match: DayMatch = "day",
) -> DataFrame:
    """Restore each missing customer's latest backup row from the day before ``rollback_date``.

    The lookback is one day only, so customers whose previous load was earlier stay deleted.
    Use ``assess_rollback_impact`` to identify them beforehand.
    """
    latest_backups = dedupe_by_key(
        loaded_on(backup, rollback_date - DAY, match), ["customer_id"], ["load_date"]
    )
    return upsert_by_key(latest_backups, remaining, ["customer_id"])


def restore_zone_rows(zone: DataFrame, backup: DataFrame) -> DataFrame:
    """Upsert backup rows into a zone by run date and id, keeping unmatched zone rows."""
    return upsert_by_key(zone, backup, ["run_date", "id"])


def assess_rollback_impact(
    customers: DataFrame, backup: DataFrame, rollback_date: date
) -> DataFrame:
    """Report whether each customer loaded on ``rollback_date`` would be restored from the backup."""
    backup_stats = (
        backup.filter(col("load_date") < lit(utc_midnight(rollback_date)))
        .groupBy("customer_id")
        .agg(
            count("*").alias("earlier_copies"),
            F.max("load_date").alias("backup_load_date"),
        )
    )
    backup_load_date = col("backup_load_date")
    outcome = (
        when(backup_load_date.isNull(), "no_copy")
        .when(on_day(backup_load_date, rollback_date - DAY), "restorable")
        .otherwise("older_copy_only")
    )
    affected = loaded_on(customers, rollback_date).select(
        "customer_id", "customer_segment", "discounted_value"
    )
    return (
        affected.join(backup_stats, "customer_id", "left")
        .fillna({"earlier_copies": 0})
        .withColumn("outcome", outcome)
    )
