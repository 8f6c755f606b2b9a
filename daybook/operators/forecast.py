"""Forecast row counts for the transaction partitions that are created in advance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    dayofweek,
    lit,
    regr_slope,
    sqrt,
    when,
)

from daybook.functions.times import date_range, utc_day, within_days
from daybook.operators.frames import create_date_spine, union_sources


def forecast_partition_rows(
    transactions: DataFrame, first_day: date, last_day: date, until: date
) -> DataFrame:
    """Forecast daily row counts after ``last_day`` up to ``until``, using the history since ``first_day``.

    The model is a level per weekday plus a shared linear trend. Its least-squares fit has a closed
    form: the trend is the slope of count regressed on day after subtracting each weekday's means.
    The window functions process only one row per day in the range.
    """
    history = transactions.filter(
        within_days(col("transaction_date"), first_day, last_day)
    ).select(utc_day("transaction_date").alias("partition_day"), "transaction_date")
    date_spine = create_date_spine(
        transactions.sparkSession, date_range(first_day, until), "partition_day"
    )
    is_history = col("partition_day") <= lit(last_day)
    daily_counts = (
        union_sources(history, date_spine)
        .groupBy("partition_day")
        .agg(when(is_history, count("transaction_date")).alias("row_count"))
    )

    weekday_window = Window.partitionBy(dayofweek("partition_day"))
    global_window = Window.partitionBy()
    day_number = date_diff("partition_day", lit(first_day))
    centred = daily_counts.withColumns(
        {
            "level": avg("row_count").over(weekday_window),
            "offset": day_number
            - avg(when(is_history, day_number)).over(weekday_window),
        }
    )
    level, offset = col("level"), col("offset")
    trend = coalesce(
        regr_slope(col("row_count") - level, offset).over(global_window), lit(0.0)
    )
    fitted = centred.withColumn("forecast_rows", level + trend * offset)
    rmse = sqrt(avg((col("row_count") - col("forecast_rows")) ** 2).over(global_window))
    return fitted.select(
        "partition_day", "forecast_rows", rmse.alias("fit_rmse")
    ).filter(~is_history)
