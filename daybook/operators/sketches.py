"""Data profiling with mergeable sketches: each task shuffles a few kilobytes per group instead of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from daybook.functions.times import utc_day
from daybook.operators.aggregation import COHORT_KEYS
from daybook.operators.series import with_series_key
from daybook.schemas import CUSTOMER

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _build_hll_sketch(value: Column) -> Column:
    """Build an HLL sketch of the non-null values. Hashing first supports any type, as well as empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)


def _approx_distinct(column_name: str) -> Column:
    return hll_sketch_estimate(_build_hll_sketch(col(column_name)))


def profile_columns(raw_customers: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts per customer column and landing day."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            _approx_distinct(name).alias("approx_distinct"),
        )
        for name in CUSTOMER.names
    ]
    by_day = raw_customers.groupBy(utc_day("landed_at").alias("landed_date")).agg(
        array(*profiles).alias("profiles")
    )
    return by_day.select("landed_date", inline("profiles"))


def estimate_active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct customers with a transaction on each day and in its trailing seven-day window."""
    daily = (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy(utc_day("transaction_date").alias("day"))
        .agg(
            count("*").alias("row_count"),
            _build_hll_sketch(col("customer_id")).alias("customers"),
        )
    )
    exploded = daily.withColumn("days_later", explode(sequence(lit(0), lit(6))))
    is_same_day = col("days_later") == 0
    rolling_counts = exploded.groupBy(
        date_add("day", "days_later").alias("transaction_day")
    ).agg(
        F.max(when(is_same_day, col("row_count"))).alias("row_count"),
        F.max(when(is_same_day, hll_sketch_estimate("customers"))).alias(
            "daily_customers"
        ),
        hll_sketch_estimate(hll_union_agg("customers")).alias("weekly_customers"),
    )
    return rolling_counts.dropna(subset=["row_count"])


def estimate_value_quantiles(customers: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of discounted value per cohort, with a relative rank error of 1/``accuracy``."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "discounted_value", list(percentiles.values()), accuracy
    )
    return (
        customers.dropna(subset=["discounted_value"])
        .groupBy(*COHORT_KEYS)
        .agg(
            count("*").alias("customer_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def find_hot_customer_ids(
    raw_customers: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find ids whose fraction of the rows is roughly ``min_support`` or more, without shuffling all ids.

    A frequent-items pass returns at most ``2 / min_support`` candidates with no false negatives. A second
    pass counts each candidate and collapses all other ids into one group.
    """
    ids = raw_customers.select("id").dropna()
    candidates = ids.freqItems(["id"], min_support / 2).first()[0]
    candidate_id = when(col("id").isin(candidates), col("id")).alias("id")
    counts = ids.groupBy(candidate_id).agg(count("*").alias("approx_rows"))
    with_total = counts.withColumn(
        "total_rows", F.sum("approx_rows").over(Window.partitionBy())
    )
    return with_total.dropna().filter(
        col("approx_rows") / col("total_rows") >= min_support
    )


def estimate_series_cardinality(samples: DataFrame) -> DataFrame:
    """Estimate distinct values and series per metric and label, to find labels that inflate the metric store."""
    keyed_samples = with_series_key(samples).select("metric", "labels_hash", "labels")
    pairs = keyed_samples.select(
        "metric", "labels_hash", explode("labels").alias("label_name", "label_value")
    )
    return (
        pairs.filter(col("label_value") != "")
        .groupBy("metric", "label_name")
        .agg(
            count("*").alias("sample_count"),
            _approx_distinct("label_value").alias("approx_values"),
            _approx_distinct("labels_hash").alias("approx_series"),
        )
    )
