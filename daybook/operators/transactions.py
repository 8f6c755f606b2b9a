"""Validation, id assignment, partitioning and reporting for the transaction feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from daybook.functions.customers import value_segment
from daybook.functions.times import DAY, utc_day, within_days
from daybook.operators.constraints import Limits, flag_duplicate_keys, split_by_limits
from daybook.operators.ordered import as_of_join, add_global_row_number
from daybook.schemas import TRANSACTION

TRANSACTION_KEY = ("transaction_id", "transaction_date")
TRANSACTION_CONSTRAINTS = Limits(
    required=("transaction_date",), text_lengths={"category": 100}
)
ID_ASSIGNMENT_ORDER = ("transaction_date", "customer_id", "amount", "category")

DEFAULT_PARTITION = "default"
PARTITION_LOOKAHEAD_DAYS = 7


def last_partition_day(
    run_day: date, days_ahead: int = PARTITION_LOOKAHEAD_DAYS
) -> date:
    return run_day + days_ahead * DAY


def assign_partition(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Add ``partition_name``: the transaction's day if it is in range, otherwise the default partition."""
    transaction_ts = col("transaction_date")
    partition_name = when(
        within_days(transaction_ts, first_day, last_day),
        utc_day(transaction_ts).cast("string"),
    )
    return transactions.withColumn(
        "partition_name", partition_name.otherwise(DEFAULT_PARTITION)
    )


def find_transaction_violations(transactions: DataFrame) -> DataFrame:
    """Return rows that violate table constraints, with a flag per constraint. Missing ids are assigned later."""
    violations = TRANSACTION_CONSTRAINTS.violations()
    flagged = flag_duplicate_keys(transactions, TRANSACTION_KEY).select(
        *transactions.columns,
        violations["transaction_date"].isNotNull().alias("null_key"),
        "duplicate_key",
        violations["category"].isNotNull().alias("category_too_long"),
    )
    return flagged.filter("null_key OR duplicate_key OR category_too_long")


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions and add a rejection ``reason``, which is null for valid rows.

    Conflicting rows with the same key are all rejected, since there is no way to tell which is correct.
    """
    valid, rejects = split_by_limits(transactions.distinct(), TRANSACTION_CONSTRAINTS)
    flagged = flag_duplicate_keys(valid, TRANSACTION_KEY)
    reason = when(col("duplicate_key"), "transaction_id:duplicate_key")
    return flagged.select(*transactions.columns, reason.alias("reason")).unionByName(
        rejects
    )


def find_new_transactions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows with no identical existing row. Rows without an id are compared on the other columns."""

    def exclude_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        existing_rows = existing.select(struct(*columns).alias("_known")).distinct()
        return df.join(existing_rows, struct(*columns) == col("_known"), "left_anti")

    has_id = col("transaction_id").isNotNull()
    return exclude_existing(incoming.filter(has_id), TRANSACTION.names).union(
        exclude_existing(incoming.filter(~has_id), ID_ASSIGNMENT_ORDER)
    )


def reject_existing_keys(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on otherwise valid rows whose key already exists in the table."""
    existing_keys = (
        existing.select(*TRANSACTION_KEY)
        .distinct()
        .withColumn("_taken", lit("transaction_id:already_stored"))
    )
    flagged = validated.join(existing_keys, list(TRANSACTION_KEY), "left")
    return flagged.withColumn("reason", coalesce("reason", "_taken")).select(
        *validated.columns
    )


def get_max_transaction_id(transactions: DataFrame) -> int:
    """Return the maximum transaction id, or 0 if there is none."""
    return transactions.agg(coalesce(F.max("transaction_id"), lit(0))).first()[0]


def assign_transaction_ids(transactions: DataFrame, after: int) -> DataFrame:
    """Assign sequential ids starting at ``after + 1`` to rows without one, and flag them as ``is_new``.

    Rows are ordered by content, oldest first, so the ids are deterministic across reruns.
    """
    is_new = col("transaction_id").isNull()
    flagged = transactions.withColumn("is_new", is_new)
    numbered = add_global_row_number(
        flagged.filter(is_new), ID_ASSIGNMENT_ORDER, "transaction_id"
    )
    return flagged.filter(~is_new).unionByName(
        numbered.withColumn("transaction_id", col("transaction_id") + after)
    )


def aggregate_transactions_by_segment(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate daily counts and amounts by customer segment and tier, grouping unknown customers separately.

    Transactions are pre-aggregated per customer and day to limit skew: even the busiest account
    contributes only one row per day to the join.
    """
    daily_totals = (
        transactions.select(*TRANSACTION.names)
        .distinct()
        .groupBy(utc_day("transaction_date").alias("transaction_day"), "customer_id")
        .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    cohorts = customers.select(
        "customer_id",
        "customer_segment",
        "tier_name",
        lit(True).alias("known_customer"),
    )
    return (
        daily_totals.join(cohorts, "customer_id", "left")
        .fillna({"known_customer": False})
        .groupBy("transaction_day", "known_customer", "customer_segment", "tier_name")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            count("customer_id").alias("customer_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        )
    )


def join_segment_as_of(transactions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Join each transaction to its customer's value segment as of the transaction time."""
    versions = raw_customers.select("id", "updated_at", "value")
    joined = as_of_join(
        transactions, "customer_id", "transaction_date", versions, "id", "updated_at"
    )
    version = col("version")
    return joined.select(
        *transactions.columns,
        version["updated_at"].alias("version_at"),
        when(version.isNotNull(), value_segment(version["value"])).alias(
            "customer_segment"
        ),
    )
