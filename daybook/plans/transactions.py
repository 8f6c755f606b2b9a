"""Jobs for the transactions table, which has one partition per day and a default partition."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from daybook.functions.times import date_range, within_days
from daybook.operators.frames import (
    any_of,
    create_date_spine,
    create_single_row_df,
    union_sources,
)
from daybook.operators.keyed import find_new_rows
from daybook.operators.transactions import (
    DEFAULT_PARTITION,
    assign_partition,
    assign_transaction_ids,
    get_max_transaction_id,
    last_partition_day,
    reject_existing_keys,
    find_new_transactions,
    validate_transactions,
)
from daybook.schemas import TRANSACTION
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.store import Change, TableStore, append, replace
from daybook.storage.tables import TRANSACTION_REJECTS, TRANSACTIONS

# Warehouse metadata key for the first and last day of the daily partition range.
_PARTITION_DAYS_KEY = "partition_days"


def build_partition_days_metadata(
    first_day: date, last_day: date
) -> dict[str, list[str]]:
    return {_PARTITION_DAYS_KEY: [str(first_day), str(last_day)]}


def partition_days(warehouse: TableStore) -> tuple[date, ...]:
    """Return the first and last partition days, or an empty tuple if the table was never partitioned."""
    return tuple(map(date.fromisoformat, warehouse.marks.get(_PARTITION_DAYS_KEY, [])))


def partition_transactions(
    customer_transactions: DataFrame, warehouse_dir: str, first_day: date, run_day: date
) -> DataFrame:
    """Overwrite the table with the unvalidated feed, with daily partitions up to a week after the run day."""
    warehouse = TableStore(customer_transactions.sparkSession, warehouse_dir)
    bounds = first_day, last_partition_day(run_day)
    partitioned = assign_partition(customer_transactions, *bounds).withColumn(
        "loaded_on", lit(run_day)
    )
    warehouse.commit(
        replace(TRANSACTIONS, partitioned), marks=build_partition_days_metadata(*bounds)
    )
    return warehouse.read(TRANSACTIONS).drop("loaded_on")


def load_transactions(
    customer_transactions: DataFrame, warehouse_dir: str, first_day: date, run_day: date
) -> DataFrame:
    """Validate and deduplicate the feed, assign ids, and overwrite the table and its rejects."""
    warehouse = TableStore(customer_transactions.sparkSession, warehouse_dir)
    bounds = first_day, last_partition_day(run_day)
    validated = checkpoint_to_shared_dir(
        validate_transactions(customer_transactions)
    ).withColumn("loaded_on", lit(run_day))
    is_valid = col("reason").isNull()
    with_ids = assign_transaction_ids(
        validated.filter(is_valid), after=get_max_transaction_id(customer_transactions)
    )
    warehouse.commit(
        replace(TRANSACTIONS, assign_partition(with_ids, *bounds)),
        replace(TRANSACTION_REJECTS, validated.filter(~is_valid)),
        marks=build_partition_days_metadata(*bounds),
    )
    return warehouse.read(TRANSACTIONS).drop("loaded_on")


def append_transactions(
    customer_transactions: DataFrame, warehouse_dir: str, first_day: date, run_day: date
) -> DataFrame:
    """Append a batch to the table, assigning new ids after the maximum id in the table or the batch.

    Rows and rejects are stored with the run day as ``loaded_on``. Rows already loaded on that day are
    skipped, so retries are idempotent. Any other row with an existing key is rejected. Only the days
    covered by the batch are checked for duplicates. ``first_day`` is only used to partition a new table.
    """
    warehouse = TableStore(customer_transactions.sparkSession, warehouse_dir)
    advance_partitions(warehouse, run_day)
    bounds = partition_days(warehouse) or (first_day, last_partition_day(run_day))
    incoming = checkpoint_to_shared_dir(
        assign_partition(
            customer_transactions.select(*TRANSACTION.names).distinct(), *bounds
        )
    )
    existing = read_overlapping_transactions(warehouse, incoming)
    is_run_day = col("loaded_on") == run_day
    new_rows = find_new_transactions(incoming, existing.filter(is_run_day)).withColumn(
        "loaded_on", lit(run_day)
    )
    validated = checkpoint_to_shared_dir(
        reject_existing_keys(validate_transactions(new_rows), existing)
    )

    max_id = get_max_transaction_id(
        union_sources(incoming, warehouse.read(TRANSACTIONS))
    )
    valid = validated.filter("reason IS NULL")
    rejects = validated.filter("reason IS NOT NULL").drop("partition_name")
    existing_rejects = warehouse.read(TRANSACTION_REJECTS).filter(is_run_day)
    warehouse.commit(
        append(TRANSACTIONS, assign_transaction_ids(valid, max_id)),
        append(
            TRANSACTION_REJECTS,
            find_new_rows(rejects, rejects.count(), existing_rejects),
        ),
        marks=build_partition_days_metadata(*bounds),
    )
    return warehouse.read(TRANSACTIONS)


def read_overlapping_transactions(
    warehouse: TableStore, incoming: DataFrame
) -> DataFrame:
    """Read the stored transactions whose timestamp could match a row in ``incoming``.

    ``incoming`` must have a ``partition_name`` column. The timestamp predicates are pushed down to
    the scan to limit reads from the default partition, which grows without bound.
    """
    event_time = col("transaction_date")
    time_ranges = incoming.groupBy(col("partition_name") == DEFAULT_PARTITION).agg(
        collect_set("partition_name").alias("names"),
        unix_micros(F.min(event_time)).alias("earliest"),
        unix_micros(F.max(event_time)).alias("latest"),
        bool_or(event_time.isNull()).alias("has_undated"),
    )
    partition_names, predicates = [], [lit(False)]
    for row in time_ranges.collect():
        partition_names += row.names
        if row.earliest is not None:
            predicates.append(
                event_time.between(
                    *(
                        timestamp_micros(lit(bound))
                        for bound in (row.earliest, row.latest)
                    )
                )
            )
        if row.has_undated:
            predicates.append(event_time.isNull())
    return warehouse.read(TRANSACTIONS, partition_names).filter(any_of(predicates))


class PartitionExtension(NamedTuple):
    """The changes and metadata that extend the daily partitions for a run day, and the number of rows moved."""

    changes: list[Change]
    marks: dict[str, list[str]]
    rows_moved: int


def plan_partition_extension(
    warehouse: TableStore, run_day: date
) -> PartitionExtension:
    """Plan the extension of the daily partition range for ``run_day``.

    The default partition is rewritten only if rows move out of it. An unpartitioned table gets an empty plan.
    """
    bounds = partition_days(warehouse)
    if not bounds or bounds[1] >= last_partition_day(run_day):
        return PartitionExtension([], {}, 0)
    bounds = bounds[0], last_partition_day(run_day)
    default_rows = warehouse.read(TRANSACTIONS, [DEFAULT_PARTITION])
    rows_moved = default_rows.filter(
        within_days(col("transaction_date"), *bounds)
    ).count()
    changes = (
        [
            replace(
                TRANSACTIONS,
                assign_partition(default_rows, *bounds),
                [DEFAULT_PARTITION],
            )
        ]
        if rows_moved
        else []
    )
    return PartitionExtension(
        changes, build_partition_days_metadata(*bounds), rows_moved
    )


def advance_partitions(warehouse: TableStore, run_day: date) -> None:
    """Extend the daily partitions, if there are any, and move matching rows out of the default partition."""
    extension = plan_partition_extension(warehouse, run_day)
    if extension.marks:
        warehouse.commit(*extension.changes, marks=extension.marks)


def drain_default_partition(
    spark: SparkSession, warehouse_dir: str, run_day: date
) -> DataFrame:
    """Extend the daily partitions for a new run day and move matching rows out of the default partition.

    Only the default partition is rewritten. Returns each partition's row counts before and after,
    and its total amount.
    """
    warehouse = TableStore(spark, warehouse_dir)
    if not partition_days(warehouse):
        raise ValueError(f"{warehouse_dir} has no partitioned transactions")
    before = warehouse.read(TRANSACTIONS).select(
        "partition_name", lit(True).alias("was_there")
    )
    advance_partitions(warehouse, run_day)
    bounds = partition_days(warehouse)

    after = warehouse.read(TRANSACTIONS).select(
        "partition_name", "amount", lit(True).alias("is_there")
    )
    daily_partitions = create_date_spine(spark, date_range(*bounds), "day").select(
        col("day").cast("string").alias("partition_name")
    )
    default_partition = create_single_row_df(
        spark, lit(DEFAULT_PARTITION).alias("partition_name")
    )
    return (
        union_sources(before, after, daily_partitions, default_partition)
        .groupBy("partition_name")
        .agg(
            count("was_there").alias("rows_before"),
            count("is_there").alias("rows_after"),
            F.sum("amount").alias("total_amount"),
        )
    )
