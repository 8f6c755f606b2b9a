"""Streaming ingestion of transactions into daily partitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daybook.operators.keyed import find_new_rows
from daybook.operators.transactions import assign_partition, last_partition_day
from daybook.plans.transactions import (
    partition_days,
    build_partition_days_metadata,
    read_overlapping_transactions,
)
from daybook.schemas import TRANSACTION
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.store import Change, TableStore, append
from daybook.storage.tables import TRANSACTIONS
from daybook.streaming.batches import run_into_store


def stream_transactions(
    customer_transactions: DataFrame,
    warehouse_dir: str,
    first_day: date,
    run_day: date,
    every: timedelta | None = None,
) -> DataFrame:
    """Deduplicate and append transactions, regardless of how late a duplicate arrives.

    The target table serves as deduplication state: each batch is compared only with overlapping days and times.
    ``first_day`` and ``run_day`` set the partition range of a new table; an existing table keeps its partitions.
    """

    def process_batch(warehouse: TableStore, batch: DataFrame) -> list[Change]:
        incoming = checkpoint_to_shared_dir(
            assign_partition(batch, *partition_days(warehouse))
        )
        new_rows = find_new_rows(
            incoming,
            incoming.count(),
            read_overlapping_transactions(warehouse, incoming).drop("loaded_on"),
        )
        return [append(TRANSACTIONS, new_rows.withColumn("loaded_on", lit(run_day)))]

    warehouse = TableStore(customer_transactions.sparkSession, warehouse_dir)
    if not partition_days(warehouse):
        warehouse.commit(
            marks=build_partition_days_metadata(first_day, last_partition_day(run_day))
        )
    stream = customer_transactions.select(*TRANSACTION.names)
    return (
        run_into_store(stream, warehouse_dir, TRANSACTIONS.name, process_batch, every)
        .read(TRANSACTIONS)
        .drop("loaded_on")
    )
