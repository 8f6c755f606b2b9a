"""Table maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.storage import tables
from daybook.storage.store import Table, TableStore, replace

_TABLES = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}


def _get_table(name: str) -> Table:
    if name not in _TABLES:
        raise ValueError(
            f"There is no table {name}; choose from {', '.join(sorted(_TABLES))}"
        )
    return _TABLES[name]


def compact_table(
    spark: SparkSession, store_dir: str, table: str, partition: str | None = None
) -> DataFrame:
    """Compact the small files left by frequent appends to a table or a single partition."""
    store = TableStore(spark, store_dir)
    table_def = _get_table(table)
    if partition and not table_def.partition_by:
        raise ValueError(f"{table} has no partitions")
    partitions = [partition] if partition else None
    store.commit(
        replace(
            table_def, store.read(table_def, partitions).hint("rebalance"), partitions
        )
    )
    return store.read(table_def, partitions)


def retired_folders(spark: SparkSession, store_dir: str) -> list[str]:
    """List the warehouse or lake directories that no current table references. Nothing is deleted."""
    return TableStore(spark, store_dir).retired_folders()
