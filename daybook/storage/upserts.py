"""Upserts and lookups on large keyed tables, with cost proportional to the rows involved.

An upsert appends to the table's ``recent`` delta table, which is merged on read. Once the delta
reaches a significant fraction of the base table's size, the table is compacted, which is transparent
to readers. Compaction sorts the data so lookups can skip most of it using Parquet statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.operators.keyed import broadcast_if_small, dedupe_by_key, upsert_by_key
from daybook.storage.store import Change, Table, TableStore, append, replace

REWRITE_SHARE = 0.25
MAX_RECENT_WRITES = 30
# Lookups of up to this many values use predicate pushdown; larger lookups use a semi join.
MAX_LISTED_VALUES = 1_000


def is_due_for_rewrite(store: TableStore, table: Table) -> bool:
    return sum(store.write_sizes(table.recent)) >= REWRITE_SHARE * sum(
        store.write_sizes(table)
    )


def upsert(
    store: TableStore, table: Table, updates_df: DataFrame, sort_by: str | None = None
) -> Change:
    """Return a change that upserts ``updates_df`` (one row per key). Compaction sorts by ``sort_by`` or the key."""
    updates_df = updates_df.select(*table.schema.names)
    if is_due_for_rewrite(store, table):
        sort_col = sort_by or table.key
        merged_df = upsert_by_key(store.read(table), updates_df, [table.key])
        return replace(
            table,
            merged_df.repartitionByRange(sort_col, table.key).sortWithinPartitions(
                sort_col
            ),
        )
    delta_df = updates_df.withColumn("written_in", lit(store.version + 1))
    if len(store.write_sizes(table.recent)) < MAX_RECENT_WRITES:
        return append(table.recent, delta_df)
    all_deltas_df = store.read(table.recent).unionByName(delta_df)
    return replace(
        table.recent, dedupe_by_key(all_deltas_df, [table.key], ["written_in"])
    )


def look_up(store: TableStore, table: Table, values_df: DataFrame) -> DataFrame:
    """Return stored rows with a null-safe match in ``values_df``, a single column of distinct values.

    The match is on the table column with the same name.
    """
    stored_df, (col_name,) = store.read(table), values_df.columns
    if not store.has(table):
        return stored_df
    values = [value for (value,) in values_df.limit(MAX_LISTED_VALUES + 1).collect()]
    if len(values) <= MAX_LISTED_VALUES:
        is_match = col(col_name).isin([value for value in values if value is not None])
        return stored_df.filter(
            is_match | col(col_name).isNull() if None in values else is_match
        )
    lookup_df = broadcast_if_small(values_df.toDF("_wanted"), values_df.count())
    return stored_df.join(
        lookup_df, col(col_name).eqNullSafe(col("_wanted")), "left_semi"
    )
