"""Per-key operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct, xxhash64

# Maximum number of hot groups to broadcast, and the row count a group must exceed to be considered hot.
MAX_HOT_GROUPS = 5_000
SMALL_GROUP_ROWS = 1_000

# Maximum number of rows to broadcast, assuming short, fixed-width keys.
MAX_BROADCAST_KEYS = 1_000_000


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest and NaN highest, so the result is independent of row order. Partial
    aggregation reduces each task's data to one row per key before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    deduped = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("survivor"))
    return deduped.select(*keys, "survivor.*").select(*df.columns)


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``incoming`` plus the existing rows with no matching key in it. Null keys never match."""
    return incoming.unionByName(
        existing.join(incoming.select(*keys), list(keys), "left_anti")
    )


def find_new_rows(
    incoming: DataFrame, incoming_count: int, existing: DataFrame
) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing``, using null-safe equality.

    For a small batch, only existing rows with a matching hash are shuffled. ``subtract`` would
    join before deduplicating, sending all duplicates of a row to one task.
    """
    columns = incoming.columns
    if is_broadcastable(incoming_count):
        hashes = broadcast(incoming.select(xxhash64(*columns).alias("_hash")))
        existing = existing.join(
            hashes, xxhash64(*columns) == col("_hash"), "left_semi"
        )
    combined = incoming.withColumn("_is_stored", lit(False)).unionByName(
        existing.withColumn("_is_stored", lit(True))
    )
    deduped = combined.groupBy(*columns).agg(F.max("_is_stored").alias("_is_stored"))
    return deduped.filter(~col("_is_stored")).drop("_is_stored")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys also form groups.

    A window alone would send an entire hot group to one task. The largest groups, up to
    ``MAX_HOT_GROUPS``, get their aggregates through a broadcast join so their rows are not shuffled.
    Only the remaining groups use a window.
    """
    keyed = df.withColumn("_group", struct(*keys))
    hot_aggregates = broadcast(
        df.groupBy(*keys)
        .agg(
            count("*").alias("_size"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .filter(col("_size") > SMALL_GROUP_ROWS)
        .orderBy(desc("_size"), *keys)
        .limit(MAX_HOT_GROUPS)
        .select(struct(*keys).alias("_group"), struct(*measures).alias("_measures"))
    )
    joined = keyed.join(hot_aggregates, "_group", "left")
    hot_rows = joined.filter(col("_measures").isNotNull()).select(
        *df.columns, "_measures.*"
    )
    group_window = Window.partitionBy(*keys)
    other_rows = joined.filter(col("_measures").isNull()).select(
        *df.columns,
        *(measure.over(group_window).alias(name) for name, measure in measures.items()),
    )
    return hot_rows.unionByName(other_rows)


def is_broadcastable(row_count: int) -> bool:
    return row_count <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``keys`` if ``row_count`` is within the limit; otherwise hint a sort-merge join."""
    return broadcast(keys) if is_broadcastable(row_count) else keys.hint("merge")


def split_by_ids(existing: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows that match the numeric ``ids`` and rows that do not.

    Triggers a count of ``ids``. If they can be broadcast, ``existing`` is scanned without a shuffle.
    """
    join_keys = broadcast_if_small(ids, ids.count())
    return existing.join(join_keys, ids.columns, "left_semi"), existing.join(
        join_keys, ids.columns, "left_anti"
    )
