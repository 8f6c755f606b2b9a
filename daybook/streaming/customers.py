"""Incrementally update cleaned customers, their metrics and the warehouse from a raw change stream.

Each micro-batch looks up only the customers it contains and upserts the updates that are not stale.
Cost scales with batch size, and changes are visible to all readers as soon as they are committed.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from daybook.functions.times import utc_day
from daybook.operators.aggregation import daily_metrics
from daybook.operators.cleaning import (
    clean_customers,
    clean_rows,
    get_latest_versions,
    filter_stale_updates,
)
from daybook.operators.constraints import split_by_limits
from daybook.operators.enrichment import enrich_customers
from daybook.operators.keyed import upsert_by_key
from daybook.operators.warehouse import (
    CUSTOMER_LIMITS,
    conform_customers,
    keep_creation_times,
)
from daybook.schemas import CUSTOMER
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.store import Change, Table, TableStore, append, replace
from daybook.storage.tables import (
    CLEANED,
    CUSTOMERS,
    DAILY_METRICS,
    METRIC_TERMS,
    STREAM_REJECTS,
    WINNERS,
)
from daybook.storage.upserts import look_up, upsert
from daybook.streaming.batches import BatchHandler, run_into_store


def stream_clean_customers(
    raw_customers: DataFrame, store_dir: str, every: timedelta | None = None
) -> DataFrame:
    """Maintain one cleaned row per customer, ignoring stale versions that arrive late."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> list[Change]:
        updates_df, _ = _resolve_version_conflicts(
            store, CLEANED, checkpoint_to_shared_dir(clean_customers(batch_df))
        )
        return [upsert(store, CLEANED, updates_df)]

    return _run_customer_stream(raw_customers, store_dir, CLEANED, process_batch, every)


def stream_daily_metrics(
    raw_customers: DataFrame, store_dir: str, every: timedelta | None = None
) -> DataFrame:
    """Maintain customer metrics by creation date, segment and tier.

    Subtracting a superseded version cannot undo a NaN or a very large value, so the dates affected
    by a micro-batch are recomputed from per-customer contributions, which are stored sorted by date.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> list[Change]:
        updates_df, existing_df = _resolve_version_conflicts(
            store, CLEANED, checkpoint_to_shared_dir(clean_customers(batch_df))
        )
        metric_date = utc_day("created_at").cast("string").alias("metric_date")
        dates_df = (
            updates_df.select(metric_date)
            .union(existing_df.select(metric_date))
            .distinct()
        )
        contributions_df = (
            enrich_customers(updates_df)
            .select("*", metric_date)
            .select(*METRIC_TERMS.schema.names)
        )
        recomputed_df = daily_metrics(
            upsert_by_key(
                look_up(store, METRIC_TERMS, dates_df), contributions_df, ["id"]
            )
        )
        metrics_df = store.read(DAILY_METRICS)
        unchanged_df = metrics_df.join(
            dates_df,
            metrics_df["metric_date"].eqNullSafe(dates_df["metric_date"]),
            "left_anti",
        )
        return [
            upsert(store, CLEANED, updates_df),
            upsert(store, METRIC_TERMS, contributions_df, sort_by="metric_date"),
            replace(DAILY_METRICS, unchanged_df.unionByName(recomputed_df)),
        ]

    return _run_customer_stream(
        raw_customers, store_dir, DAILY_METRICS, process_batch, every
    )


def stream_upsert_customers(
    raw_customers: DataFrame,
    warehouse_dir: str,
    load_time: datetime | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Clean, enrich, validate and upsert changes into the warehouse as they arrive.

    Each row is validated independently, so a rejected version never supersedes an earlier valid one.
    Rows are stamped with ``load_time``, which defaults to the micro-batch's processing time.
    """

    def process_batch(warehouse: TableStore, batch_df: DataFrame) -> list[Change]:
        # Deduplicate in one pass, keeping the latest valid version per id and each distinct invalid version.
        reject_key = when(~CUSTOMER_LIMITS.fits(), struct(*CUSTOMER.names))
        keyed_df = enrich_customers(clean_rows(batch_df)).withColumn(
            "unfit", reject_key
        )
        deduped_df = checkpoint_to_shared_dir(
            get_latest_versions(keyed_df, per=["unfit"]).drop("unfit")
        )
        valid_df, rejected_df = split_by_limits(
            enrich_customers(deduped_df), CUSTOMER_LIMITS
        )
        updates_df, existing_df = _resolve_version_conflicts(
            warehouse, WINNERS, valid_df.select(*CUSTOMER.names)
        )
        updates_df = updates_df.withColumn(
            "load_date", lit(load_time or datetime.now(timezone.utc))
        )

        # Reinsert customers first inserted by this stream, so created_at comes from the latest version.
        customer_id = col("id").alias("customer_id")
        stream_inserted_df = existing_df.filter("NOT is_established").select(
            customer_id
        )
        stored_df = look_up(
            warehouse, CUSTOMERS, updates_df.select(customer_id)
        ).select("customer_id", "created_at")
        preloaded_df = checkpoint_to_shared_dir(
            stored_df.join(stream_inserted_df, "customer_id", "left_anti")
        )
        flags_df = preloaded_df.select(
            col("customer_id").alias("id"), lit(True).alias("is_established")
        )
        conformed_df = conform_customers(
            enrich_customers(updates_df), keep=["load_date"]
        )
        return [
            upsert(
                warehouse, CUSTOMERS, keep_creation_times(conformed_df, preloaded_df)
            ),
            upsert(
                warehouse,
                WINNERS,
                updates_df.join(flags_df, "id", "left").fillna(
                    {"is_established": False}
                ),
            ),
            append(STREAM_REJECTS, rejected_df),
        ]

    return _run_customer_stream(
        raw_customers, warehouse_dir, CUSTOMERS, process_batch, every
    )


def _run_customer_stream(
    raw_df: DataFrame,
    store_dir: str,
    table: Table,
    handler: BatchHandler,
    every: timedelta | None,
) -> DataFrame:
    return run_into_store(
        raw_df.select(*CUSTOMER.names), store_dir, table.name, handler, every
    ).read(table)


def _resolve_version_conflicts(
    store: TableStore, table: Table, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the non-stale rows of ``incoming_df`` (one per id) and the stored rows for all incoming ids."""
    existing_df = look_up(store, table, incoming_df.select("id"))
    if not store.has(table):
        return incoming_df, existing_df
    existing_df = checkpoint_to_shared_dir(existing_df)
    return (
        checkpoint_to_shared_dir(filter_stale_updates(existing_df, incoming_df)),
        existing_df,
    )
