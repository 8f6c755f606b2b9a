"""Reprocess a past day to include late-arriving rows.

Loading that day into the current table would overwrite later loads. Instead, the loads are replayed
on the warehouse snapshot from before that day, with later loads read from their stored zones. Only
customers whose row for that day has changed are corrected, which preserves writes from other jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from daybook.functions.times import DAY, utc_midnight, within_days
from daybook.operators.keyed import broadcast_if_small, upsert_by_key, split_by_ids
from daybook.operators.quality import run_quality_checks
from daybook.operators.warehouse import (
    keep_creation_times,
    replay_loads,
    replayed_metrics,
    stage_customers,
    upsert_metrics,
)
from daybook.plans.loading import (
    LOAD_DELAY,
    LOAD_VERSIONS_KEY,
    build_day,
    get_load_time,
    build_load_versions_metadata,
)
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.store import Change, TableStore, append, replace
from daybook.storage.tables import (
    CUSTOMER_REJECTS,
    CUSTOMERS,
    ENRICHED_ZONE,
    METRIC_REJECTS,
    METRICS,
    QUALITY_CHECKS,
)


def reprocess_day(
    raw_customers: DataFrame,
    api_responses: DataFrame,
    export_dir: str,
    lake_dir: str,
    warehouse_dir: str,
    run_day: date,
    load_delay: timedelta = LOAD_DELAY,
) -> DataFrame:
    """Recompute customers and metrics as if a past day's run had included its late-arriving rows.

    Overwrites the day's export, zones and rejects, and appends new quality check results. The warehouse
    is updated in one commit, so an interrupted run is safe to retry. The data files of the version before
    that day must not have expired. Returns the stored customers, with ``corrected`` flagging changed rows.
    """
    spark = raw_customers.sparkSession
    lake = TableStore.existing(spark, lake_dir)
    warehouse = TableStore.existing(spark, warehouse_dir)
    loads = {
        date.fromisoformat(day): versions
        for day, versions in warehouse.marks.get(LOAD_VERSIONS_KEY, {}).items()
    }
    if run_day not in loads:
        raise ValueError(f"{warehouse_dir} has no load of {run_day} to correct")
    base = TableStore(spark, warehouse_dir, loads[run_day]["warehouse"])
    original_zone = TableStore(spark, lake_dir, loads[run_day]["lake"]).read(
        ENRICHED_ZONE, [run_day]
    )
    # A backfill loads several days onto the same base version, so the replay may have to start earlier.
    days = sorted(
        day
        for day, versions in loads.items()
        if day >= run_day or versions["warehouse"] == base.version
    )

    build_day(raw_customers, api_responses, export_dir, lake, run_day)
    staged, rejects = stage_customers(lake.read(ENRICHED_ZONE, days), keep=["run_date"])
    loaded = staged.withColumn("load_date", get_load_time(col("run_date"), load_delay))
    affected_ids = checkpoint_to_shared_dir(
        _find_changed_ids(original_zone, lake.read(ENRICHED_ZONE, [run_day]))
    )
    history = checkpoint_to_shared_dir(
        _replay_affected_customers(base.read(CUSTOMERS), loaded, affected_ids, days)
    )

    current, unaffected = split_by_ids(warehouse.read(CUSTOMERS), affected_ids)
    original, _ = split_by_ids(base.read(CUSTOMERS), affected_ids)
    replayed, _ = split_by_ids(_get_snapshot_after(history, days[-1]), affected_ids)
    current = checkpoint_to_shared_dir(current)
    corrections = checkpoint_to_shared_dir(
        _build_corrections(
            original, current, replayed, get_load_time(lit(run_day), load_delay)
        )
    )
    warehouse.commit(
        replace(CUSTOMERS, unaffected.unionByName(corrections)),
        replace(
            CUSTOMER_REJECTS, rejects.filter(col("run_date") == run_day), [run_day]
        ),
        *_plan_metric_changes(base, warehouse, history, days),
        append(
            QUALITY_CHECKS,
            run_quality_checks(_get_snapshot_after(history, run_day), run_day, run_day),
        ),
        marks=build_load_versions_metadata(lake, warehouse, [run_day]),
    )

    changed = corrections.select(*current.columns).subtract(current)
    flags = broadcast_if_small(
        changed.select("customer_id", lit(True).alias("corrected")), corrections.count()
    )
    return (
        warehouse.read(CUSTOMERS)
        .join(flags, "customer_id", "left")
        .fillna({"corrected": False})
    )


def _replay_affected_customers(
    existing: DataFrame,
    loaded: DataFrame,
    affected_ids: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Run ``replay_loads``, skipping existing customers that no correction, load, metric or check needs."""
    matched, unmatched = split_by_ids(
        existing, loaded.select("customer_id").union(affected_ids)
    )
    affects_metrics = col("updated_at") >= lit(utc_midnight(days[0] - DAY))
    affects_checks = within_days(col("load_date"), days[0], days[-1])
    return replay_loads(
        matched.unionByName(unmatched.filter(affects_metrics | affects_checks)),
        loaded,
        days[0],
        days[-1],
    )


def _get_snapshot_after(history: DataFrame, day: date) -> DataFrame:
    return history.filter(lit(day).between(col("held_from"), col("held_until"))).select(
        *CUSTOMERS.schema.names
    )


def _find_changed_ids(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customer ids that differ between two versions of a zone partition, each unique by id."""
    row_counts = old_df.unionByName(new_df).groupBy(*old_df.columns).count()
    return (
        row_counts.filter(col("count") == 1)
        .select(col("id").alias("customer_id"))
        .distinct()
    )


def _build_corrections(
    original: DataFrame, current: DataFrame, replayed: DataFrame, load_time: Column
) -> DataFrame:
    """Return the ``replayed`` customers, correcting only the creation time of those any job has since reloaded."""
    load_key = struct("customer_id", "load_date")
    reloaded = current.join(
        original.select(load_key.alias("_original")),
        load_key == col("_original"),
        "left_anti",
    )
    loaded_later = reloaded.filter(col("load_date") != load_time)
    return upsert_by_key(
        replayed, keep_creation_times(loaded_later, replayed), ["customer_id"]
    )


def _plan_metric_changes(
    base: TableStore, warehouse: TableStore, history: DataFrame, days: Sequence[date]
) -> list[Change]:
    """Return the changes that rebuild the metrics and metric rejects for ``days``.

    The upsert starts from the metrics in ``base``, so groups left empty by the correction are removed.
    """
    is_replayed = col("metric_date").isin(days)
    baseline = (
        warehouse.read(METRICS)
        .filter(~is_replayed)
        .unionByName(base.read(METRICS).filter(is_replayed))
    )
    metrics, rejects = upsert_metrics(
        baseline,
        checkpoint_to_shared_dir(replayed_metrics(history).filter(is_replayed)),
    )
    return [replace(METRICS, metrics), replace(METRIC_REJECTS, rejects, days)]
