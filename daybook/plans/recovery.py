"""Backup, rollback and restore jobs.

A rollback logically deletes a day's rows. The data files stay in storage for later investigation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, current_timestamp, lit

from daybook.functions.times import DAY, utc_day
from daybook.operators.alerts import (
    parse_alerts,
    daily_rollback_requests,
    filter_rollback_triggers,
)
from daybook.operators.comparison import compare_customers
from daybook.operators.frames import create_date_spine, union_sources
from daybook.operators.recovery import (
    delete_days,
    loaded_on,
    restore_customers,
    restore_zone_rows,
    exclude_load_days,
)
from daybook.plans.loading import COMPLETED_DAYS_KEY, LOAD_VERSIONS_KEY, daily_load
from daybook.plans.nightly import IN_PROGRESS_RUNS_KEY
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.store import Change, Table, TableStore, append, clear, replace
from daybook.storage.tables import (
    CUSTOMERS,
    CUSTOMERS_BACKUP,
    DELETIONS,
    ENRICHED_ZONE,
    HANDLED_TRIGGERS,
    METRICS,
    ROLLBACK_NOTICES,
    ROLLBACK_REQUESTS,
    WINNERS,
)

# Rollback causes, stored in the ``cause`` column.
CAUSE_MANUAL = "manual"
CAUSE_ALERT = "alert"


def backup_customers(spark: SparkSession, warehouse_dir: str, day: date) -> DataFrame:
    """Append a copy of the customers loaded on ``day`` to the backup table."""
    warehouse = TableStore.existing(spark, warehouse_dir)
    warehouse.commit(
        append(CUSTOMERS_BACKUP, loaded_on(warehouse.read(CUSTOMERS), day))
    )
    return warehouse.read(CUSTOMERS_BACKUP)


def import_zone(enriched_zone: DataFrame, lake_dir: str) -> None:
    """Overwrite the lake's enriched zone with the given rows, partitioned by their ``run_date``."""
    TableStore(enriched_zone.sparkSession, lake_dir).commit(
        replace(ENRICHED_ZONE, enriched_zone)
    )


def backup_zone_day(
    spark: SparkSession,
    lake_dir: str,
    backup_dir: str,
    day: date,
    zone: Table = ENRICHED_ZONE,
) -> DataFrame:
    """Overwrite the backup's partition for ``day`` with the zone's. Other partitions are unchanged."""
    backup = TableStore(spark, backup_dir)
    backup.commit(
        replace(zone, TableStore.existing(spark, lake_dir).read(zone, [day]), [day])
    )
    return backup.read(zone)


def restore_zone_day(
    spark: SparkSession,
    lake_dir: str,
    backup_dir: str,
    bad_day: date,
    zone: Table = ENRICHED_ZONE,
) -> DataFrame:
    """Drop a zone's ``bad_day`` partition and merge the previous day's backup into that day's partition."""
    lake = TableStore.existing(spark, lake_dir)
    backup = TableStore.existing(spark, backup_dir)
    previous_day = bad_day - DAY
    restored = restore_zone_rows(
        lake.read(zone, [previous_day]), backup.read(zone, [previous_day])
    )
    lake.commit(replace(zone, restored, [previous_day, bad_day]))
    return lake.read(zone)


def restore_warehouse(
    spark: SparkSession, warehouse_dir: str, bad_day: date
) -> DataFrame:
    """Atomically delete the customers and metrics for ``bad_day`` and restore the previous day's customers."""
    warehouse = TableStore.existing(spark, warehouse_dir)
    customers, metrics = delete_days(
        warehouse.read(CUSTOMERS), warehouse.read(METRICS), [bad_day]
    )
    restored = restore_customers(customers, warehouse.read(CUSTOMERS_BACKUP), bad_day)
    warehouse.commit(
        replace(CUSTOMERS, restored),
        replace(METRICS, metrics),
        *_plan_upsert_state_cleanup(warehouse, [bad_day]),
        marks=_build_progress_reset_metadata(warehouse, [bad_day]),
    )
    return warehouse.read(CUSTOMERS)


def rollback_day(
    spark: SparkSession, warehouse_dir: str, lake_dir: str, day: date
) -> DataFrame:
    """Delete a day from the warehouse and the lake, and return the remaining row counts per table and day."""
    warehouse = TableStore.existing(spark, warehouse_dir)
    lake = TableStore.existing(spark, lake_dir)
    _roll_back(warehouse, lake, [day], CAUSE_MANUAL)
    remaining = union_sources(
        _read_with_data_day(warehouse, CUSTOMERS),
        _read_with_data_day(warehouse, METRICS),
        _read_with_data_day(lake, ENRICHED_ZONE),
    )
    return remaining.groupBy("target", "data_day").agg(
        count("*").alias("row_count"), F.max("updated_at").alias("last_updated_at")
    )


def plan_new_rollback_requests(warehouse: TableStore, requests: DataFrame) -> Change:
    """Return a change that appends the rollback requests for days that have no stored request."""
    return append(
        ROLLBACK_REQUESTS,
        requests.join(warehouse.read(ROLLBACK_REQUESTS), "rollback_date", "left_anti"),
    )


def rollback_on_alerts(
    alerts: DataFrame, warehouse_dir: str, lake_dir: str
) -> DataFrame:
    """Roll back every day on which a critical alert fired, and return the deleted row counts per day.

    Idempotent per alert: a redelivered alert neither undoes the day's reload nor changes the report.
    A new alert rolls its day back again, and the report then shows the counts for that rollback.
    """
    spark = alerts.sparkSession
    warehouse = TableStore.existing(spark, warehouse_dir)
    lake = TableStore.existing(spark, lake_dir)
    triggers = checkpoint_to_shared_dir(filter_rollback_triggers(parse_alerts(alerts)))
    requests = daily_rollback_requests(triggers)
    unhandled = (
        triggers.select(*HANDLED_TRIGGERS.schema.names)
        .distinct()
        .subtract(warehouse.read(HANDLED_TRIGGERS))
    )
    if days := unhandled.agg(collect_set(utc_day("received_at"))).first()[0]:
        warehouse.commit(plan_new_rollback_requests(warehouse, requests))
        _roll_back(
            warehouse, lake, days, CAUSE_ALERT, append(HANDLED_TRIGGERS, unhandled)
        )

    count_columns = {
        CUSTOMERS.name: "customers_deleted",
        METRICS.name: "metrics_deleted",
        ENRICHED_ZONE.name: "zone_rows_deleted",
    }
    notices = warehouse.read(ROLLBACK_NOTICES).filter(col("cause") == CAUSE_ALERT)
    latest = notices.groupBy("rollback_date", "cause").agg(
        F.max("rollback_no").alias("rollback_no")
    )
    deletions = (
        warehouse.read(DELETIONS)
        .unionByName(lake.read(DELETIONS))
        .join(latest, latest.columns)
    )
    deleted_counts = (
        deletions.groupBy("rollback_date")
        .pivot("target", list(count_columns))
        .sum("row_count")
    )
    report = requests.drop("request_body").join(deleted_counts, "rollback_date", "left")
    return report.fillna(0).withColumnsRenamed(count_columns)


def rehearse_rollback(
    raw_customers: DataFrame,
    api_responses: DataFrame,
    export_dir: str,
    lake_dir: str,
    warehouse_dir: str,
    run_day: date,
) -> DataFrame:
    """Run a backup, daily load and restore, then compare the restored customers with the originals.

    A restore may lose customers, so run this against a test warehouse created by ``adopt_warehouse``.
    """
    spark = raw_customers.sparkSession
    original = TableStore.existing(spark, warehouse_dir).read(CUSTOMERS)
    backup_customers(spark, warehouse_dir, run_day - DAY)
    daily_load(
        raw_customers, api_responses, export_dir, lake_dir, warehouse_dir, run_day
    )
    return compare_customers(original, restore_warehouse(spark, warehouse_dir, run_day))


def _roll_back(
    warehouse: TableStore,
    lake: TableStore,
    days: Sequence[date],
    cause: str,
    *final_changes: Change,
) -> None:
    """Roll back ``days`` in three commits: warehouse deletes, lake deletes and the completion notice.

    Retrying a commit that already succeeded deletes nothing. The rollback counter is incremented
    only on completion, so all attempts at a rollback share the same number.
    """
    counter_key = f"completed_rollbacks:{cause}"
    rollback_no = warehouse.marks.get(counter_key, 0) + 1
    audit_columns = {"cause": lit(cause), "rollback_no": lit(rollback_no)}

    def plan_deletion_audit(*targets: DataFrame) -> Change:
        to_delete = union_sources(*targets).filter(col("data_day").isin(*days))
        counts = to_delete.groupBy(
            col("data_day").alias("rollback_date"), "target"
        ).agg(count("*").alias("row_count"))
        return append(DELETIONS, counts.withColumns(audit_columns))

    customers, metrics = delete_days(
        warehouse.read(CUSTOMERS), warehouse.read(METRICS), days
    )
    warehouse.commit(
        replace(CUSTOMERS, customers),
        replace(METRICS, metrics),
        *_plan_upsert_state_cleanup(warehouse, days),
        plan_deletion_audit(
            _read_with_data_day(warehouse, CUSTOMERS),
            _read_with_data_day(warehouse, METRICS),
        ),
        marks=_build_progress_reset_metadata(warehouse, days),
    )
    lake.commit(
        clear(ENRICHED_ZONE, days),
        plan_deletion_audit(_read_with_data_day(lake, ENRICHED_ZONE)),
    )
    notices = create_date_spine(warehouse.spark, days, "rollback_date").withColumn(
        "completed_at", current_timestamp()
    )
    warehouse.commit(
        append(ROLLBACK_NOTICES, notices.withColumns(audit_columns)),
        *final_changes,
        marks={counter_key: rollback_no},
    )


def _plan_upsert_state_cleanup(
    warehouse: TableStore, days: Sequence[date]
) -> list[Change]:
    """Return the changes that remove rows loaded on ``days`` from the streaming upsert state.

    Otherwise a deleted version would take precedence over the valid version when it is resent.
    """
    return (
        [replace(WINNERS, exclude_load_days(warehouse.read(WINNERS), days))]
        if warehouse.has(WINNERS)
        else []
    )


def _read_with_data_day(store: TableStore, table: Table) -> DataFrame:
    """Read a table, adding its name as ``target`` and the day each row was written as ``data_day``."""
    day_by_table: dict[str, Column] = {
        CUSTOMERS.name: utc_day("load_date"),
        METRICS.name: col("metric_date"),
        ENRICHED_ZONE.name: col("run_date"),
    }
    return store.read(table).withColumns(
        {"target": lit(table.name), "data_day": day_by_table[table.name]}
    )


def _build_progress_reset_metadata(
    warehouse: TableStore, days: Sequence[date]
) -> dict[str, object]:
    """Build commit metadata that clears the progress of ``days``, so the next run reloads them from scratch."""
    reset_days = set(map(str, days))
    daily_metadata = {
        key: {
            day: entry
            for day, entry in warehouse.marks.get(key, {}).items()
            if day not in reset_days
        }
        for key in (LOAD_VERSIONS_KEY, IN_PROGRESS_RUNS_KEY)
    }
    return {
        COMPLETED_DAYS_KEY: sorted(
            set(warehouse.marks.get(COMPLETED_DAYS_KEY, [])) - reset_days
        ),
        **daily_metadata,
    }
