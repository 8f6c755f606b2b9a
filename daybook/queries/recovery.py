"""Backup, rollback and restore queries, plus reports that check whether those operations are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.operators import comparison
from daybook.operators import recovery as reports
from daybook.plans import recovery
from daybook.queries.calendar import LAST_LOADED_DAY, NEXT_RUN_DAY
from daybook.queries.warehouse import read_daily_sources, create_warehouse
from daybook.session import new_run_dir
from daybook.sources.inputs import read_input

LIVE, BACKUP = "live", "backup"


def _read_zone_copy(spark: SparkSession, data_dir: str, copy: str) -> DataFrame:
    return (
        read_input(spark, data_dir, "enriched_zone")
        .filter(col("zone_copy") == copy)
        .drop("zone_copy")
    )


def _create_lake(spark: SparkSession, data_dir: str, copy: str) -> str:
    """Create a lake seeded with the given copy of the enriched zone and return its directory."""
    lake_dir = new_run_dir(spark, f"lake-{copy}")
    recovery.import_zone(_read_zone_copy(spark, data_dir, copy), lake_dir)
    return lake_dir


def backup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the latest customer load and return the backup table."""
    return recovery.backup_customers(
        spark, create_warehouse(spark, data_dir), LAST_LOADED_DAY
    )


def backup_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the enriched zone's latest run date and return the zone backup."""
    lake_dir, backup_dir = (
        _create_lake(spark, data_dir, copy) for copy in (LIVE, BACKUP)
    )
    return recovery.backup_zone_day(spark, lake_dir, backup_dir, LAST_LOADED_DAY)


def rollback_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest load and summarize the remaining rows by table and day."""
    warehouse_dir = create_warehouse(spark, data_dir)
    lake_dir = _create_lake(spark, data_dir, LIVE)
    return recovery.rollback_day(spark, warehouse_dir, lake_dir, LAST_LOADED_DAY)


def alert_driven_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollbacks triggered by critical alerts and return deleted row counts per day."""
    warehouse_dir = create_warehouse(spark, data_dir)
    lake_dir = _create_lake(spark, data_dir, LIVE)
    return recovery.rollback_on_alerts(
        read_input(spark, data_dir, "alerts"), warehouse_dir, lake_dir
    )


def restore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table after deleting the latest load and restoring the previous day from backup."""
    return recovery.restore_warehouse(
        spark, create_warehouse(spark, data_dir), LAST_LOADED_DAY
    )


def restore_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched zone after dropping the latest run date and restoring the previous day from backup."""
    lake_dir, backup_dir = (
        _create_lake(spark, data_dir, copy) for copy in (LIVE, BACKUP)
    )
    return recovery.restore_zone_day(spark, lake_dir, backup_dir, LAST_LOADED_DAY)


def load_then_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and roll back the next daily load, then compare each customer's state before and after."""
    export_dir = new_run_dir(spark, "exports")
    lake_dir = new_run_dir(spark, "lake")
    warehouse_dir = create_warehouse(spark, data_dir)
    return recovery.rehearse_rollback(
        *read_daily_sources(spark, data_dir),
        export_dir,
        lake_dir,
        warehouse_dir,
        NEXT_RUN_DAY,
    )


def rollback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers in the latest load could be restored after a rollback and which would be lost."""
    customers, backup = (
        read_input(spark, data_dir, name)
        for name in ("dwh_customers", "customers_backup")
    )
    return reports.assess_rollback_impact(customers, backup, LAST_LOADED_DAY)


def reconcile_zone_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the enriched zone and the warehouse for each run."""
    return comparison.reconcile_zone(
        _read_zone_copy(spark, data_dir, LIVE),
        read_input(spark, data_dir, "dwh_customers"),
    )


def verify_zone_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the enriched zone matches its backup for each run date."""
    return comparison.verify_zone_backup(
        _read_zone_copy(spark, data_dir, LIVE), _read_zone_copy(spark, data_dir, BACKUP)
    )
