"""Warehouse jobs: the daily load, its individual steps, and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.times import (
    DAY,
    HOUR,
    day_start,
    date_range,
    utc_midnight,
    shift_timestamp,
    utc_day,
)
from daybook.operators.cleaning import clean_customers
from daybook.operators.enrichment import enrich_customers, read_tiers
from daybook.operators.frames import union_sources
from daybook.operators.quality import run_quality_checks
from daybook.operators.routing import extract_window
from daybook.operators.warehouse import (
    replay_loads,
    replayed_metrics,
    repriced,
    stage_customers,
    upsert_customers,
    upsert_metrics,
    upserted_rows,
    warehouse_metrics,
)
from daybook.plans.transactions import advance_partitions
from daybook.schemas import CUSTOMER
from daybook.session import checkpoint_to_shared_dir, run_concurrently
from daybook.sources.api import api_records
from daybook.sources.database import JdbcTable, read_jdbc_since, write_jdbc_staging
from daybook.sources.inputs import input_path
from daybook.storage.csv_exports import export_csv
from daybook.storage.folders import Folder
from daybook.storage.store import Change, TableStore, append, replace
from daybook.storage.tables import (
    CLEANED_ZONE,
    CUSTOMER_REJECTS,
    CUSTOMERS,
    CUSTOMERS_BACKUP,
    ENRICHED_ZONE,
    METRIC_REJECTS,
    METRICS,
    QUALITY_CHECKS,
)
from daybook.storage.upserts import is_due_for_rewrite, upsert
from daybook.storage.zones import write_zone

# Offset of a daily run's load time from midnight (UTC) on its run day.
LOAD_DELAY = 2 * HOUR

# Warehouse metadata key listing the run days that are fully loaded.
COMPLETED_DAYS_KEY = "finished_days"
# Metadata key mapping each loaded day to the pre-load warehouse version and the lake version.
LOAD_VERSIONS_KEY = "load_versions"


def adopt_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Initialize a warehouse from the tables present in ``data_dir``. The source tables are never modified."""
    tables = (CUSTOMERS, CUSTOMERS_BACKUP, METRICS, QUALITY_CHECKS)
    data_folder = Folder(spark, data_dir)
    TableStore(spark, warehouse_dir).adopt(
        {
            table: input_path(data_dir, table.name)
            for table in tables
            if data_folder.has(f"{table.name}.parquet")
        }
    )


def fill_staging_table(
    enriched: DataFrame, staging: JdbcTable, rejects_dir: str
) -> DataFrame:
    """Overwrite a JDBC staging table with the enriched customers that conform to its column types."""
    staged, rejects = stage_customers(enriched)
    write_zone(rejects, rejects_dir)
    return write_jdbc_staging(staged, staging, "customer_id")


def load_customers(
    enriched: DataFrame, warehouse_dir: str, load_time: datetime
) -> DataFrame:
    """Upsert enriched customers into the customer table and store the rejected rows."""
    warehouse = TableStore(enriched.sparkSession, warehouse_dir)
    run_day = load_time.astimezone(timezone.utc).date()
    warehouse.commit(
        *_plan_customer_changes(warehouse, enriched, run_day, lit(load_time))
    )
    return warehouse.read(CUSTOMERS)


def reprice_customers(tiers: DataFrame, warehouse_dir: str) -> DataFrame:
    """Recompute every customer's tier and discounted value from ``tiers``.

    A tier table with a duplicate ``tier_id`` is rejected before anything is written. Returns the stored
    customers, each with its ``previous_discounted_value``.
    """
    warehouse = TableStore.existing(tiers.sparkSession, warehouse_dir)
    existing = warehouse.read(CUSTOMERS)
    warehouse.commit(replace(CUSTOMERS, repriced(existing, read_tiers(tiers))))
    previous_values = existing.select(
        "customer_id", col("discounted_value").alias("previous_discounted_value")
    )
    return warehouse.read(CUSTOMERS).join(previous_values, "customer_id", "left")


def load_metrics(spark: SparkSession, warehouse_dir: str, run_day: date) -> DataFrame:
    """Upsert the run day's metrics for recently updated customers and store the rejected groups."""
    warehouse = TableStore(spark, warehouse_dir)
    warehouse.commit(
        *_plan_metric_changes(
            warehouse, warehouse_metrics(warehouse.read(CUSTOMERS), run_day), [run_day]
        )
    )
    return warehouse.read(METRICS)


def append_checks(spark: SparkSession, warehouse_dir: str, run_day: date) -> DataFrame:
    """Run quality checks on a day's load and append all results, pass or fail, to the check log."""
    warehouse = TableStore(spark, warehouse_dir)
    warehouse.commit(
        append(
            QUALITY_CHECKS,
            run_quality_checks(warehouse.read(CUSTOMERS), run_day, run_day),
        )
    )
    return warehouse.read(QUALITY_CHECKS)


def daily_load(
    raw_customers: DataFrame,
    api_responses: DataFrame,
    export_dir: str,
    lake_dir: str,
    warehouse_dir: str,
    run_day: date,
    load_delay: timedelta = LOAD_DELAY,
) -> DataFrame:
    """Run the daily load: extract, clean, enrich, upsert customers and metrics, and run quality checks.

    The source table is read once; the CSV export and the cleaning step share that extract. If the
    warehouse has transactions, their daily partitions are extended. Each step overwrites the output of
    any earlier attempt for the same day, so an interrupted run can simply be retried.
    """
    spark = raw_customers.sparkSession
    lake = TableStore(spark, lake_dir)
    warehouse = TableStore(spark, warehouse_dir)
    build_day(raw_customers, api_responses, export_dir, lake, run_day)
    load_day(lake, warehouse, run_day, load_delay)
    advance_partitions(warehouse, run_day)
    finalize_day(
        warehouse,
        run_day,
        run_quality_checks(warehouse.read(CUSTOMERS), run_day, run_day),
    )
    return warehouse.read(CUSTOMERS)


def build_day(
    raw_customers: DataFrame,
    api_responses: DataFrame,
    export_dir: str,
    lake: TableStore,
    run_day: date,
) -> DataFrame:
    """Overwrite a day's CSV export and cleaned and enriched partitions. Returns both feeds' extracted records."""
    extracted = checkpoint_to_shared_dir(
        _extract_records(raw_customers, api_responses, [run_day])
    )
    export_task = partial(
        export_csv,
        extracted.filter("from_database").select(*CUSTOMER.names),
        export_dir,
        run_day,
    )
    run_concurrently(
        lake.spark, [export_task, partial(_build_day_zones, extracted, lake, [run_day])]
    )
    return extracted


def load_day(
    lake: TableStore,
    warehouse: TableStore,
    run_day: date,
    load_delay: timedelta,
    **marks: object,
) -> None:
    """Upsert a day's enriched customers and store the rejects, in one commit with the ``marks`` metadata."""
    enriched = lake.read(ENRICHED_ZONE, [run_day])
    loaded_at = get_load_time(lit(run_day), load_delay)
    warehouse.commit(
        *_plan_customer_changes(warehouse, enriched, run_day, loaded_at),
        marks=build_load_versions_metadata(lake, warehouse, [run_day]) | marks,
    )


def finalize_day(
    warehouse: TableStore,
    run_day: date,
    checks: DataFrame,
    *changes: Change,
    **marks: object,
) -> None:
    """Store a loaded day's metrics and ``checks``, in one commit with the caller's ``changes`` and ``marks``."""
    warehouse.commit(
        *_plan_metric_changes(
            warehouse, warehouse_metrics(warehouse.read(CUSTOMERS), run_day), [run_day]
        ),
        append(QUALITY_CHECKS, checks),
        *changes,
        marks=_build_completed_days_metadata(warehouse, [run_day]) | marks,
    )


def daily_load_from_database(
    source: JdbcTable,
    api_responses: DataFrame,
    export_dir: str,
    lake_dir: str,
    warehouse_dir: str,
    run_day: date,
) -> DataFrame:
    """Run the daily load directly from the source database, querying only that run's extraction window."""
    changed = read_jdbc_since(
        api_responses.sparkSession,
        source,
        utc_midnight(run_day - DAY),
        utc_midnight(run_day),
    )
    return daily_load(
        changed, api_responses, export_dir, lake_dir, warehouse_dir, run_day
    )


def backfill(
    raw_customers: DataFrame,
    api_responses: DataFrame,
    lake_dir: str,
    warehouse_dir: str,
    first_day: date,
    last_day: date,
    days_per_commit: int = 7,
    load_delay: timedelta = LOAD_DELAY,
) -> DataFrame:
    """Backfill a date range from its first incomplete day, producing the same tables as sequential daily runs.

    Completed days after an incomplete one are reloaded so that old data does not overwrite newer data.
    Days are processed in batches of up to ``days_per_commit``, so the customer table is shuffled and
    rewritten once per batch, and an interruption loses at most one batch. No CSV is exported.
    """
    spark = raw_customers.sparkSession
    lake = TableStore(spark, lake_dir)
    warehouse = TableStore(spark, warehouse_dir)
    completed_days = warehouse.marks.get(COMPLETED_DAYS_KEY, [])
    if days := list(
        dropwhile(
            lambda day: str(day) in completed_days, date_range(first_day, last_day)
        )
    ):
        _build_day_zones(
            _extract_records(raw_customers, api_responses, days), lake, days
        )
    for start in range(0, len(days), days_per_commit):
        _load_days_in_batch(
            lake, warehouse, days[start : start + days_per_commit], load_delay
        )
    return warehouse.read(METRICS)


def _load_days_in_batch(
    lake: TableStore, warehouse: TableStore, days: Sequence[date], load_delay: timedelta
) -> None:
    first_day, last_day = days[0], days[-1]
    staged, rejects = stage_customers(lake.read(ENRICHED_ZONE, days), keep=["run_date"])
    updates = staged.withColumn("load_date", get_load_time(col("run_date"), load_delay))
    customer_versions = checkpoint_to_shared_dir(
        replay_loads(warehouse.read(CUSTOMERS), updates, first_day, last_day)
    )
    current_on_load_day = customer_versions.filter(
        utc_day("load_date").between(col("held_from"), col("held_until"))
    )
    warehouse.commit(
        replace(CUSTOMERS, customer_versions.filter(col("held_until") == last_day)),
        replace(CUSTOMER_REJECTS, rejects, days),
        *_plan_metric_changes(warehouse, replayed_metrics(customer_versions), days),
        append(
            QUALITY_CHECKS, run_quality_checks(current_on_load_day, first_day, last_day)
        ),
        marks=_build_completed_days_metadata(warehouse, days)
        | build_load_versions_metadata(lake, warehouse, days),
    )


def get_load_time(run_date: Column, load_delay: timedelta) -> Column:
    return shift_timestamp(day_start(run_date), load_delay)


def _extract_records(
    raw_customers: DataFrame, api_responses: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Extract the database and API records for consecutive run ``days``."""
    changed = extract_window(raw_customers.select(*CUSTOMER.names), days[0], days[-1])
    fetched = extract_window(api_responses, days[0], days[-1], by="fetched_at")
    return union_sources(
        changed.withColumn("from_database", lit(True)), api_records(fetched, "run_date")
    )


def _build_day_zones(
    extracted: DataFrame, lake: TableStore, days: Sequence[date]
) -> None:
    """Overwrite the partitions for ``days`` in the cleaned and enriched zones."""
    lake.commit(
        replace(CLEANED_ZONE, clean_customers(extracted, per=["run_date"]), days)
    )
    lake.commit(
        replace(ENRICHED_ZONE, enrich_customers(lake.read(CLEANED_ZONE, days)), days)
    )


def _plan_customer_changes(
    warehouse: TableStore, enriched: DataFrame, run_day: date, load_time: Column
) -> list[Change]:
    staged, rejects = stage_customers(enriched)
    existing = warehouse.read(CUSTOMERS)
    updates = staged.withColumn("load_date", load_time)
    if is_due_for_rewrite(warehouse, CUSTOMERS):
        customer_change = replace(CUSTOMERS, upsert_customers(existing, updates))
    else:
        customer_change = upsert(warehouse, CUSTOMERS, upserted_rows(existing, updates))
    return [
        customer_change,
        replace(
            CUSTOMER_REJECTS, rejects.withColumn("run_date", lit(run_day)), [run_day]
        ),
    ]


def _plan_metric_changes(
    warehouse: TableStore, new_metrics: DataFrame, days: Sequence[date]
) -> list[Change]:
    metrics, rejects = upsert_metrics(
        warehouse.read(METRICS), checkpoint_to_shared_dir(new_metrics)
    )
    return [replace(METRICS, metrics), replace(METRIC_REJECTS, rejects, days)]


def _build_completed_days_metadata(
    warehouse: TableStore, days: Sequence[date]
) -> dict[str, list[str]]:
    return {
        COMPLETED_DAYS_KEY: sorted(
            {*warehouse.marks.get(COMPLETED_DAYS_KEY, []), *map(str, days)}
        )
    }


def build_load_versions_metadata(
    lake: TableStore, warehouse: TableStore, days: Sequence[date]
) -> dict[str, dict]:
    """Build the version metadata for a commit that loads ``days``. Reloads keep the original warehouse version."""
    versions = dict(warehouse.marks.get(LOAD_VERSIONS_KEY, {}))
    for day in map(str, days):
        versions[day] = {
            "warehouse": warehouse.version,
            **versions.get(day, {}),
            "lake": lake.version,
        }
    return {LOAD_VERSIONS_KEY: versions}
