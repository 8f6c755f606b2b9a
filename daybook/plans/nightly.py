"""The end-to-end nightly warehouse job and its run history.

Each step commits its row counts together with its changes. A retry skips steps whose counts are already
recorded, so it neither backs up twice nor counts previously inserted customers as updates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.functions.times import DAY
from daybook.operators.keyed import split_by_ids
from daybook.operators.quality import run_quality_checks
from daybook.operators.recovery import loaded_on
from daybook.operators.transactions import DEFAULT_PARTITION
from daybook.operators.warehouse import stage_customers
from daybook.plans.loading import (
    COMPLETED_DAYS_KEY,
    LOAD_DELAY,
    build_day,
    finalize_day,
    load_day,
)
from daybook.plans.transactions import partition_days, plan_partition_extension
from daybook.session import checkpoint_to_shared_dir, run_concurrently
from daybook.storage.store import TableStore, append, replace
from daybook.storage.tables import (
    CUSTOMERS,
    CUSTOMERS_BACKUP,
    ENRICHED_ZONE,
    RUN_HISTORY,
    TRANSACTIONS,
)

# Metadata key mapping each in-progress run to the row counts of its completed steps.
IN_PROGRESS_RUNS_KEY = "open_nights"


def nightly_run(
    raw_customers: DataFrame,
    api_responses: DataFrame,
    export_dir: str,
    lake_dir: str,
    warehouse_dir: str,
    run_day: date,
    load_delay: timedelta = LOAD_DELAY,
) -> DataFrame:
    """Back up the previous load, run the daily load, extend the transaction partitions and run quality checks.

    Returns the full run history. An interrupted run resumes where it stopped, and a completed one is
    rerun only after a rollback. Without transactions, ``last_partition_day`` is null.
    """
    spark = raw_customers.sparkSession
    lake = TableStore(spark, lake_dir)
    run = _NightlyRun(TableStore(spark, warehouse_dir), run_day)
    if not run.is_complete():
        if "backed_up" not in run.counts:
            run.back_up()
        if "extracted" not in run.counts:
            run.load(
                build_day(raw_customers, api_responses, export_dir, lake, run_day),
                lake,
                load_delay,
            )
        if "rows_moved" not in run.counts:
            run.advance_partitions()
        run.check_and_record()
    return run.warehouse.read(RUN_HISTORY)


@dataclass(frozen=True)
class _NightlyRun:
    warehouse: TableStore
    day: date

    @property
    def counts(self) -> dict[str, int]:
        return self.warehouse.marks.get(IN_PROGRESS_RUNS_KEY, {}).get(str(self.day), {})

    def is_complete(self) -> bool:
        is_loaded = str(self.day) in self.warehouse.marks.get(COMPLETED_DAYS_KEY, [])
        return (
            is_loaded
            and not self.warehouse.read(RUN_HISTORY)
            .filter(col("run_date") == self.day)
            .isEmpty()
        )

    def back_up(self) -> None:
        backup_rows = checkpoint_to_shared_dir(
            loaded_on(self.warehouse.read(CUSTOMERS), self.day - DAY)
        )
        self.warehouse.commit(
            append(CUSTOMERS_BACKUP, backup_rows),
            marks=self._noting(backed_up=backup_rows.count()),
        )

    def load(self, records: DataFrame, lake: TableStore, load_delay: timedelta) -> None:
        staged, rejects = stage_customers(lake.read(ENRICHED_ZONE, [self.day]))
        matched, _ = split_by_ids(
            self.warehouse.read(CUSTOMERS), staged.select("customer_id")
        )
        count_tasks = (df.count for df in (records, rejects, staged, matched))
        extracted_count, rejected_count, staged_count, updated_count = run_concurrently(
            lake.spark, count_tasks
        )
        metadata = self._noting(
            extracted=extracted_count,
            rejected=rejected_count,
            inserted=staged_count - updated_count,
            updated=updated_count,
        )
        load_day(lake, self.warehouse, self.day, load_delay, **metadata)

    def advance_partitions(self) -> None:
        changes, metadata, moved_count = plan_partition_extension(
            self.warehouse, self.day
        )
        default_row_count = self.warehouse.read(
            TRANSACTIONS, [DEFAULT_PARTITION]
        ).count()
        self.warehouse.commit(
            *changes,
            marks=metadata
            | self._noting(
                rows_moved=moved_count, default_rows=default_row_count - moved_count
            ),
        )

    def check_and_record(self) -> None:
        checks = checkpoint_to_shared_dir(
            run_quality_checks(self.warehouse.read(CUSTOMERS), self.day, self.day)
        )
        run_summary = checks.filter(col("check_name") == "null_emails").select(
            col("check_date").alias("run_date"),
            col("records_checked").alias("null_emails"),
            lit(max(partition_days(self.warehouse), default=None))
            .cast("date")
            .alias("last_partition_day"),
            *(lit(count).alias(name) for name, count in self.counts.items()),
        )
        history = (
            self.warehouse.read(RUN_HISTORY)
            .filter(col("run_date") != self.day)
            .unionByName(run_summary)
        )
        metadata = {IN_PROGRESS_RUNS_KEY: self._other_nights()}
        finalize_day(
            self.warehouse,
            self.day,
            checks,
            replace(RUN_HISTORY, history.coalesce(1)),
            **metadata,
        )

    def _other_nights(self) -> dict[str, dict[str, int]]:
        return {
            day: counts
            for day, counts in self.warehouse.marks.get(
                IN_PROGRESS_RUNS_KEY, {}
            ).items()
            if day != str(self.day)
        }

    def _noting(self, **counts: int) -> dict[str, dict]:
        return {
            IN_PROGRESS_RUNS_KEY: {
                **self._other_nights(),
                str(self.day): self.counts | counts,
            }
        }
