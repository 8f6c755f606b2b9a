"""Read-only reports that compare two snapshots of the customer data.

Every join key here is unique on one side and occurs at most once per run date on the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from daybook.functions.amounts import to_money
from daybook.functions.times import utc_day
from daybook.operators.frames import all_of, any_of, matching_condition_names

# The columns that a load may change, excluding timestamps.
_TEXT_DETAIL_COLUMNS = ("email", "phone", "status", "tier_name", "customer_segment")
_DETAIL_COLUMNS = (
    "full_name",
    *_TEXT_DETAIL_COLUMNS,
    "original_value",
    "discounted_value",
)


def _pack_into_struct(df: DataFrame, name: str, *keys: Column | str) -> DataFrame:
    """Pack each row into a struct alongside its keys. After an outer join, a null struct marks a missing row."""
    return df.select(*keys, struct("*").alias(name))


def preview_upsert(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Dry-run an upsert: report each staged customer's change, flagging stale updates and values set to null."""
    joined = staged.alias("new").join(existing.alias("old"), "customer_id", "left")
    is_matched = col("old.customer_id").isNotNull()
    column_pairs = {
        name: (col(f"old.{name}"), col(f"new.{name}")) for name in _DETAIL_COLUMNS
    }
    changed_flags = {
        name: is_matched & ~old.eqNullSafe(new)
        for name, (old, new) in column_pairs.items()
    }
    nulled_flags = [
        (old.isNotNull() & new.isNull()).cast("int")
        for old, new in column_pairs.values()
    ]
    change_kind = (
        when(~is_matched, "insert")
        .when(any_of(changed_flags.values()), "update")
        .otherwise("unchanged")
    )
    return joined.select(
        "customer_id",
        change_kind.alias("change_kind"),
        matching_condition_names(changed_flags).alias("changed_columns"),
        (col("new.updated_at") < col("old.updated_at"))
        .eqNullSafe(True)
        .alias("is_stale"),
        sum(nulled_flags).alias("values_lost"),
    )


def compare_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables, classifying each customer as ``same``, ``changed``, ``lost`` or ``gained``."""
    joined = _pack_into_struct(before, "old", "customer_id").join(
        _pack_into_struct(after, "new", "customer_id"), "customer_id", "full"
    )
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "lost")
        .when(old.isNull(), "gained")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return joined.select(
        "customer_id",
        outcome.alias("outcome"),
        old["load_date"].alias("load_date_before"),
        new["load_date"].alias("load_date_after"),
    )


def segment_migration(existing: DataFrame, enriched: DataFrame) -> DataFrame:
    """Aggregate customer count and stored value for each transition from an existing to an incoming segment."""
    old_segments = existing.select(
        "customer_id", col("customer_segment").alias("from_segment"), "original_value"
    )
    new_segments = enriched.select("id", col("customer_segment").alias("to_segment"))
    existing_id = col("customer_id")
    incoming_id = col("id")
    presence = (
        when(incoming_id.isNull(), "stored_only")
        .when(existing_id.isNull(), "incoming_only")
        .otherwise("both")
    )
    return (
        old_segments.join(new_segments, existing_id == incoming_id, "full")
        .groupBy(presence.alias("presence"), "from_segment", "to_segment")
        .agg(
            count("*").alias("customer_count"),
            F.sum("original_value").alias("stored_value"),
        )
    )


def reconcile_zone(zone: DataFrame, customers: DataFrame) -> DataFrame:
    """Report discrepancies between the enriched zone and the warehouse for each run.

    ``differs``: both have the run's row, but the values differ. ``not_loaded``: the zone's row was
    never loaded into the warehouse, and no later load supersedes it. ``not_in_zone``: the warehouse
    has a row that is missing from the zone, although the zone contains that run.
    """
    warehouse = customers.withColumn("run_date", utc_day("load_date"))
    zone = zone.withColumnRenamed("id", "customer_id")

    zone_value = col("zone.value")
    stored_value = col("stored.original_value")
    value_matches = (zone_value.isNull() & stored_value.isNull()) | (
        to_money(zone_value) == stored_value
    ).eqNullSafe(True)
    text_matches = [
        col(f"zone.{name}").eqNullSafe(col(f"stored.{name}"))
        for name in _TEXT_DETAIL_COLUMNS
    ]
    run_date = col("zone.run_date")
    load_day = col("stored.run_date")
    finding = when(load_day.isNull() | (load_day < run_date), "not_loaded").when(
        (load_day == run_date) & ~all_of([value_matches, *text_matches]), "differs"
    )
    zone_findings = (
        zone.alias("zone")
        .join(warehouse.alias("stored"), "customer_id", "left")
        .select("customer_id", run_date, finding.alias("finding"))
        .dropna(subset=["finding"])
    )

    # One row per run date, so this is small enough to broadcast.
    run_dates = broadcast(zone.select("run_date").distinct())
    missing = warehouse.join(run_dates, "run_date", "left_semi").join(
        zone, ["customer_id", "run_date"], "left_anti"
    )
    return zone_findings.unionByName(
        missing.select("customer_id", "run_date", lit("not_in_zone").alias("finding"))
    )


def verify_zone_backup(zone: DataFrame, backup: DataFrame) -> DataFrame:
    """Compare a zone with its backup, counting identical, differing and unmatched rows per run date."""
    join_keys = ["run_date", "id"]
    joined = _pack_into_struct(zone, "live", *join_keys).join(
        _pack_into_struct(backup.select(*zone.columns), "copy", *join_keys),
        join_keys,
        "full",
    )
    live_row = col("live")
    backup_row = col("copy")
    counts = joined.groupBy("run_date").agg(
        count_if(live_row == backup_row).alias("identical"),
        count_if(live_row != backup_row).alias("differing"),
        count_if(backup_row.isNull()).alias("only_live"),
        count_if(live_row.isNull()).alias("only_backup"),
    )
    return counts.withColumn(
        "in_sync", greatest("differing", "only_live", "only_backup") == 0
    )
