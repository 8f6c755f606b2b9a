"""Raw zone reports on cleaning rule impact, late-arriving data, and versions discarded by the upsert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from daybook.functions.customers import (
    normalize_phone,
    normalize_status,
    validate_email,
    value_segment,
)
from daybook.functions.times import (
    DAY,
    period_end,
    run_day_of,
    shift_timestamp,
    utc_day,
)
from daybook.operators.cleaning import VERSION_ORDER, clean_rows, drop_null_keys
from daybook.operators.frames import matching_condition_names
from daybook.operators.keyed import dedupe_by_key
from daybook.operators.ordered import find_state_runs
from daybook.schemas import CUSTOMER


def audit_cleaning_rules(raw: DataFrame) -> DataFrame:
    """Count new ids and the rows dropped or modified by each cleaning rule, per landing date."""
    has_id = col("id").isNotNull()
    rules = {
        "emails_blanked": (col("email"), validate_email),
        "phones_changed": (col("phone"), normalize_phone),
        "statuses_replaced": (col("status"), normalize_status),
    }
    landed_date = utc_day("landed_at").alias("landed_date")
    rule_counts = raw.groupBy(landed_date).agg(
        count("*").alias("row_count"),
        count_if(~has_id).alias("null_ids"),
        *(
            count_if(has_id & ~field.eqNullSafe(rule(field))).alias(name)
            for name, (field, rule) in rules.items()
        ),
    )
    first_seen = (
        drop_null_keys(raw).groupBy("id").agg(F.min("landed_at").alias("landed_at"))
    )
    new_id_counts = first_seen.groupBy(landed_date).agg(count("*").alias("new_ids"))
    return rule_counts.join(new_id_counts, "landed_date", "left").fillna({"new_ids": 0})


def report_late_rows(raw: DataFrame, run_start_delay: timedelta) -> DataFrame:
    """For each run date ``ds``, count the updates in its window that landed after the run started."""
    is_late = col("landed_at") > shift_timestamp(
        period_end("updated_at", DAY), run_start_delay
    )
    return (
        raw.dropna(subset=["updated_at"])
        .groupBy(run_day_of("updated_at").alias("ds"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_late).alias("missed_rows"),
            count_distinct(when(is_late, col("id"))).alias("missed_customers"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find ids with multiple distinct raw versions and list their conflicting columns.

    A column conflicts if its minimum and maximum differ, which avoids collecting an id's versions.
    Each value is wrapped in a struct so that nulls are compared rather than ignored.
    """
    value_cols = CUSTOMER.names[1:]
    recency = coalesce(unix_micros("updated_at"), lit(-(2**63))).alias("recency")
    versions = drop_null_keys(raw).groupBy("id", recency, *value_cols).count()
    by_update = versions.groupBy("id", "recency").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        *(F.min(struct(name)).alias(f"least_{name}") for name in value_cols),
        *(F.max(struct(name)).alias(f"greatest_{name}") for name in value_cols),
    )
    conflicts = {
        name: F.min(f"least_{name}") != F.max(f"greatest_{name}") for name in value_cols
    }
    by_id = by_update.groupBy("id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("version_count").alias("version_count"),
        max_by("version_count", "recency").alias("tied_versions"),
        matching_condition_names(conflicts).alias("conflicting_columns"),
    )
    return by_id.filter("version_count > 1")


def build_customer_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's status and value segment.

    Versions with the same timestamp are deduplicated using the cleaning step's tie-break order.
    """
    cleaned = clean_rows(raw).dropna(subset=["updated_at"]).select(*CUSTOMER.names)
    versions = dedupe_by_key(cleaned, ["id", "updated_at"], VERSION_ORDER[1:])
    state = struct("status", value_segment(col("value")).alias("customer_segment"))
    periods = find_state_runs(versions, ["id"], col("updated_at"), state)
    return periods.select(
        "id",
        col("run_start").alias("valid_from"),
        col("next_run_start").alias("valid_to"),
        "state.*",
        col("row_count").alias("version_count"),
    )
