"""Clean raw customer records and deduplicate them to one row per customer."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.functions.customers import (
    normalize_phone,
    normalize_status,
    validate_email,
)
from daybook.operators.frames import union_sources
from daybook.operators.keyed import dedupe_by_key, split_by_ids
from daybook.schemas import CUSTOMER

# Deduplication keeps the customer version that ranks highest on these columns, compared in order.
VERSION_ORDER = (
    "updated_at",
    "created_at",
    "value",
    "name",
    "email",
    "phone",
    "status",
)


def drop_null_keys(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    return df.dropna(subset=list(keys))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Validate and normalize the fields of each row that has an id. Rows with invalid fields are not dropped."""
    rules = {
        "email": validate_email,
        "phone": normalize_phone,
        "status": normalize_status,
    }
    return drop_null_keys(raw).withColumns(
        {name: rule(col(name)) for name, rule in rules.items()}
    )


def get_latest_versions(cleaned: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each id, optionally within each group of the ``per`` columns."""
    return dedupe_by_key(
        cleaned.select(*CUSTOMER.names, *per), ["id", *per], VERSION_ORDER
    )


def clean_customers(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Clean and deduplicate to one row per customer. This operation is idempotent."""
    return get_latest_versions(clean_rows(raw), per)


def filter_stale_updates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Drop incoming versions superseded by an existing version of the same id. Both inputs must be cleaned."""
    combined = union_sources(
        existing.select(*CUSTOMER.names), incoming.withColumn("has_arrived", lit(True))
    )
    return (
        dedupe_by_key(combined, ["id"], VERSION_ORDER)
        .filter("has_arrived")
        .drop("has_arrived")
    )


class CustomerMerge(NamedTuple):
    """An upsert of incoming versions into existing customers. Late-arriving stale versions are ignored."""

    untouched: DataFrame
    challenged: DataFrame
    winners: DataFrame

    @classmethod
    def between(cls, existing: DataFrame, incoming: DataFrame) -> CustomerMerge:
        """Merge two cleaned inputs. ``incoming`` is read several times, so it should be materialized too."""
        matched, unmatched = split_by_ids(existing, incoming.select("id"))
        return cls(
            unmatched, matched, get_latest_versions(matched.unionByName(incoming))
        )

    def outcome(self) -> DataFrame:
        """Return the latest version of every customer after the merge."""
        return self.untouched.unionByName(self.winners)
