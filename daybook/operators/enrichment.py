"""Enrich customers with the business attributes used as reporting dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from daybook.functions.customers import discounted_value, display_name, value_segment


class Tier(NamedTuple):
    tier_id: int
    tier_name: str
    discount: float


# The price tiers, each with its discount as a fraction.
TIERS = (Tier(1, "premium", 0.2), Tier(2, "standard", 0.1), Tier(3, "basic", 0.0))
MAX_TIERS = 100


def read_tiers(tiers_df: DataFrame) -> list[Tier]:
    """Collect the tiers from a small lookup table with the columns of ``Tier`` and one row per ``tier_id``."""
    tiers = [
        Tier(*row)
        for row in tiers_df.select(*Tier._fields).limit(MAX_TIERS + 1).collect()
    ]
    if not 0 < len({tier.tier_id for tier in tiers}) == len(tiers) <= MAX_TIERS:
        raise ValueError(
            f"A tier table has from 1 to {MAX_TIERS} rows with distinct ids"
        )
    return tiers


def join_tiers(customers: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Add the columns of the tier whose ``tier_id`` equals ``id % len(tiers) + 1``.

    The remainder keeps the id's sign, so most negative ids match no tier and get nulls. The tier
    list is small, so the lookup is a column expression and needs no join.
    """
    lookup_key = col("id") % len(tiers) + 1
    matches = [lookup_key == tier.tier_id for tier in tiers]
    return customers.withColumns(
        {
            name: coalesce(*map(when, matches, values))
            for name, values in zip(Tier._fields, zip(*tiers))
        }
    )


def enrich_customers(cleaned: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Add tier, discounted value, value segment and display name, without a shuffle."""
    value = col("value")
    return join_tiers(cleaned, tiers).withColumns(
        {
            "discounted_value": discounted_value(value, col("discount")),
            "customer_segment": value_segment(value),
            "full_name": display_name(col("name"), col("id")),
        }
    )
