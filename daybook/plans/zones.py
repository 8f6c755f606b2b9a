"""Transformation jobs for the lake zones: raw, cleaned, enriched and aggregated."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.aggregation import refresh_metrics, rolling_customer_metrics
from daybook.operators.cleaning import CustomerMerge, clean_customers
from daybook.operators.enrichment import TIERS, enrich_customers, read_tiers
from daybook.session import checkpoint_to_shared_dir
from daybook.storage.zones import read_raw, read_zone, write_zone


class ZonePaths(NamedTuple):
    cleaned: str
    enriched: str
    aggregated: str

    @classmethod
    def under(cls, zones_dir: str) -> ZonePaths:
        return cls(*(f"{zones_dir}/{name}" for name in cls._fields))


def clean_zone(spark: SparkSession, raw_dir: str, cleaned_dir: str) -> DataFrame:
    """Overwrite the cleaned zone with one validated row per customer from the raw zone."""
    return write_zone(clean_customers(read_raw(spark, raw_dir)), cleaned_dir)


def enrich_zone(
    spark: SparkSession,
    cleaned_dir: str,
    enriched_dir: str,
    tiers_dir: str | None = None,
) -> DataFrame:
    """Overwrite the enriched zone with the cleaned customers, adding tier, segment and display name.

    ``tiers_dir`` is an optional Parquet lookup table that overrides the three default tiers.
    """
    tiers = read_tiers(read_zone(spark, tiers_dir)) if tiers_dir else TIERS
    return write_zone(
        enrich_customers(read_zone(spark, cleaned_dir), tiers), enriched_dir
    )


def aggregate_zone(
    spark: SparkSession, enriched_dir: str, aggregated_dir: str
) -> DataFrame:
    """Overwrite the aggregated zone with daily and rolling metrics computed from the enriched zone."""
    return write_zone(
        rolling_customer_metrics(read_zone(spark, enriched_dir)), aggregated_dir
    )


def build_zones(raw_customers: DataFrame, zones_dir: str) -> DataFrame:
    """Clean, enrich and aggregate raw customers into three directories under ``zones_dir``.

    Each step fully overwrites its output, so an interrupted run is safe to retry.
    """
    spark = raw_customers.sparkSession
    zones = ZonePaths.under(zones_dir)
    write_zone(clean_customers(raw_customers), zones.cleaned)
    enrich_zone(spark, zones.cleaned, zones.enriched)
    return aggregate_zone(spark, zones.enriched, zones.aggregated)


def refresh_zones(
    raw_customers: DataFrame, zones_dir: str, refreshed_dir: str
) -> DataFrame:
    """Incrementally build new zones from the previous zones and the newly landed rows.

    The previous zones are left unchanged, so readers can switch over once the new ones are complete.
    """
    spark = raw_customers.sparkSession
    previous = ZonePaths.under(zones_dir)
    refreshed = ZonePaths.under(refreshed_dir)
    incoming = checkpoint_to_shared_dir(clean_customers(raw_customers))
    merge = CustomerMerge.between(read_zone(spark, previous.cleaned), incoming)
    write_zone(merge.outcome(), refreshed.cleaned)
    enriched = enrich_zone(spark, refreshed.cleaned, refreshed.enriched)
    affected = incoming.unionByName(merge.challenged)
    return write_zone(
        refresh_metrics(read_zone(spark, previous.aggregated), enriched, affected),
        refreshed.aggregated,
    )
