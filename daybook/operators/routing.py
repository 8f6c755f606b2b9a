"""Incremental extraction windows and content-based routing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from daybook.functions.times import DAY, utc_midnight, run_day_of

DEFAULT_ROUTE = "unmatched"


class RouteRule(NamedTuple):
    """A rule that assigns ``route`` to rows whose data type contains a match for the regex ``pattern``."""

    route: str
    pattern: str


def route_content(
    df: DataFrame, rules: Sequence[RouteRule] = (), by: str = "data_type"
) -> DataFrame:
    """Add ``route`` from the first matching rule. Unmatched rows are kept and get the default route."""
    routes = (when(col(by).rlike(rule.pattern), rule.route) for rule in rules)
    return df.withColumn("route", coalesce(*routes, lit(DEFAULT_ROUTE)))


def extract_window(
    df: DataFrame, first_day: date, last_day: date, by: str = "updated_at"
) -> DataFrame:
    """Return the rows extracted by the daily runs in a date range, each with its ``run_date``.

    Each run covers changes from the previous midnight (exclusive) to its own midnight (inclusive).
    """
    timestamp = col(by)
    in_windows = (timestamp > lit(utc_midnight(first_day - DAY))) & (
        timestamp <= lit(utc_midnight(last_day))
    )
    return df.filter(in_windows).withColumn("run_date", run_day_of(timestamp))
