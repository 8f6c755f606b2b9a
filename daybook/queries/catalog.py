"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import (
    alerts,
    customers,
    estimates,
    extraction,
    logs,
    metrics,
    recovery,
    transactions,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    extraction,
    customers,
    warehouse,
    recovery,
    transactions,
    logs,
    metrics,
    alerts,
    estimates,
)
_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Query]:
    """Return every public function with the signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and get_type_hints(member) == _QUERY_SIGNATURE
    }
