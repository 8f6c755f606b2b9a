"""Column expressions for metric label maps. Labels with a null or empty value are treated as missing.

These run once per sample, so they avoid Spark's higher-order functions, which are interpreted and
several times slower than generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    expr,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)

# Expressions are unrolled for up to this many labels; larger maps fall back to the slower transform().
_TYPICAL_LABEL_COUNT = 10


def label(name: Column | str) -> Column:
    """Look up ``name`` in a sample's ``labels``, returning null if it is missing."""
    value = try_element_at("labels", lit(name))
    return when(value != "", value)


def sorted_labels() -> Column:
    return sort_array(map_entries("labels"))


def label_pairs(entries: str) -> Column:
    """Format each entry as ``name=value``. Missing labels become nulls, which concatenation and hashing skip."""

    def build_pair_sql(entry: str) -> str:
        return f"if({entry}.value != '', concat({entry}.key, '=', {entry}.value), null)"

    unrolled_sql = ", ".join(
        build_pair_sql(f"get({entries}, {i})") for i in range(_TYPICAL_LABEL_COUNT)
    )
    return expr(
        f"if(size({entries}) <= {_TYPICAL_LABEL_COUNT}, array({unrolled_sql}), transform({entries}, e -> {build_pair_sql('e')}))"
    )


def upsert_labels(*updates: tuple[Column, Column]) -> Column:
    """Upsert each ``(name, value)`` pair into a sample's ``labels``. Names must be unique."""

    def make_entry(name: Column, value: Column) -> Column:
        return struct(name.alias("key"), value.alias("value"))

    entries = map_entries("labels")
    for name, value in updates:
        other_entries = array_remove(
            entries, make_entry(name, try_element_at("labels", name))
        )
        entries = concat(other_entries, array(make_entry(name, value)))
    return map_from_entries(entries)
