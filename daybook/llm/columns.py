"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    get,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

from daybook.operators.frames import create_single_row_df

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each array element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers by stride doubling; appending would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return evaluate_once(values, scan)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots aren't parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    return [quoted_col(name) for name in df.columns if name.lower() not in names]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct is evaluated once per row, since filters can't be pushed down through its generator.
    """
    fields = inline(F.array(struct_col))
    return df.select(*columns_except(df, *df.select(fields).columns), fields)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at a few megabytes, unless a size is already configured.

    Spark defaults to 10,000 rows per batch, and each batch is copied several times off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal records without using a Python worker."""
    return create_single_row_df(
        spark, inline(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )
