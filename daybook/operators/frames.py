"""DataFrame and column helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    split,
    when,
)
from pyspark.sql.types import StructType


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is not re-evaluated by downstream filters.

    Catalyst inlines a projected expression into each filter it pushes down, which would repeat
    expensive work such as parsing. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def case_when(name: str, cases: Mapping[str, Column | float]) -> Column:
    """Map the value of column ``name`` to its result in ``cases``, or null if no case matches."""
    column = col(name)
    return coalesce(*(when(column == value, result) for value, result in cases.items()))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).limit(0).select().to(schema)


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(*columns)


def create_date_spine(
    spark: SparkSession, days: Iterable[date], name: str
) -> DataFrame:
    """Create one row per given date, so that reports can include days with no data."""
    date_strings = split(lit(",".join(map(str, days)) or None).cast("string"), ",")
    return create_single_row_df(
        spark, explode(date_strings.cast("array<date>")).alias(name)
    )
