"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType, StructType

from daybook.schemas import INPUT_TABLES, build_schema
from daybook.storage.folders import Folder

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def arrow_table(schema: StructType | str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, with nulls for missing columns. ``schema`` may be an input table name."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(INPUT_TABLES[schema] if isinstance(schema, str) else schema),
    )


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: DataType,
    values: Iterable,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = frame(
        spark, build_schema(given=data_type), ({"given": value} for value in values)
    )
    return (
        df.select(function(df["given"]).alias("result")).toArrow()["result"].to_pylist()
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def stopping_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Inject a failure just before the ``number``-th commit is published, or just after if ``published``."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with mock.patch.object(Folder, "publish_text", publish_with_failure), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


@contextmanager
def logged_tasks(spark: SparkSession, log_dir: Path) -> Iterator[dict[int, list[dict]]]:
    """Capture task metrics by stage ID. The yielded dict is populated from the event log on exit."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics_by_stage = defaultdict(list)
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics_by_stage
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    normalized_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns)), key=_sort_key
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else sorted(expected, key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result, expected)
    return expected.num_rows
