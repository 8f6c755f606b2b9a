"""Order-dependent operations that avoid sorting all rows of a skewed key in one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and one account, host or series may
make up a third of a table. This module uses two strategies to handle that skew, both exact:

* *Bucketing.* When a key has at most one row per position, its rows are bucketed by time or line
  number. Buckets (slices) are processed independently, then only their boundary rows are combined.
* *Range partitioning.* When rows may be concentrated anywhere, Spark splits them into ranges of
  similar size, and each range is seeded with a one-row summary of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from daybook.operators.frames import union_sources
from daybook.session import checkpoint_to_shared_dir


def sqrt_bucket(counter_col: str) -> Column:
    """Bucket a counter from 1 to n so that both bucket count and bucket size grow as O(sqrt(n))."""
    return floor(sqrt(greatest(counter_col, lit(0))) / 8)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    slice_of: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row in any bucket, or null if none.

    The bucket expression ``slice_of`` must be non-decreasing in ``position``.
    """
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(position)
    previous_row = lag(struct(*columns))
    lagged = df.withColumn("_slice", slice_of).withColumns(
        {
            "previous": previous_row.over(bucket_window),
            "_is_last": lead(position).over(bucket_window).isNull(),
        }
    )
    is_first = col("previous").isNull()
    first_rows = (
        lagged.filter(is_first | col("_is_last"))
        .withColumn(
            "_previous_edge",
            previous_row.over(Window.partitionBy(*keys).orderBy(position)),
        )
        .filter(is_first)
        .select(*df.columns, col("_previous_edge").alias("previous"))
    )
    return (
        lagged.filter(~is_first).select(*df.columns, "previous").unionByName(first_rows)
    )


def _is_same_state(earlier: Column, later: Column) -> Column:
    return earlier.eqNullSafe(later)


def aggregate_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_of: Column,
    state: Column,
    measures: Mapping[str, Column] | None = None,
    continues: Callable[[Column, Column], Column] = _is_same_state,
) -> DataFrame:
    """Aggregate each run of consecutive rows within a key into one row (gaps and islands).

    A row extends the current run if ``continues(previous_state, current_state)`` is true, by default
    when the states are equal. The output has the keys, the first row's ``state``, ``run_start`` (the
    first position), ``next_run_start`` (null for a key's last run), ``row_count`` and the ``measures``.

    Each measure aggregates the column of the same name and may order by ``position``. It must be
    associative, because it is applied first within each bucket and then to merge the partial runs.
    """
    measures = measures or {}

    def merge_runs(partial_runs: DataFrame, can_extend: Column) -> DataFrame:
        bucket_window = Window.partitionBy(*keys, "_slice").orderBy("position")
        has_previous = lag("position").over(bucket_window).isNotNull()
        extends_run = (
            has_previous
            & can_extend
            & continues(lag("_last_state").over(bucket_window), col("state"))
        )
        flagged = partial_runs.withColumns(
            {
                "_starts": (~extends_run).cast("long"),
                "next_run_start": coalesce(
                    "next_run_start", lead("position").over(bucket_window)
                ),
            }
        )
        cumulative_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged.withColumn("_run", F.sum("_starts").over(cumulative_window))
            .groupBy(*keys, "_slice", "_run")
            .agg(
                min_by("state", "position").alias("state"),
                max_by("_last_state", "position").alias("_last_state"),
                F.min("position").alias("run_start"),
                max_by("next_run_start", "position").alias("next_run_start"),
                F.sum("row_count").alias("row_count"),
                *(measure.alias(name) for name, measure in measures.items()),
            )
        )

    single_row_runs = df.select(
        *keys,
        *measures,
        slice_of.alias("_slice"),
        state.alias("state"),
        state.alias("_last_state"),
        position.alias("position"),
        lit(None).alias("next_run_start"),
        lit(1).alias("row_count"),
    )
    partial_runs = merge_runs(single_row_runs, can_extend=lit(True))

    # Regroup each bucket's first and last runs by key; interior runs are complete and stay in their bucket.
    is_first_in_bucket = col("_run") == 1
    is_interior = ~is_first_in_bucket & col("next_run_start").isNotNull()
    regrouped = partial_runs.withColumn("_slice", when(is_interior, col("_slice")))
    runs = merge_runs(
        regrouped.withColumnRenamed("run_start", "position"),
        can_extend=is_first_in_bucket,
    )
    return runs.drop("_slice", "_run", "_last_state")


def _assign_range_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ascending ``order_by`` into roughly equal parts, adding the partition id as ``_range``.

    The result is checkpointed because the sampled range boundaries must not change between
    summarizing the ranges and scanning them, or after an executor is lost.
    """
    # The source partition id breaks ties, which also spreads many equal rows across ranges.
    return checkpoint_to_shared_dir(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(*order_by, "_range")
        .withColumn("_range", spark_partition_id())
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    return df.repartitionById(max(df.rdd.getNumPartitions(), 1), "_range")


def find_state_runs(
    df: DataFrame, keys: Sequence[str], position: Column, state: Column
) -> DataFrame:
    """Find runs of equal ``state`` like ``aggregate_consecutive_runs``, even when rows are clustered in time.

    Each range is joined to the last row before it and the first run after it. These summaries have one
    row per shuffle partition, which bounds the size of the global windows and the broadcasts.
    """
    partitioned = _assign_range_ids(
        df.select(
            struct(*keys).alias("key"), position.alias("position"), state.alias("state")
        ),
        ["key", "position"],
    )
    key_state = struct("key", "state")
    global_window = Window.orderBy("_range")
    range_window = Window.partitionBy("_range").orderBy("key", "position")
    last_row = max_by(key_state, struct("key", "position"))
    summaries = partitioned.groupBy("_range").agg(
        count("*").alias("size"), last_row.alias("end")
    )
    range_offsets = summaries.select(
        "_range",
        lag("end").over(global_window).alias("row_before"),
        (F.sum("size").over(global_window) - col("size")).alias("rows_before"),
        (F.sum("size").over(Window.partitionBy()) + 1).alias("beyond_all"),
    )
    numbered = (
        _repartition_by_range_id(partitioned)
        .join(broadcast(range_offsets), "_range")
        .withColumns(
            {
                "number": col("rows_before") + row_number().over(range_window),
                "previous": coalesce(lag(key_state).over(range_window), "row_before"),
            }
        )
    )
    run_starts = numbered.filter(~key_state.eqNullSafe(col("previous")))
    run_start = struct("number", "key", "position")
    first_starts = run_starts.groupBy("_range").agg(F.min(run_start).alias("first"))
    next_range_starts = first_starts.select(
        "_range", lead("first").over(global_window).alias("run_after")
    )
    next_start = coalesce(lead(run_start).over(range_window), "run_after")
    runs = run_starts.join(broadcast(next_range_starts), "_range").withColumn(
        "next", next_start
    )
    return runs.select(
        "key.*",
        "state",
        col("position").alias("run_start"),
        when(col("next.key") == col("key"), col("next.position")).alias(
            "next_run_start"
        ),
        (coalesce("next.number", "beyond_all") - col("number")).alias("row_count"),
    )


def running(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Compute global cumulative values by ascending ``order_by``, nulls first, including the current row.

    Each ``totals`` column is replaced by its running sum, and each ``latest`` column is forward-filled
    with its last non-null value.
    """
    partitioned = _assign_range_ids(df, order_by)
    sort_key = struct(*order_by)
    summaries = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in latest
        ),
    )
    aggs = {name: F.sum(name) for name in totals} | {
        name: last(name, ignorenulls=True) for name in latest
    }

    # There is one summary per shuffle partition, which bounds the size of this window and the broadcast.
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = summaries.select(
        "_range",
        struct(
            *(agg.over(preceding_window).alias(name) for name, agg in aggs.items())
        ).alias("_carried"),
    )
    range_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggregates = _repartition_by_range_id(partitioned).withColumns(
        {name: agg.over(range_window) for name, agg in aggs.items()}
    )
    zero = lit(0)
    return (
        local_aggregates.join(broadcast(prefix_aggregates), "_range")
        .withColumns(
            {
                name: coalesce(name, zero) + coalesce(f"_carried.{name}", zero)
                for name in totals
            }
            | {name: coalesce(name, f"_carried.{name}") for name in latest}
        )
        .drop("_range", "_carried")
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers as column ``name``, by ascending ``order_by`` with nulls last."""
    null_flags = {f"_{column}_is_null": col(column).isNull() for column in order_by}
    sort_cols = [column for pair in zip(null_flags, order_by) for column in pair]
    increments = df.withColumns({**null_flags, name: lit(1)})
    return running(increments, sort_cols, totals=[name]).drop(*null_flags)


def as_of_join(
    events: DataFrame,
    event_key: str,
    event_time: str,
    versions: DataFrame,
    version_key: str,
    version_time: str,
) -> DataFrame:
    """Add ``version``, a struct of the key's latest row in ``versions`` at or before the event time.

    Timestamp ties resolve to the greatest row, compared column by column. Null keys and timestamps
    never match. Events and versions are unioned and forward-filled to avoid a many-to-many join.
    """
    version_rows = versions.dropna(subset=[version_key, version_time]).select(
        col(version_key).alias("_key"),
        col(version_time).alias("_time"),
        lit(False).alias("_is_event"),
        struct("*").alias("version"),
    )
    event_rows = events.withColumns(
        {"_key": col(event_key), "_time": col(event_time), "_is_event": lit(True)}
    )
    filled = running(
        union_sources(event_rows, version_rows),
        ["_key", "_time", "_is_event", "version"],
        latest=["version"],
    )
    matched_version = when(col("version")[version_key] == col("_key"), col("version"))
    return filled.filter("_is_event").select(
        *events.columns, matched_version.alias("version")
    )
