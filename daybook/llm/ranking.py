"""Global row numbering that shuffles wide rows only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, shiftright

from daybook.llm.columns import unique_column_name
from daybook.operators.ordered import running
from daybook.session import checkpoint_to_shared_dir

# Rows with equal keys are salted into 2 ** CELL_BITS buckets, so a hot key is not sorted by a single task.
CELL_BITS = 12


def rank_rows(
    df: DataFrame, order_cols: Sequence[str], tie_hash: Column, rank_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign zero-based row numbers ordered by the non-null ``order_cols``, breaking ties by a 64-bit hash.

    The prefix sum runs only over bucket counts; each row's rank is its bucket's offset plus its position
    in the bucket. The input is read twice and must be deterministic.

    Returns the input with ``rank_col`` added, and the ``row_count`` of each distinct key.
    """
    tie_col, bucket_col, offset_col = (
        unique_column_name(df, prefix) for prefix in ("tie", "cell", "before")
    )
    keys = [*order_cols, bucket_col]
    bucketed = df.withColumn(tie_col, tie_hash).withColumn(
        bucket_col, shiftright(tie_col, 64 - CELL_BITS)
    )
    counts = checkpoint_to_shared_dir(
        bucketed.groupBy(*keys).agg(count("*").alias("row_count"))
    )
    cumulative_counts = running(
        counts.withColumn(offset_col, col("row_count")), keys, totals=[offset_col]
    )
    offsets = cumulative_counts.select(
        *keys, (col(offset_col) - col("row_count")).alias(offset_col)
    )
    position = row_number().over(Window.partitionBy(*keys).orderBy(tie_col)) - 1
    ranked = (
        bucketed.join(offsets, keys)
        .withColumn(rank_col, col(offset_col) + position)
        .drop(tie_col, bucket_col, offset_col)
    )
    return ranked, counts.groupBy(*order_cols).agg(
        F.sum("row_count").alias("row_count")
    )
