"""Resample the sources of a corpus to target weights using systematic sampling.

Each document has an expected copy count of ``target / source size``. These counts are accumulated
within each source from one random offset, and a document is sampled once for each integer that it
makes the cumulative sum cross. Documents are sorted by size, so a source's sampled word count
differs from its target by less than its longest document.

Per-source sampling plans are also held in a DataFrame, so ``source`` can have high cardinality (e.g. crawl hosts).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daybook.llm.columns import (
    columns_except,
    create_literal_df,
    unique_column_name,
    text_or_empty,
    extract_words,
)
from daybook.llm.ranking import rank_rows
from daybook.operators.keyed import is_broadcastable
from daybook.operators.ordered import running
from daybook.session import checkpoint_to_shared_dir

# When the plans are too large to broadcast, each is replicated once per block of this many consecutive documents.
_ROWS_PER_PLAN = 1 << 14
# When estimating broadcast size, this many bytes of source name count as one extra row.
_NAME_BYTES_PER_ROW = 32
# Decimal sums don't depend on row order.
_WEIGHT_TYPE = "decimal(38, 18)"

# A weight for each source, or a function of the source and its zero-based index among the sorted sources.
Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]


def repeating_weights(*pattern: float) -> Weights:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last."""
    return lambda source, index: lit(list(map(float, pattern)))[index % len(pattern)]


def with_target_sizes(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add ``target``: the row's share, by ``weight``, of ``budget`` times the sum of ``source_size``.

    Each target is capped at ``max_repeats`` times its source's size. The excess is redistributed
    iteratively, with one aggregation of ``sources`` per pass, until no further source hits its cap.
    """
    size = col("source_size")
    weight = col("weight")
    total_words, min_weight = sources.agg(F.sum(size), F.min(weight)).first()
    if min(min_weight or 0, budget, max_repeats) < 0:
        raise ValueError("Weights, budget and repeats cannot be negative")
    cap = size * float(max_repeats)
    allocation = lit(0.0)
    prev_capped_count = -1
    while True:
        is_capped = allocation > cap
        capped_count, capped_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight.cast(_WEIGHT_TYPE))),
        ).first()
        if capped_count <= prev_capped_count or not remaining_weight:
            return sources.withColumn("target", least(allocation, cap))
        remaining_words = budget * total_words - max_repeats * (capped_words or 0)
        allocation = weight * float(remaining_words) / float(remaining_weight)
        prev_capped_count = capped_count


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` (in words) and ``copies``, and the ``source_size`` and ``target`` of its ``source``.

    ``budget`` times the corpus word count is allocated by ``weights``, a mapping or an expression such
    as ``repeating_weights``. Each target is capped at ``max_repeats`` times the source's word count.
    The plan depends only on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. A source with no weight or no words gets no copies. Null and
    empty texts have size 0, and long texts are not truncated. Duplicate rows and rows with a null id
    are sampled individually; a hash breaks ties in size. Empty input gives an empty result.
    """
    is_null_col, name_col, rank_col, plan_col = (
        unique_column_name(docs, base_name)
        for base_name in ("unnamed", "name", "rank", "plan")
    )
    keyed = docs.withColumns(
        {
            is_null_col: col("source").isNull(),
            name_col: text_or_empty("source"),
            "size": F.size(extract_words(text_or_empty())).cast("long"),
        }
    )
    ranked, counts = rank_rows(
        keyed,
        [is_null_col, name_col, "size"],
        xxhash64(lit(seed), "doc_id", "text"),
        rank_col,
    )
    totals = counts.groupBy(
        col(is_null_col).alias("unnamed"), col(name_col).alias("name")
    ).agg(
        F.sum("row_count").alias("rows"),
        F.sum(col("row_count") * col("size")).alias("source_size"),
    )
    sources = with_target_sizes(
        checkpoint_to_shared_dir(_with_source_weights(totals, weights)),
        budget,
        max_repeats,
    )
    offset = pmod(xxhash64(lit(seed), "unnamed", "name"), lit(2**32)) / 2**32
    plans = sources.select(
        col("unnamed").alias(is_null_col),
        col("name").alias(name_col),
        struct(
            "source_size", "target", "first_rank", "rows", offset.alias("offset")
        ).alias(plan_col),
    )

    plan = col(plan_col)
    expected_copies = coalesce(
        try_divide(plan["target"], plan["source_size"]), lit(0.0)
    )
    rank_in_source = col(rank_col) - plan["first_rank"]
    copies = floor(plan["offset"] + (rank_in_source + 1) * expected_copies) - floor(
        plan["offset"] + rank_in_source * expected_copies
    )
    return _join_plans(ranked, plans, col(rank_col)).select(
        *columns_except(docs, "size", "source_size", "target", "copies"),
        "size",
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        least(copies, ceil(expected_copies)).cast("int").alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        struct(*columns_except(docs, "text")).alias("others"),
    )
    planned = plan_mix(packed, weights, budget, max_repeats, seed)
    repeated = planned.select("text", "others", explode(array_repeat(lit(0), "copies")))
    return repeated.select("text", "others.*").select(*columns_except(docs))


def _with_source_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight`` and ``first_rank``, the global rank of its first document."""
    increments = totals.withColumns({"place": lit(1), "first_rank": col("rows")})
    sources = running(
        increments, ["unnamed", "name"], totals=["place", "first_rank"]
    ).withColumns(
        {
            "source": when(~col("unnamed"), col("name")),
            "first_rank": col("first_rank") - col("rows"),
        }
    )
    if callable(weights):
        sources = sources.withColumn("weight", weights(col("source"), col("place") - 1))
    else:
        weight_rows = [
            {"listed": source, "weight": weight} for source, weight in weights.items()
        ]
        weight_lookup = create_literal_df(
            totals.sparkSession, weight_rows, "listed: string, weight: double"
        )
        sources = sources.join(
            weight_lookup, col("source").eqNullSafe(col("listed")), "left"
        )
    return sources.withColumn(
        "weight", coalesce(col("weight").cast("double"), lit(0.0))
    )


def _join_plans(ranked: DataFrame, plans: DataFrame, rank: Column) -> DataFrame:
    """Join each row to its source's plan. Broadcast the plans if small, else salt by rank block to handle skew."""
    is_null_col, name_col, plan_col = plans.columns
    (weighted_row_count,) = plans.agg(
        F.sum(1 + octet_length(name_col) / _NAME_BYTES_PER_ROW)
    ).first()
    if is_broadcastable(weighted_row_count or 0):
        return ranked.join(broadcast(plans), [is_null_col, name_col])

    def get_block_id(row_rank: Column) -> Column:
        return call_function("div", row_rank, lit(_ROWS_PER_PLAN))

    block_col = unique_column_name(ranked, "block")
    first_rank = col(plan_col)["first_rank"]
    replicated_plans = plans.withColumn(
        block_col,
        explode(
            sequence(
                get_block_id(first_rank),
                get_block_id(first_rank + col(plan_col)["rows"] - 1),
            )
        ),
    )
    return ranked.withColumn(block_col, get_block_id(rank)).join(
        replicated_plans.hint("merge"), [is_null_col, name_col, block_col]
    )
