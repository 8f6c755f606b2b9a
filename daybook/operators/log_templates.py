"""Log template mining to detect new message types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from daybook.functions.times import LOCAL_TIME_PATTERN, OFFSET_PATTERN, utc_day
from daybook.operators.keyed import with_group_aggregates
from daybook.operators.logs import ERROR_LEVEL, deduplicate_log_lines, build_log_events
from daybook.session import checkpoint_to_shared_dir

WILDCARD = "<*>"

# Always treated as variables: timestamps, values in key=value pairs, and tokens containing a digit.
_VARIABLE_PATTERN = rf"{LOCAL_TIME_PATTERN}{OFFSET_PATTERN}?|(?<==)[^\s;,]++|(?<![\w./-])[A-Za-z_./-]*+\d[\w./-]*+"


def normalize_message(message: Column) -> Column:
    """Mask known variable patterns and normalize whitespace across the entire message."""
    return trim(
        regexp_replace(
            regexp_replace(message, _VARIABLE_PATTERN, WILDCARD), r"\s+", " "
        )
    )


def generalise_shapes(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Derive a ``template`` for each distinct ``shape`` (normalized message) by masking variable tokens.

    A token is variable if at least ``min_variants`` shapes differ only at that position and share
    at least one literal token. To avoid pairwise comparison, each token is keyed by a hash of all
    other tokens and their positions, and shapes are counted per key.
    """
    tokenized = shapes.select(
        xxhash64("shape").alias("shape_id"), "shape", split("shape", " ").alias("words")
    )
    token_hashes = transform("words", lambda token, pos: xxhash64(pos, token))
    combined_hash = aggregate(
        token_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed = tokenized.select(
        "shape_id",
        "words",
        combined_hash.alias("all_words"),
        size(array_remove("words", WILDCARD)).alias("fixed_words"),
    )
    tokens = hashed.select(
        "shape_id",
        "all_words",
        "fixed_words",
        posexplode("words").alias("place", "word"),
    )
    token_contexts = tokens.filter(
        col("fixed_words") > (col("word") != WILDCARD).cast("int")
    ).select(
        "shape_id",
        "place",
        col("all_words").bitwiseXOR(xxhash64("place", "word")).alias("context"),
    )
    variable_positions = (
        with_group_aggregates(token_contexts, ["context"], variants=count("*"))
        .filter(col("variants") >= min_variants)
        .groupBy("shape_id")
        .agg(collect_list("place").alias("places"))
    )
    masked = transform(
        "words",
        lambda token, pos: when(array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    return tokenized.join(variable_positions, "shape_id", "left").select(
        "shape", array_join(masked, " ").alias("template")
    )


def learn_log_templates(lines: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return one row per day and template, with ``is_new`` marking the day a template first occurs.

    Each line is counted once, and unparsed lines use their raw text. Lines are aggregated by shape
    first, so a shape or template has at most one row per day in any join or window.
    """
    text = coalesce("message", "raw")
    daily_shapes = checkpoint_to_shared_dir(
        build_log_events(deduplicate_log_lines(lines))
        .groupBy(
            utc_day("event_time").alias("log_date"),
            normalize_message(text).alias("shape"),
        )
        .agg(
            count("*").alias("line_count"),
            count_if(col("log_level") == ERROR_LEVEL).alias("error_count"),
            F.min("event_time").alias("first_seen"),
            F.min(text).alias("example"),
        )
    )
    templates = generalise_shapes(daily_shapes.select("shape").distinct(), min_variants)
    daily_templates = (
        daily_shapes.join(templates, "shape")
        .groupBy("log_date", xxhash64("template").alias("template_id"), "template")
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "error_count")),
            *(F.min(name).alias(name) for name in ("first_seen", "example")),
        )
    )
    first_seen_date = F.min("log_date").over(Window.partitionBy("template"))
    return daily_templates.withColumn("is_new", col("log_date") == first_seen_date)
