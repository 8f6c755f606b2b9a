"""Time series operators for metric samples: series keys, labels, resampling and counters.

Samples have ``metric``, ``labels``, ``ts`` and ``value``. A series is a metric with its labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    regexp_replace,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from daybook.functions.amounts import is_finite
from daybook.functions.labels import label, label_pairs, upsert_labels, sorted_labels
from daybook.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_div,
    period_start,
    seconds_between,
)
from daybook.operators.frames import all_of, any_of
from daybook.operators.ordered import with_previous_row

SCRAPE_INTERVAL = 15 * SECOND
LOOKBACK = 5 * MINUTE
DASHBOARD_RANGE = 6 * HOUR

# ``labels_hash`` is fast to sort and disambiguates label sets that serialize identically when a value has a comma.
SERIES_KEY = ("labels_hash", "metric", "label_set")

# Each series is split into time buckets of this length, so no single task sorts its full history.
BUCKET_DURATION = 30 * MINUTE


class RelabelRule(NamedTuple):
    """Rule that sets ``target`` on samples of ``job`` whose ``source`` label fully matches ``pattern``."""

    job: str
    target: str
    pattern: str
    source: str = "instance"
    replacement: str = "$1"


# How each scrape job derives a label from its target's address.
SCRAPE_RELABEL_RULES = (
    RelabelRule("etl-nodes", "instance", r"(.*):\d+"),
    RelabelRule("etl-services", "service", r"(.*?):?"),
    RelabelRule("etl-processes", "job", r"(.*):\d+"),
)

# The labels that identify this installation on outbound samples.
DEFAULT_LABELS = {"environment": "production", "team": "data_engineering"}


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced steps from ``start`` to ``end``. A sample is stale once its age reaches ``lookback``."""

    start: datetime
    end: datetime
    step: timedelta = SCRAPE_INTERVAL
    lookback: timedelta = LOOKBACK

    @classmethod
    def ending(cls, end: datetime, length: timedelta = DASHBOARD_RANGE) -> TimeGrid:
        return cls(end - length, end)


class SeriesSelector:
    """Matches samples by metric name and labels. Each label takes one value or a list of allowed values."""

    def __init__(self, *metrics: str, **labels: str | list[str]):
        self.metrics = metrics
        self.labels = labels

    def matches(self) -> Column:
        label_predicates = (
            label(name).isin(allowed) for name, allowed in self.labels.items()
        )
        return all_of([col("metric").isin(*self.metrics), *label_predicates])


def select_samples(samples: DataFrame, *selectors: SeriesSelector) -> DataFrame:
    """Return samples matching any selector. Metric names are filtered separately for predicate pushdown."""
    metrics = sorted({metric for selector in selectors for metric in selector.metrics})
    return samples.filter(
        col("metric").isin(metrics)
        & any_of(selector.matches() for selector in selectors)
    )


def with_series_key(samples: DataFrame) -> DataFrame:
    """Add the ``SERIES_KEY`` columns, which are independent of label order."""
    with_pairs = samples.withColumn("_pairs", sorted_labels()).withColumn(
        "_pairs", label_pairs("_pairs")
    )
    key_columns = {
        "labels_hash": xxhash64("_pairs"),
        "label_set": array_join("_pairs", ","),
    }
    return with_pairs.withColumns(key_columns).drop("_pairs")


def deduplicate_samples(samples: DataFrame, **attributes: Column) -> DataFrame:
    """Return the maximum finite ``value`` per series and ``ts``, along with the series' ``attributes``."""
    finite_samples = with_series_key(samples.filter(is_finite(col("value"))))
    attribute_columns = (
        attribute.alias(name) for name, attribute in attributes.items()
    )
    return finite_samples.groupBy(*SERIES_KEY, *attribute_columns, "ts").agg(
        F.max("value").alias("value")
    )


def with_previous_point(
    points: DataFrame, columns: Sequence[str] = ("ts", "value")
) -> DataFrame:
    """Add ``previous``, the preceding point in the series, with no lookback limit."""
    return with_previous_row(
        points, SERIES_KEY, "ts", period_start("ts", BUCKET_DURATION), columns
    )


def resample_series(
    samples: DataFrame, grid: TimeGrid, **attributes: Column
) -> DataFrame:
    """Return each series' latest point within the lookback at each ``step_time``, omitting steps with none.

    ``previous`` is the preceding point, if it is also within the lookback. Each point is exploded into
    the steps it covers, which avoids a join with the grid. The grid is processed in time slices, and a
    point near the end of one slice is replicated into the next.
    """
    step_micros = grid.step // MICROSECOND
    steps_per_slice = max(BUCKET_DURATION // grid.step, 1)
    start_micros = unix_micros(lit(grid.start))

    ts = col("ts")
    in_range = (ts > lit(grid.start - grid.lookback)) & (ts <= lit(grid.end))
    offset_before_ts = unix_micros(ts) - start_micros - 1
    step_bounds = {
        "first_step": greatest(floor_div(offset_before_ts, step_micros) + 1, lit(0)),
        "last_step": least(
            floor_div(offset_before_ts + grid.lookback // MICROSECOND, step_micros),
            lit((grid.end - grid.start) // grid.step),
        ),
    }
    first_step = col("first_step")
    last_step = col("last_step")
    points = (
        deduplicate_samples(samples.filter(in_range), **attributes)
        .withColumns(step_bounds)
        .filter(first_step <= last_step)
    )
    slices = sequence(
        floor_div(first_step, steps_per_slice), floor_div(last_step, steps_per_slice)
    )

    window = Window.partitionBy(*SERIES_KEY, "slice").orderBy("ts")
    slice_start = col("slice") * steps_per_slice
    step_ranges = points.withColumn("slice", explode(slices)).withColumns(
        {
            "previous": lag(struct("ts", "value")).over(window),
            "previous_last_step": lag(last_step).over(window),
            "from_step": greatest(first_step, slice_start),
            "to_step": least(
                last_step,
                lead(first_step).over(window) - 1,
                slice_start + (steps_per_slice - 1),
            ),
        }
    )
    steps = step_ranges.filter("from_step <= to_step").withColumn(
        "step", explode(sequence("from_step", "to_step"))
    )
    return steps.select(
        *SERIES_KEY,
        *attributes,
        timestamp_micros(start_micros + col("step") * step_micros).alias("step_time"),
        "ts",
        "value",
        when(col("step") <= col("previous_last_step"), col("previous")).alias(
            "previous"
        ),
    )


def is_reset() -> Column:
    """Return whether a counter decreased since the ``previous`` point, as happens on a process restart."""
    return col("value") < col("previous.value")


def counter_increase() -> Column:
    """Return the counter increase since the ``previous`` point, counting from zero after a reset."""
    return when(is_reset(), col("value")).otherwise(
        col("value") - col("previous.value")
    )


def counter_rate() -> Column:
    """Return the per-second increase since the ``previous`` point, or null if there is no such point."""
    return counter_increase() / seconds_between("previous.ts", "ts")


def get_label_values(
    samples: DataFrame, lookups: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the distinct values for each ``(metric, label name)`` lookup in a single scan."""
    label_names = array(
        *(when(col("metric") == metric, name) for metric, name in lookups)
    )
    matching_samples = samples.filter(
        col("metric").isin([metric for metric, _ in lookups])
    )
    values = matching_samples.withColumn("label_name", explode(label_names)).select(
        "metric", "label_name", label(col("label_name")).alias("label_value")
    )
    return values.dropna(subset=["label_value"]).distinct()


def relabel(
    samples: DataFrame, rules: Sequence[RelabelRule] = SCRAPE_RELABEL_RULES
) -> DataFrame:
    """Apply the first rule that matches each sample's input labels. Unmatched samples are unchanged."""

    def derive_label(rule: RelabelRule) -> Column:
        source = label(rule.source)
        anchored_pattern = rf"(?s)\A(?:{rule.pattern})\z"
        value = regexp_replace(source, anchored_pattern, rule.replacement)
        is_match = (label("job") == rule.job) & source.rlike(anchored_pattern)
        return when(
            is_match, struct(lit(rule.target).alias("name"), value.alias("value"))
        )

    update = col("_setting")
    new_labels = when(update.isNull(), col("labels")).otherwise(
        upsert_labels((update["name"], update["value"]))
    )
    with_update = samples.withColumn("_setting", coalesce(*map(derive_label, rules)))
    return with_update.withColumn("labels", new_labels).drop("_setting")


def add_default_labels(
    samples: DataFrame, defaults: Mapping[str, str] = DEFAULT_LABELS
) -> DataFrame:
    """Fill in missing labels from ``defaults``. Existing values take precedence."""
    updates = (
        (lit(name), coalesce(label(name), lit(value)))
        for name, value in defaults.items()
    )
    return samples.withColumn("labels", upsert_labels(*updates))
