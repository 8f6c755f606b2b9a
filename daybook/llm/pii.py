"""Detect and redact PII with boosted trees over candidate spans, using only Spark built-in functions.

High-recall generators produce overlapping candidate spans (``pii_candidates``). Well-formed email
addresses, IPv4 addresses, card numbers and international phone numbers are *certain* and always accepted.
Every other candidate is scored by boosted trees on its format and context. Scores are calibrated on
a holdout set, which is also used to select a threshold for each kind. The trees compile to one Spark
expression, so a corpus is redacted in a single scan, without a shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    desc,
    encode,
    exists,
    exp,
    get,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from daybook.llm import boosting
from daybook.llm.columns import (
    evaluate_once,
    create_literal_df,
    prefix_scan,
    text_or_empty,
)
from daybook.llm.pii_candidates import FEATURE_COUNT, KINDS, find_candidate_spans
from daybook.llm.pii_examples import generate_annotated_examples
from daybook.operators.frames import with_column_computed_once

_HOLDOUT_FOLDS = 4
_THRESHOLDS = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their Platt scaling parameters, and a probability threshold for each of ``KINDS``."""

    trees: Sequence[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Sequence[float]

    def probability(self, features: Column) -> Column:
        return 1 / (
            1
            + exp(
                -self.slope * boosting.margin_column(self.trees, features)
                - self.intercept
            )
        )


def builtin_examples(spark: SparkSession) -> DataFrame:
    """Return synthetic training examples in the schema that ``fit_span_model`` expects."""
    schema = "text: string, spans: array<struct<kind: string, start: int, end: int>>"
    return create_literal_df(spark, list(generate_annotated_examples()), schema)


def fit_span_model(
    annotated: DataFrame, false_negative_cost: float = 2.0, max_patterns: int = 200_000
) -> SpanModel:
    """Train a model on texts whose ``spans`` label all their PII by ``kind``, ``start`` and ``end``.

    Spark counts the positive and negative candidates for each feature pattern, and the trees are
    fitted on the ``max_patterns`` most frequent. Each kind's threshold minimises the holdout cost, where
    a false negative counts as ``false_negative_cost`` false positives. Without examples, the model
    detects only ``is_certain`` spans.
    """
    candidates = annotated.select(
        (pmod(xxhash64("text"), lit(_HOLDOUT_FOLDS)) == 0).alias("held_out"),
        "spans",
        inline(find_candidate_spans(text_or_empty())),
    )
    kind = lit(list(KINDS))[col("kind")]
    start = col("start")
    end = col("end")
    is_positive = exists(
        "spans",
        lambda span: (span["kind"] == kind)
        & (span["start"] == start)
        & (span["end"] == end),
    )
    pattern_counts = (
        candidates.filter(~col("is_certain"))
        .groupBy("held_out", "kind", "features")
        .agg(count_if(is_positive).alias("positives"), count("*").alias("total"))
        .orderBy(desc("total"), "features", "held_out")
        .limit(max_patterns)
        .collect()
    )
    if not any(row.positives for row in pattern_counts):
        return SpanModel([], 1.0, 0.0, [1.0] * len(KINDS))
    trees = boosting.fit_trees(
        _to_feature_patterns([row for row in pattern_counts if not row.held_out])
    )

    holdout = _to_feature_patterns([row for row in pattern_counts if row.held_out])
    kinds = np.array([row.kind for row in pattern_counts if row.held_out])
    margins = boosting.predict_margins(trees, holdout.features)
    slope, intercept = boosting.fit_platt_scaling(margins, holdout)
    probabilities = 1 / (1 + np.exp(-slope * margins - intercept))

    def select_threshold(kind_index: int) -> float:
        def compute_cost(threshold: float) -> tuple[float, float]:
            costs = np.where(
                probabilities >= threshold,
                holdout.totals - holdout.positives,
                false_negative_cost * holdout.positives,
            )
            return costs[kinds == kind_index].sum(), abs(
                threshold - 1 / (1 + false_negative_cost)
            )

        return float(min(_THRESHOLDS, key=compute_cost))

    return SpanModel(
        trees,
        slope,
        intercept,
        [select_threshold(kind_index) for kind_index in range(len(KINDS))],
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end``, ``is_certain`` and ``probability`` of each PII match.

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by start, then by ``KINDS``, and
    may overlap, but a model-predicted span is never nested in another. Null or empty text has no spans,
    and long text is not truncated. Rows are processed independently, so empty input returns an empty result.
    """
    return with_column_computed_once(
        docs, "spans", _detect_spans(text_or_empty(), model)
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null,
    and all other text and columns are unchanged.
    """
    text = col("text").cast("string")

    def replace_spans(spans: Column, max_ends: Column, utf32_text: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(
                    _substring_utf32(utf32_text, previous_end, span["start"]),
                    placeholder,
                ),
            )

        trailing_text = substr(text, array_max(max_ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    def redact_text(spans: Column) -> Column:
        def redact_utf32(utf32_text: Column) -> Column:
            return evaluate_once(
                _running_max_ends(spans),
                lambda max_ends: replace_spans(spans, max_ends, utf32_text),
            )

        return when(
            size(spans) > 0, evaluate_once(encode(text, "UTF-32"), redact_utf32)
        ).otherwise(text)

    return docs.withColumn(
        "text", evaluate_once(_detect_spans(text_or_empty(), model), redact_text)
    )


def _substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 text, whose fixed width avoids the scan from the start that UTF-8 needs."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
    return decode(
        concat(
            lit(codecs.BOM_UTF32_BE),
            utf32_text.substr(4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def _to_feature_patterns(rows: Sequence[Row]) -> boosting.FeaturePatterns:
    features = np.array([row.features for row in rows], np.int64).reshape(
        -1, FEATURE_COUNT
    )
    return boosting.FeaturePatterns(
        features,
        np.array([row.positives for row in rows]),
        np.array([row.total for row in rows]),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the inclusive running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        """Return a scored struct whose leading fields sort a span before any span it contains."""
        probability = when(candidate["is_certain"], 1.0).otherwise(
            model.probability(candidate["features"])
        )
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("longest_first"),
            (~candidate["is_certain"]).alias("is_chosen"),
            candidate["kind"].alias("kind"),
            candidate["end"].alias("end"),
            probability.alias("probability"),
        )

    def drop_nested_predictions(spans: Column) -> Column:
        def should_keep(span: Column, index: Column, max_ends: Column) -> Column:
            return ~span["is_chosen"] | (
                span["end"] > coalesce(get(max_ends, index - 1), lit(0))
            )

        return evaluate_once(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, index: should_keep(span, index, max_ends)
            ),
        )

    def with_sort_key(span: Column) -> Column:
        output_span = struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (~span["is_chosen"]).alias("is_certain"),
            span["probability"].alias("probability"),
        )
        return struct(
            span["start"].alias("start"),
            span["kind"].alias("kind"),
            output_span.alias("found"),
        )

    thresholds = lit(list(model.thresholds))
    scored_spans = transform(find_candidate_spans(text), score_candidate)
    accepted_spans = F.filter(
        scored_spans, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    return sort_array(
        transform(
            evaluate_once(sort_array(accepted_spans), drop_nested_predictions),
            with_sort_key,
        )
    )["found"]
