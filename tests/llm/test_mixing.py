"""Tests for source mixing: weighted target allocation with a repeat cap, and systematic sampling."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.llm import mixing
from daybook.llm.columns import create_literal_df
from daybook.llm.mixing import (
    mix_sources,
    plan_mix,
    repeating_weights,
    with_target_sizes,
)
from daybook.operators import keyed
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    records,
    with_conflicting_columns,
    words,
)


def reference_capped_targets(sizes, weights, budget, max_repeats):
    """Allocate capped targets sequentially using exact fractions, in ascending order of size-to-weight ratio."""
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(weights)
    targets = {}
    for index in sorted(
        range(len(sizes)), key=lambda index: sizes[index] / weights[index]
    ):
        targets[index] = min(
            remaining_words * weights[index] / remaining_weight,
            max_repeats * sizes[index],
        )
        remaining_words = remaining_words - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return [float(targets[index]) for index in range(len(sizes))]


def compute_targets(spark, sizes, weights, **limits):
    rows = [
        {"place": index, "source_size": size, "weight": weights[index]}
        for index, size in enumerate(sizes)
    ]
    sources = create_literal_df(
        spark, rows, "place: int, source_size: long, weight: double"
    )
    return [
        row.target for row in sorted(with_target_sizes(sources, **limits).collect())
    ]


def test_redistributes_excess_budget_from_capped_sources(spark):
    assert compute_targets(
        spark, [10, 100, 890], [3, 1, 2], budget=1.5, max_repeats=2
    ) == [20, 200, 1280]
    assert compute_targets(
        spark, [0, 300, 300], [3, 1, 2], budget=1, max_repeats=2
    ) == [0, 200, 400]
    assert compute_targets(spark, [10, 10], [1, 0], budget=5, max_repeats=2) == [20, 0]


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        compute_targets(spark, [10, 10], [2, -1], budget=1, max_repeats=2)


def test_shuffle_fallback_matches_broadcast_result_and_splits_skewed_source(
    spark, many_tasks, monkeypatch
):
    docs = spark.range(9_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 41)) AS text",
        "if(id % 3 = 0, NULL, string(id div 4)) AS source",
    )
    broadcast = records(
        plan_mix(docs, repeating_weights(3, 1, 2), 1.5).orderBy("doc_id")
    )
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 100)
    monkeypatch.setattr(mixing, "_ROWS_PER_PLAN", 20)
    shuffled = records(
        plan_mix(docs, repeating_weights(3, 1, 2), 1.5).withColumn(
            "task", spark_partition_id()
        )
    )

    hot_key_rows_per_task = Counter(
        row["task"] for row in shuffled if row["source"] is None
    )
    assert max(hot_key_rows_per_task.values()) < hot_key_rows_per_task.total() / 3
    assert [
        row | {"task": 0} for row in sorted(shuffled, key=lambda row: row["doc_id"])
    ] == [row | {"task": 0} for row in broadcast]
    sources = sorted(
        {
            (row["source"] is None, row["source"], row["source_size"], row["target"])
            for row in shuffled
        }
    )
    _, _, sizes, targets = zip(*sources)
    assert list(targets) == reference_capped_targets(
        sizes, ([3, 1, 2] * len(sizes))[: len(sizes)], 1.5, 2
    )


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = Random(5)
    sources = ["hot"] * 6 + ["", "B", "a", "é"]
    sizes = (int(rng.lognormvariate(7, 1)) for _ in range(500))
    rows = [
        (doc_id, "w " * size, None, rng.choice(sources))
        for doc_id, size in enumerate(sizes)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (-9, "", None, "wordless")]),
        "size",
        "target",
    )
    plan, repartitioned_plan = (
        records(plan_mix(df, repeating_weights(3, 1, 2), 1.5))
        for df in (docs, docs.repartition(5))
    )

    assert Counter(map(str, plan)) == Counter(map(str, repartitioned_plan))
    assert len(plan) == len(rows) + len(EDGE_CASE_ROWS) + 1
    assert all(
        row["size"] == len(words(row["text"])) and 0 <= row["copies"] <= 2
        for row in plan
    )
    assert_columns_preserved(plan)
    groups = [
        [row for row in plan if row["source"] == name]
        for name in ("", "B", "a", "hot", "wordless", "é", None)
    ]
    totals = [sum(row["size"] for row in group) for group in groups]
    for group, total, target in zip(
        groups, totals, reference_capped_targets(totals, [3, 1, 2, 3, 1, 2, 3], 1.5, 2)
    ):
        assert {(row["source_size"], row["target"]) for row in group} == {
            (total, target)
        }
        sampled_size = sum(row["size"] * row["copies"] for row in group)
        assert sampled_size == pytest.approx(
            target, abs=max(row["size"] for row in group)
        )


def test_emits_one_full_row_per_copy(spark):
    rows = [(doc_id, "equal size", "en", "abc"[doc_id % 3]) for doc_id in range(120)]
    docs = with_conflicting_columns(documents(spark, rows), "copies")
    mixed = records(mix_sources(docs, {"a": 1, "b": 5}, max_repeats=3))
    assert Counter(row["source"] for row in mixed) == {"a": 20, "b": 100}
    assert set(
        Counter(row["doc_id"] for row in mixed if row["source"] == "b").values()
    ) == {2, 3}
    assert list(mixed[0]) == docs.columns and mixed[0]["copies"] == "mine"


def test_empty_input_returns_no_rows(spark):
    assert records(mix_sources(documents(spark, []), {"a": 1})) == []
