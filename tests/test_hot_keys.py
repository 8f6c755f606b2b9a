"""Tests that operators that split hot keys match a sequential reference regardless of partition boundaries."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id

from daybook.operators import keyed
from daybook.operators.alerts import alert_episodes
from daybook.operators.components import connected_components
from daybook.operators.ordered import (
    as_of_join,
    aggregate_consecutive_runs,
    add_global_row_number,
    find_state_runs,
    with_previous_row,
)
from daybook.operators.raw_reports import build_customer_history
from daybook.schemas import CUSTOMER, LONG, build_schema
from tests.helpers import (
    MULTI_TASK_CONF,
    assert_rows_equal,
    frame,
    logged_tasks,
    get_query_plan,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

POINT_SCHEMA = build_schema(key=LONG, at=LONG, value=LONG)


def make_points_df(spark, points):
    return frame(
        spark, POINT_SCHEMA, (dict(zip(POINT_SCHEMA.names, point)) for point in points)
    ).repartition(4)


def make_timelines():
    rng = random.Random(1)
    return {
        key: [
            (ts, rng.choice([0, 0, 0, 0, 1, None]))
            for ts in sorted(rng.sample(range(-300, 300), size))
        ]
        for key, size in ((7, 400), (None, 40), (1, 1), (2, 5))
    }


def make_timelines_df(spark):
    return make_points_df(
        spark,
        [(key, *point) for key, points in make_timelines().items() for point in points],
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_with_previous_row_crosses_bucket_boundaries(spark, width):
    lagged_df = with_previous_row(
        make_timelines_df(spark), ["key"], "at", floor(col("at") / width), ["at"]
    )
    expected = [
        (key, ts, points[index - 1][0] if index else None)
        for key, points in make_timelines().items()
        for index, (ts, _) in enumerate(points)
    ]
    assert_rows_equal(
        lagged_df.select("key", "at", col("previous.at").alias("previous_at")), expected
    )


@pytest.mark.parametrize("width", [1, 7, 40, 10_000])
def test_aggregate_consecutive_runs_merges_runs_across_buckets(spark, width):
    expected = []
    for key, points in make_timelines().items():
        runs = [
            (state, [ts for ts, _ in run])
            for state, run in groupby(points, lambda point: point[1])
        ]
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        expected += [
            (key, state, run[0], end, len(run), sum(run))
            for (state, run), end in zip(runs, next_starts)
        ]

    df = make_timelines_df(spark).withColumn("total", col("at"))
    runs = aggregate_consecutive_runs(
        df,
        ["key"],
        col("at"),
        floor(col("at") / width),
        col("value"),
        {"total": F.sum("total")},
    )
    assert_rows_equal(runs, expected)


def test_find_state_runs_merges_runs_across_range_partitions(spark):
    long_run_df = make_points_df(
        spark, [(5, ts, int(ts == 2_000)) for ts in range(2_002)]
    )
    df = make_timelines_df(spark).union(long_run_df)
    single_bucket_df = aggregate_consecutive_runs(
        df, ["key"], col("at"), lit(0), col("value")
    )
    assert_rows_equal(
        find_state_runs(df, ["key"], col("at"), col("value")), single_bucket_df
    )


def history_with_a_hot_account(numbers):
    versions_df = numbers.selectExpr(
        "if(id % 3 = 0, 7, id div 6) AS id",
        "timestamp_seconds(id * 20) AS updated_at",
        "hash(id) % 2000D AS value",
    )
    return build_customer_history(versions_df.to(CUSTOMER))


def episodes_with_a_hot_host(numbers):
    alerts_df = numbers.selectExpr(
        "'Down' AS alertname",
        "'warning' AS severity",
        "string(if(id % 3 = 0, 7, id div 6)) AS instance",
        "if(hash(id) > 0, 'firing', 'resolved') AS status",
        "timestamp_seconds(id * 20) AS received_at",
    )
    return alert_episodes(alerts_df)


@pytest.mark.parametrize(
    ("report", "partitions"),
    [
        (history_with_a_hot_account, 200),
        (episodes_with_a_hot_host, 200),
        pytest.param(history_with_a_hot_account, 2_000, marks=pytest.mark.slow),
    ],
)
def test_hot_key_in_timeline_does_not_cause_shuffle_skew(
    spark, tmp_path, report, partitions
):
    session = spark.newSession()
    for setting in {
        **MULTI_TASK_CONF,
        "spark.sql.shuffle.partitions": partitions,
    }.items():
        session.conf.set(*setting)
    with logged_tasks(session, tmp_path / "log") as stages:
        report(session.range(60_000, numPartitions=4)).write.format("noop").save(
            mode="append"
        )
    records_read = [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
        for tasks in stages.values()
    ]
    assert max(map(sum, records_read)) == 60_000
    for rows_per_task in records_read:
        # A single-task stage reads one summary row per range partition.
        assert max(rows_per_task) <= (
            partitions if len(rows_per_task) == 1 else 4 * max(median(rows_per_task), 3)
        )


def test_as_of_join_matches_latest_version_at_or_before_event(spark):
    rng = random.Random(2)

    def make_point():
        return (
            rng.choice([7, 7, 7, 1, 2, 3, None]),
            rng.choice([None, *range(25)]),
            rng.randrange(3),
        )

    events = [make_point() for _ in range(300)] + [(7, 30, 0)] * 600
    versions = [make_point() for _ in range(40)]
    expected = []
    for key, ts, value in events:
        candidates = [
            v
            for v in versions
            if None not in (key, ts, v[1]) and v[0] == key and v[1] <= ts
        ]
        expected.append(
            (
                key,
                ts,
                value,
                dict(zip(POINT_SCHEMA.names, max(candidates))) if candidates else None,
            )
        )
    assert_rows_equal(
        as_of_join(
            make_points_df(spark, events),
            "key",
            "at",
            make_points_df(spark, versions),
            "key",
            "at",
        ),
        expected,
    )


def test_global_row_number_follows_sort_order_and_spreads_ties_across_partitions(spark):
    values = [5] * 4000 + list(range(1000)) + [None] * 50
    numbered_df = add_global_row_number(
        make_points_df(spark, [(0, 0, value) for value in values]), ["value"], "n"
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert_rows_equal(numbered_df.select("n", "value"), enumerate(sorted_values, 1))
    assert max_partition_fraction(numbered_df.filter("n > 0")) < 0.45


def test_group_aggregates_are_correct_for_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_GROUP_ROWS", 10)
    monkeypatch.setattr(keyed, "MAX_HOT_GROUPS", 3)
    keys = [7] * 3000 + [None] * 500 + [1, 2, 3] * 50 + list(range(100, 400))
    group_sizes = Counter(keys)
    df = make_points_df(spark, [(key, ts, None) for ts, key in enumerate(keys)])
    result_df = keyed.with_group_aggregates(
        df, ["key"], size=count("*"), least=F.min("value")
    )
    assert_rows_equal(
        result_df,
        [(key, ts, None, group_sizes[key], None) for ts, key in enumerate(keys)],
    )
    assert max_partition_fraction(result_df.filter("size > 0")) < 0.3


@pytest.mark.parametrize("limit", [2, 100])
def test_keys_are_broadcast_only_up_to_the_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", limit)
    existing_df = make_points_df(spark, [(1, None, 5), (2, 0, 0), (3, 0, 0)])
    incoming_df = make_points_df(
        spark, [(1, None, 5), (1, 5, None), (1, 5, None), (4, 0, 0)]
    )
    matched_df, unmatched_df = keyed.split_by_ids(
        existing_df, incoming_df.select("key")
    )
    new_df = keyed.find_new_rows(incoming_df, 4, existing_df)
    assert_rows_equal(matched_df, [(1, None, 5)])
    assert_rows_equal(unmatched_df, [(2, 0, 0), (3, 0, 0)])
    assert_rows_equal(new_df, [(1, 5, None), (4, 0, 0)])
    assert {
        "BroadcastExchange" in get_query_plan(df)
        for df in (matched_df, unmatched_df, new_df)
    } == {limit >= 4}


def test_connected_components_on_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(-100, 100), range(-99, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**62, leaf) for leaf in range(2000, 4000)),
        *((rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(160)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        smaller, larger = sorted((components[left], components[right]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]

    edges_df = frame(
        spark,
        build_schema(node=LONG, parent=LONG),
        ({"node": a, "parent": b} for a, b in edges),
    )
    assert_rows_equal(connected_components(edges_df.repartition(6)), expected)
