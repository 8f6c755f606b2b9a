"""Test logs, metrics and alerts against hand-computed results. All input is synthetic."""

from __future__ import annotations

import json
import random

import pytest

from daybook.functions.times import HOUR, MICROSECOND, MINUTE, SECOND, utc_datetime
from daybook.operators.alerts import (
    alert_episodes,
    errors_before_alerts,
    parse_alerts,
    route_alerts,
)
from daybook.operators.logs import build_index_entries, merge_multiline_events
from daybook.operators.series import TimeGrid, relabel, resample_series, with_series_key
from daybook.plans.monitoring import export_quality_metrics
from tests.helpers import assert_rows_equal, frame, collect_sorted_rows

NOON = utc_datetime(2024, 3, 1, 12)
NOON_GRID = TimeGrid(NOON, NOON)


def lines(spark, *raw_lines):
    metadata = {"host": "hub", "log_file": "a.log", "ingested_at": NOON}
    return frame(
        spark,
        "log_lines",
        [{**metadata, "line_no": n, "raw": raw} for n, raw in enumerate(raw_lines, 1)],
    )


def samples(spark, *rows):
    records = [
        {
            "metric": metric,
            "labels": list(labels.items()),
            "ts": NOON + seconds * SECOND,
            "value": float(value),
        }
        for metric, labels, seconds, value in rows
    ]
    return frame(spark, "metric_samples", records)


def alerts(spark, *rows):
    def build_payload(status, severity):
        return json.dumps(
            {"status": status, "labels": {"severity": severity, "instance": "hub"}}
        )

    records = [
        {"received_at": NOON + hours * HOUR, "payload": build_payload(*alert)}
        for hours, *alert in rows
    ]
    return parse_alerts(frame(spark, "alerts", records))


def test_log_lines_are_parsed_tagged_and_timestamped(spark):
    entries_df = build_index_entries(
        lines(
            spark,
            "2024-01-02 03:04:05,250 ERROR - boom - again ",
            "[relay] 2024-01-02T00:00:00+01:00 error - ",
            "2024-02-30 00:00:00 ERROR - no such day",
            "2024-01-02 03:04:05 VERBOSE - unlisted level",
        )
    )
    assert collect_sorted_rows(
        entries_df, "line_no", "event_time", "message", "tags", "index_name"
    ) == [
        (
            1,
            utc_datetime(2024, 1, 2, 3, 4, 5, 250000),
            "boom - again ",
            ["error"],
            "etl-logs-2024.01.02",
        ),
        (2, utc_datetime(2024, 1, 1, 23), "", [], "etl-logs-2024.01.01"),
        (3, NOON, "no such day", ["error", "_dateparsefailure"], "etl-logs-2024.03.01"),
        (4, NOON, None, ["_grokparsefailure"], "etl-logs-2024.03.01"),
    ]


def test_long_stack_trace_is_merged_into_one_event(spark):
    trace = [
        "2024-01-02 03:04:05 ERROR - boom",
        *(f"  frame {n}" for n in range(2000)),
        "",
    ]
    events_df = merge_multiline_events(lines(spark, "banner", "", *trace, trace[0]))
    assert_rows_equal(
        events_df.select("first_line_no", "log_level", "line_count", "event_text"),
        [
            (1, None, 2, "banner\n"),
            (3, "ERROR", 2002, "\n".join(trace)),
            (2005, "ERROR", 1, trace[0]),
        ],
    )


@pytest.mark.parametrize(("step", "lookback"), [(15, 300), (420, 300), (60, 7200)])
def test_resampling_uses_latest_sample_within_lookback(spark, step, lookback):
    sample_offsets = sorted(random.Random(step).sample(range(-600, 8000, 5), 60))
    grid = TimeGrid(NOON, NOON + 2 * HOUR, step * SECOND, lookback * SECOND)
    expected = [
        (NOON + step_offset * SECOND, float(max(offsets_in_window)))
        for step_offset in range(0, 7201, step)
        if (
            offsets_in_window := [
                offset
                for offset in sample_offsets
                if step_offset - lookback < offset <= step_offset
            ]
        )
    ]
    resampled_df = resample_series(
        samples(spark, *(("up", {}, offset, offset) for offset in sample_offsets)), grid
    )
    assert_rows_equal(resampled_df.select("step_time", "value"), expected)


def test_distinct_label_sets_with_same_string_form_are_separate_series(spark):
    samples_df = samples(
        spark, ("up", {"a": "1,b=2"}, 0, 1), ("up", {"b": "2", "a": "1"}, 0, 2)
    )
    assert collect_sorted_rows(
        resample_series(samples_df, NOON_GRID), "label_set", "value"
    ) == [("a=1,b=2", 1.0), ("a=1,b=2", 2.0)]


def test_relabel_applies_rule_for_each_scrape_job(spark):
    jobs = ["etl-nodes", "etl-services", "etl-processes", "other"]
    relabelled_df = relabel(
        samples(
            spark,
            *(
                ("up", {"job": job, "instance": "h:9"}, 0, n)
                for n, job in enumerate(jobs)
            ),
        )
    )
    assert_rows_equal(
        with_series_key(relabelled_df).select("value", "label_set"),
        [
            (0.0, "instance=h,job=etl-nodes"),
            (1.0, "instance=h:9,job=etl-services,service=h:9"),
            (2.0, "instance=h:9,job=h"),
            (3.0, "instance=h:9,job=other"),
        ],
    )


def test_resolved_alerts_are_routed_only_to_team_receiver(spark):
    routed_df = route_alerts(
        alerts(
            spark,
            (0, "firing", "critical"),
            (1, "resolved", "critical"),
            (2, "resolved", None),
        )
    )
    assert collect_sorted_rows(routed_df, "status", "receiver") == [
        ("firing", "rollback-automation"),
        ("resolved", "rollback-team"),
    ]


def test_alert_episode_spans_first_firing_to_first_resolution(spark):
    status_events = [
        (0, "resolved"),
        (1, "firing"),
        (1, "firing"),
        (3, "firing"),
        (3, "resolved"),
        (4, "resolved"),
        (5, "firing"),
    ]
    episodes_df = alert_episodes(
        alerts(spark, *((*event, "warning") for event in status_events))
    )
    assert_rows_equal(
        episodes_df.select("started_at", "firing_count", "duration_seconds"),
        [(NOON + HOUR, 2, 7200.0), (NOON + 5 * HOUR, 1, None)],
    )


def test_error_lookback_window_includes_both_bounds(spark):
    offsets = {
        "early": -15 * MINUTE - MICROSECOND,
        "first": -15 * MINUTE,
        "last": 0 * MINUTE,
        "late": MICROSECOND,
    }
    errors_df = lines(
        spark,
        *(
            f"{(NOON + offset).isoformat()} ERROR - {name}"
            for name, offset in offsets.items()
        ),
    )
    result_df = errors_before_alerts(
        alerts(spark, (0, "firing", None), (1, "firing", None)), errors_df
    )
    assert collect_sorted_rows(
        result_df, "received_at", "error_count", "last_message"
    ) == [(NOON, 2, "last"), (NOON + HOUR, 0, None)]
