"""DuckDB SQL equivalents of the ``metrics`` queries. Assumes a UTC session time zone."""


def _label_set_sql(labels_sql: str) -> str:
    return f"""
array_to_string(list_transform(list_sort(list_filter(map_entries({labels_sql}), lambda e: e.value <> '')),
                               lambda e: e.key || '=' || e.value), ',') AS label_set
"""


_POINTS = f"""
SELECT metric, {_label_set_sql("labels")}, nullif(labels['instance'], '') AS instance, labels['mode'] AS mode,
       labels['state'] AS state, labels['task_id'] AS task_id, nullif(labels['check_name'], '') AS check_name,
       ts, value
FROM metric_samples WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY metric, label_set, ts ORDER BY value DESC) = 1
"""

_POINTS_WITH_LAG_LEAD = f"""
SELECT *, lag(ts) OVER series AS previous_ts, lead(ts) OVER series AS next_ts,
       value < lag(value) OVER series AS is_reset,
       CASE WHEN is_reset THEN value ELSE value - lag(value) OVER series END AS increase,
       increase / ((epoch_us(ts) - epoch_us(previous_ts)) / 1e6) AS rate
FROM ({_POINTS}) WINDOW series AS (PARTITION BY metric, label_set ORDER BY ts)
"""

_RESAMPLED_POINTS = f"""
FROM ({_POINTS_WITH_LAG_LEAD})
JOIN generate_series(TIMESTAMPTZ '2024-03-01 02:00:00', TIMESTAMPTZ '2024-03-01 08:00:00', INTERVAL 15 SECOND)
    steps(step_time) ON step_time >= ts AND step_time < least(next_ts, ts + INTERVAL 5 MINUTE)
"""

_HAS_IDLE_RATE = "metric = 'node_cpu_seconds_total' AND mode = 'idle' AND previous_ts > step_time - INTERVAL 5 MINUTE"

SAMPLE_SERIES = (
    f"SELECT metric, label_set, step_time, ts AS sample_time, value {_RESAMPLED_POINTS}"
)

SELECT_SERIES = f"""
SELECT CASE WHEN metric = 'airflow_task_duration' AND task_id = 'clean_raw_data' THEN 'Cleaning'
            WHEN metric = 'airflow_task_duration' AND task_id = 'enrich_clean_data' THEN 'Enrichment'
            WHEN metric = 'spark_metrics_records_processed_total' THEN 'Records'
            WHEN metric = 'dq_checks_null_values' THEN 'Nulls' END AS legend, label_set, step_time, value
{_RESAMPLED_POINTS} WHERE legend IS NOT NULL
"""

RUN_STATE_COUNTS = f"""
SELECT state, step_time, count(*) AS series_count
{_RESAMPLED_POINTS} WHERE metric = 'airflow_dagrun' AND state IN ('running', 'failed', 'success') GROUP BY ALL
"""

CPU_USAGE = f"""
SELECT instance, step_time, 100 - 100 * avg(rate) AS cpu_percent, count(*) AS series_count
{_RESAMPLED_POINTS} WHERE {_HAS_IDLE_RATE} GROUP BY ALL
"""

MEMORY_USAGE = f"""
WITH grid AS MATERIALIZED ({_RESAMPLED_POINTS})
SELECT label_set, total.instance, step_time,
       (total.value - available.value) / nullif(total.value, 0) * 100 AS memory_percent
FROM grid total JOIN grid available USING (label_set, step_time)
WHERE total.metric = 'node_memory_MemTotal_bytes' AND available.metric = 'node_memory_MemAvailable_bytes'
"""

CHECKS_PASSED = f"""
SELECT check_name, step_time, sum(value) AS passed_sum {_RESAMPLED_POINTS} WHERE metric = 'dq_checks_passed' GROUP BY ALL
"""

DASHBOARD_REFRESH = f"""
SELECT legend AS panel, label_set AS series, step_time, value FROM ({SELECT_SERIES})
UNION ALL SELECT 'run_states', state, step_time, series_count FROM ({RUN_STATE_COUNTS})
UNION ALL SELECT 'cpu', instance, step_time, cpu_percent FROM ({CPU_USAGE})
UNION ALL SELECT 'memory', label_set, step_time, memory_percent FROM ({MEMORY_USAGE})
UNION ALL SELECT 'checks', check_name, step_time, passed_sum FROM ({CHECKS_PASSED})
"""

LABEL_VALUES = """
SELECT DISTINCT metric, label_name, labels[label_name] AS label_value
FROM metric_samples
JOIN (VALUES ('up', 'environment'), ('node_cpu_seconds_total', 'instance')) lookups(metric, label_name)
    USING (metric)
WHERE label_value <> ''
"""

RELABEL_TARGETS = f"""
WITH addressed AS (
    SELECT *, labels['job'] AS job, labels['instance'] AS address, regexp_replace(address, ':[0-9]+$', '') AS host,
           CASE WHEN job = 'etl-nodes' AND host <> address THEN map(['instance'], [host])
                WHEN job = 'etl-processes' AND host <> address THEN map(['job'], [host])
                WHEN job = 'etl-services' AND address <> ''
                    THEN map(['service'], [regexp_replace(address, ':$', '')])
                ELSE map() END AS derived
    FROM metric_samples)
SELECT metric, {_label_set_sql("map_concat(labels, derived)")}, ts, value FROM addressed
"""

ADD_DEFAULT_LABELS = f"""
SELECT metric, {_label_set_sql("map_concat(labels, filled)")}, ts, value
FROM (SELECT *, map(['environment', 'team'], [coalesce(nullif(labels['environment'], ''), 'production'),
                                              coalesce(nullif(labels['team'], ''), 'data_engineering')]) AS filled
      FROM metric_samples)
"""

EVALUATE_DOWN_RULE = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (value <> 0) OVER (PARTITION BY label_set ORDER BY ts) AS outage
    FROM ({_POINTS_WITH_LAG_LEAD}) WHERE metric = 'up')
SELECT label_set, down_since, min(ts) FILTER (ts >= down_since + INTERVAL 60 SECOND) AS fired_at,
       last(next_ts ORDER BY ts) AS resolved_at, count(*) AS down_samples
FROM (SELECT *, min(ts) OVER (PARTITION BY label_set, outage) AS down_since FROM numbered WHERE value = 0)
GROUP BY 1, 2 HAVING fired_at IS NOT NULL
"""

SCRAPE_GAPS = f"""
SELECT metric, label_set, gap_start, gap_end, (micros + 7500000) // 15000000 - 1 AS missed_scrapes,
       micros > 300000000 AS goes_stale
FROM (SELECT *, lag(gap_end) OVER (PARTITION BY metric, label_set ORDER BY gap_end) AS gap_start,
             epoch_us(gap_end) - epoch_us(gap_start) AS micros
      FROM (SELECT DISTINCT metric, {_label_set_sql("labels")}, ts AS gap_end FROM metric_samples))
WHERE micros > 22500000
"""

RECORDS_THROUGHPUT = f"""
SELECT instance, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, sum(increase) AS records,
       count(*) FILTER (is_reset) AS resets
FROM ({_POINTS_WITH_LAG_LEAD}) WHERE metric = 'spark_metrics_records_processed_total' AND increase IS NOT NULL GROUP BY ALL
"""

DOWNSAMPLE_METRICS = f"""
SELECT metric, label_set, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, count(*) AS sample_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, ts) AS final_value
FROM ({_POINTS}) GROUP BY ALL
"""

STREAM_CPU_USAGE = f"""
SELECT instance, step_time, 100 - 100 * avg(rate) AS cpu_percent
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS step_time
      FROM ({_POINTS_WITH_LAG_LEAD}))
WHERE {_HAS_IDLE_RATE} AND (next_ts IS NULL OR next_ts > step_time) GROUP BY ALL
"""

EXPORT_QUALITY_METRICS = """
WITH nulls AS (
    SELECT max(load_date) AS ts, sum((COLUMNS(* EXCLUDE (customer_id, load_date)) IS NULL)::INT) AS "\\0"
    FROM dwh_customers WHERE load_date IS NOT NULL GROUP BY load_date::DATE)
SELECT 'dq_checks_null_values' AS metric,
       'environment=production,field=' || field || ',team=data_engineering' AS label_set, ts, n::DOUBLE AS value
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (ts)) INTO NAME field VALUE n)
UNION ALL
SELECT 'dq_checks_passed',
       'check_name=' || unnest(['customer_count', 'null_emails']) || ',environment=production,team=data_engineering',
       ts, unnest([1, (email = 0)::INT])
FROM nulls
"""
