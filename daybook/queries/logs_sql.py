"""DuckDB SQL equivalents of the ``logs`` queries. Assumes a UTC session time zone."""

from daybook.operators.logs import LOG_LEVELS

_LEVEL_PATTERN = "|".join(
    f"{level}|{level.upper()}|{level.title()}" for level in LOG_LEVELS
)
_ENTRY_PATTERN = rf"(?s)(\d{{4}}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:[.,](\d+))?(Z|[+-]\d\d:?\d\d)? ({_LEVEL_PATTERN}) - (.*)"


def _parse_logs_sql(lines_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (part), nullif(part.level, '') AS log_level,
       CASE WHEN part.level <> '' THEN part.text END AS message,
       CASE WHEN part.time < '24' THEN try_cast(
           part.day || ' ' || part.time || '.' || rpad(coalesce(part.fraction, ''), 6, '0')
               || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ) END AS logged_at,
       coalesce(logged_at, ingested_at) AS event_time
FROM (SELECT *, regexp_extract(raw, '{_ENTRY_PATTERN}', ['day', 'time', 'fraction', 'zone', 'level', 'text']) AS part
      FROM ({lines_sql}))
"""


_ALL_EVENTS = _parse_logs_sql("FROM log_lines")

DEDUPLICATED_EVENTS = _parse_logs_sql(
    "SELECT DISTINCT ON (host, log_file, line_no) * FROM log_lines ORDER BY ingested_at"
)

INDEX_LOGS = f"""
SELECT host, log_file, line_no, raw, event_time, log_level, message,
       CASE WHEN log_level IS NULL THEN ['_grokparsefailure']
            ELSE CASE WHEN log_level = 'ERROR' THEN ['error'] ELSE [] END
              || CASE WHEN logged_at IS NULL THEN ['_dateparsefailure'] ELSE [] END END AS tags,
       'etl-logs-' || strftime(event_time, '%Y.%m.%d') AS index_name
FROM ({_ALL_EVENTS})
"""

APPEND_LOG_INDEX = f"""
SELECT 'etl-logs-' || strftime(event_time, '%Y.%m.%d') AS index_name,
       count(*) FILTER (ingested_at < '2024-02-28') AS lines_before,
       count(*) FILTER (ingested_at >= '2024-02-28') AS lines_added,
       count(*) FILTER (log_level = 'ERROR') AS error_lines, count(*) FILTER (log_level IS NULL) AS unparsed_lines,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({_ALL_EVENTS}) GROUP BY ALL
"""

STREAM_LOGS = f"FROM ({INDEX_LOGS}) WHERE ends_with(log_file, '.log')"

STREAM_ERROR_RATES = f"""
SELECT host, time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(back) AS period_start,
       count(*) AS line_count, count(*) FILTER (log_level = 'ERROR') AS error_count,
       error_count / line_count AS error_share
FROM (SELECT *, unnest([0, 5]) AS back
      FROM (SELECT DISTINCT host, log_file, line_no, raw, logged_at, log_level FROM ({_ALL_EVENTS})))
WHERE logged_at IS NOT NULL GROUP BY 1, 2
"""

LOG_MULTILINE_EVENTS = f"""
SELECT host, log_file, min(line_no) AS first_line_no, first(event_time ORDER BY line_no) AS event_time,
       max(log_level) AS log_level, count(*) AS line_count,
       string_agg(raw, chr(10) ORDER BY line_no) AS event_text
FROM (SELECT *, count(log_level) OVER (PARTITION BY host, log_file ORDER BY line_no) AS event_no
      FROM ({DEDUPLICATED_EVENTS}))
GROUP BY host, log_file, event_no
"""

TASK_ATTEMPTS = rf"""
WITH reports AS (
    SELECT logged_at, unnest(regexp_extract(
        message, '^(started|succeeded|failed) task=(\S+) run=(\S+) attempt=([0-9]{{1,9}})$',
        ['word', 'task_id', 'run_id', 'number']))
    FROM ({_ALL_EVENTS}) WHERE logged_at IS NOT NULL)
SELECT task_id, run_id, try_cast(number AS INT) AS attempt,
       min(logged_at) FILTER (word = 'started') AS started_at,
       max(logged_at) FILTER (word <> 'started') AS ended_at,
       coalesce(first(word ORDER BY logged_at DESC, word) FILTER (word <> 'started'), 'unfinished') AS outcome,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM reports WHERE word <> '' GROUP BY 1, 2, 3
"""

TASK_RELIABILITY = f"""
SELECT task_id, count(DISTINCT run_id) AS run_count,
       count(DISTINCT run_id) FILTER (ending = 'succeeded') AS succeeded_runs,
       count(DISTINCT run_id) FILTER (ending = 'failed') AS failed_runs,
       count(DISTINCT run_id) FILTER (ending = 'unfinished') AS unfinished_runs,
       count(DISTINCT run_id) FILTER (ending = 'succeeded' AND outcome = 'failed') AS saved_by_retry,
       sum(duration_seconds) FILTER (outcome = 'failed') AS failed_seconds
FROM (SELECT *, first(outcome) OVER (PARTITION BY task_id, run_id ORDER BY attempt DESC) AS ending
      FROM ({TASK_ATTEMPTS}))
GROUP BY task_id
"""

ERROR_SIGNATURES = f"""
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY line_count DESC, signature)::INT AS day_rank,
       * EXCLUDE (log_date)
FROM (SELECT event_time::DATE AS log_date, regexp_replace(message, '[0-9]+', '#', 'g') AS signature,
             count(*) AS line_count, count(DISTINCT host) AS host_count, min(event_time) AS first_seen
      FROM ({DEDUPLICATED_EVENTS}) WHERE log_level = 'ERROR' GROUP BY ALL)
QUALIFY day_rank <= 10
"""
