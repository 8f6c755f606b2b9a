"""DuckDB reference SQL for the ``alerts`` queries. Assumes a UTC session time zone."""

from daybook.queries.logs_sql import DEDUPLICATED_EVENTS

_NOTIFICATIONS = (
    "SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM alerts"
)

_ALERTS = f"""
SELECT received_at, doc ->> '$.labels.alertname' AS alertname, doc ->> '$.labels.severity' AS severity,
       doc ->> '$.labels.instance' AS instance, doc ->> '$.status' AS status
FROM ({_NOTIFICATIONS}) WHERE json_type(doc) = 'OBJECT'
"""

_RECEIVER = "CASE WHEN severity = 'critical' THEN 'rollback-automation' ELSE 'rollback-team' END AS receiver"


def _request_body_sql(date_expr: str) -> str:
    return """'{"conf":{"date":"' || """ + date_expr + """ || '"}}'"""


TRIGGERED_DAYS = f"""
SELECT received_at::DATE AS rollback_date, count(*) AS alert_count
FROM ({_ALERTS}) WHERE status = 'firing' AND severity = 'critical' GROUP BY ALL
"""

ROUTE_ALERTS = f"""
SELECT *, {_RECEIVER} FROM ({_ALERTS}) WHERE (severity = 'critical' AND status = 'resolved') IS NOT TRUE
"""

GROUP_ALERTS = f"""
SELECT receiver, alertname, count(*) AS alert_count, count(*) FILTER (status = 'firing') AS firing_count,
       firing_count > 0 AS is_firing, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM ({ROUTE_ALERTS}) GROUP BY 1, 2
"""

ROLLBACK_REQUESTS = f"""
SELECT received_at, payload, CASE WHEN fires THEN 'rollback triggered' ELSE 'no action' END AS outcome,
       CASE WHEN fires THEN {_request_body_sql("received_at::DATE")} END AS request_body
FROM (SELECT *, (doc ->> '$.status') = 'firing' AS fires FROM ({_NOTIFICATIONS}))
"""

STREAM_ROLLBACK_DAYS = f"""
SELECT rollback_date, {_request_body_sql("rollback_date")} AS request_body FROM ({TRIGGERED_DAYS})
"""

STREAM_ALERT_GROUPS = f"""
SELECT {_RECEIVER}, alertname, count(*) AS member_count, count(*) FILTER (status = 'firing') AS firing_members,
       firing_members > 0 AS is_firing, max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (alertname, severity, instance) * FROM ({_ALERTS})
      WHERE status IN ('firing', 'resolved') ORDER BY received_at DESC, status DESC)
GROUP BY 1, 2
"""

ALERT_EPISODES = f"""
WITH changes AS (
    SELECT *, min(received_at) FILTER (status = 'resolved') OVER (
        PARTITION BY alertname, severity, instance ORDER BY received_at DESC, status DESC) AS resolved_at
    FROM (SELECT DISTINCT * FROM ({_ALERTS})))
SELECT alertname, severity, instance, min(received_at) AS started_at, resolved_at, count(*) AS firing_count,
       (epoch_us(resolved_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM changes WHERE status = 'firing' GROUP BY alertname, severity, instance, resolved_at
"""

ERRORS_BEFORE_ALERTS = f"""
SELECT a.*, count(event_time) AS error_count, max(event_time) AS last_error_at,
       first(message ORDER BY event_time DESC, message DESC) AS last_message
FROM (SELECT DISTINCT alertname, severity, instance, received_at FROM ({_ALERTS}) WHERE status = 'firing') a
LEFT JOIN (FROM ({DEDUPLICATED_EVENTS}) WHERE log_level = 'ERROR') e
  ON host = instance AND event_time BETWEEN received_at - INTERVAL 15 MINUTE AND received_at
GROUP BY ALL
"""
