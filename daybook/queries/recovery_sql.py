"""DuckDB SQL equivalents of the ``recovery`` queries. Assumes a UTC session time zone."""

from daybook.queries.alerts_sql import TRIGGERED_DAYS
from daybook.queries.warehouse_sql import DAILY_LOAD, cast_money_sql

_LIVE = "(SELECT * EXCLUDE (zone_copy) FROM enriched_zone WHERE zone_copy = 'live')"
_BACKUP = "(SELECT * EXCLUDE (zone_copy) FROM enriched_zone WHERE zone_copy = 'backup')"

_BACKUP_VERSION_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "load_date full_name email phone status tier_name customer_segment "
        "original_value discounted_value created_at updated_at"
    ).split()
)


def _restore_customers_sql(
    customers_sql: str, backup_sql: str, rollback_date: str
) -> str:
    return f"""
WITH remaining AS (FROM ({customers_sql}) WHERE load_date::DATE IS DISTINCT FROM DATE '{rollback_date}')
FROM remaining
UNION ALL
FROM ({backup_sql})
WHERE load_date::DATE = DATE '{rollback_date}' - 1 AND customer_id NOT IN (SELECT customer_id FROM remaining)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_BACKUP_VERSION_ORDER}) = 1
"""


BACKUP_CUSTOMERS = "FROM customers_backup UNION ALL FROM dwh_customers WHERE load_date::DATE = '2024-03-01'"

BACKUP_ZONE_DAY = f"""
FROM {_BACKUP} WHERE run_date <> '2024-03-01' UNION ALL FROM {_LIVE} WHERE run_date = '2024-03-01'
"""

RESTORE_CUSTOMERS = _restore_customers_sql(
    "FROM dwh_customers", "FROM customers_backup", "2024-03-01"
)

ROLLBACK_DAY = f"""
SELECT target, data_day, count(*) AS row_count, max(updated_at) AS last_updated_at
FROM (SELECT 'dwh_customers' AS target, load_date::DATE AS data_day, updated_at FROM dwh_customers
      UNION ALL SELECT 'customer_metrics', metric_date, NULL FROM customer_metrics
      UNION ALL SELECT 'enriched_zone', run_date, updated_at FROM {_LIVE})
WHERE data_day IS DISTINCT FROM DATE '2024-03-01' GROUP BY ALL
"""

ALERT_DRIVEN_ROLLBACK = f"""
SELECT *, (SELECT count(*) FROM dwh_customers WHERE load_date::DATE = rollback_date) AS customers_deleted,
       (SELECT count(*) FROM customer_metrics WHERE metric_date = rollback_date) AS metrics_deleted,
       (SELECT count(*) FROM {_LIVE} WHERE run_date = rollback_date) AS zone_rows_deleted
FROM ({TRIGGERED_DAYS})
"""

RESTORE_ZONE_DAY = """
SELECT DISTINCT ON (run_date, id) * EXCLUDE (zone_copy) FROM enriched_zone
WHERE zone_copy = 'live' AND run_date <> '2024-03-01' OR zone_copy = 'backup' AND run_date = '2024-02-29'
ORDER BY zone_copy
"""

LOAD_THEN_ROLLBACK = f"""
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'lost' WHEN b.customer_id IS NULL THEN 'gained'
            WHEN a IS NOT DISTINCT FROM b THEN 'same' ELSE 'changed' END AS outcome,
       b.load_date AS load_date_before, a.load_date AS load_date_after
FROM dwh_customers b
FULL JOIN ({_restore_customers_sql(DAILY_LOAD, BACKUP_CUSTOMERS, "2024-03-02")}) a ON a.customer_id = b.customer_id
"""

ROLLBACK_IMPACT = """
SELECT c.customer_id, c.customer_segment, c.discounted_value, count(b.load_date) AS earlier_copies,
       max(b.load_date) AS backup_load_date,
       CASE WHEN max(b.load_date) IS NULL THEN 'no_copy'
            WHEN max(b.load_date) >= '2024-02-29' THEN 'restorable' ELSE 'older_copy_only' END AS outcome
FROM dwh_customers c
LEFT JOIN customers_backup b ON b.customer_id = c.customer_id AND b.load_date < '2024-03-01'
WHERE c.load_date::DATE = '2024-03-01' GROUP BY ALL
"""

RECONCILE_ZONE_WAREHOUSE = f"""
SELECT customer_id, run_date, 'differs' AS finding
FROM {_LIVE} z JOIN dwh_customers w ON id = customer_id AND run_date = load_date::DATE
WHERE [z.email, z.phone, z.status, z.tier_name, z.customer_segment]
          IS DISTINCT FROM [w.email, w.phone, w.status, w.tier_name, w.customer_segment]
   OR {cast_money_sql("value")} IS DISTINCT FROM original_value OR (value IS NULL) <> (original_value IS NULL)
UNION ALL
SELECT customer_id, load_date::DATE, 'not_in_zone' FROM dwh_customers
WHERE load_date::DATE IN (SELECT run_date FROM {_LIVE})
  AND NOT EXISTS (FROM {_LIVE} WHERE id = customer_id AND run_date = load_date::DATE)
UNION ALL
SELECT id, run_date, 'not_loaded' FROM {_LIVE}
WHERE NOT EXISTS (FROM dwh_customers WHERE id = customer_id AND load_date::DATE >= run_date)
"""

VERIFY_ZONE_BACKUP = f"""
SELECT *, differing + only_live + only_backup = 0 AS in_sync
FROM (SELECT coalesce(l.run_date, b.run_date) AS run_date,
             count(*) FILTER (l.id = b.id AND l IS NOT DISTINCT FROM b) AS identical,
             count(*) FILTER (l.id = b.id AND l IS DISTINCT FROM b) AS differing,
             count(*) FILTER (b.id IS NULL) AS only_live, count(*) FILTER (l.id IS NULL) AS only_backup
      FROM {_LIVE} l FULL JOIN {_BACKUP} b ON l.run_date = b.run_date AND l.id = b.id GROUP BY 1)
"""
