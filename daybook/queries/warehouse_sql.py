"""DuckDB SQL equivalents of the ``warehouse`` queries. The session time zone must be UTC."""

from daybook.queries.customers_sql import (
    CUSTOMER_COLUMNS,
    ENRICH_CUSTOMERS,
    clean_rows_sql,
    enriched,
    deduplicate_sql,
)
from daybook.queries.extraction_sql import API_RECORDS

_ATTRIBUTE_COLUMNS = "full_name email phone status tier_name customer_segment original_value discounted_value".split()


def cast_money_sql(amount: str) -> str:
    return f"try_cast(round(try_cast({amount} AS DECIMAL(30, 7)), 2) AS DECIMAL(10, 2))"


def _valid_customers_sql(customers_sql: str) -> str:
    return f"""
FROM ({customers_sql})
WHERE coalesce(length(full_name), 0) <= 255 AND coalesce(length(email), 0) <= 255
  AND coalesce(length(phone), 0) <= 50 AND (value IS NULL OR {cast_money_sql("value")} IS NOT NULL)
  AND (discounted_value IS NULL OR {cast_money_sql("discounted_value")} IS NOT NULL)
"""


def _stage_customers_sql(customers_sql: str) -> str:
    return f"""
SELECT id AS customer_id, full_name, email, phone, status, tier_name, customer_segment,
       {cast_money_sql("value")} AS original_value, {cast_money_sql("discounted_value")} AS discounted_value,
       created_at, updated_at
FROM ({_valid_customers_sql(customers_sql)})
"""


def _upsert_customers_sql(target_table: str, staged_sql: str, day: str) -> str:
    return f"""
WITH staged AS MATERIALIZED ({staged_sql})
SELECT s.* REPLACE (CASE WHEN t.customer_id IS NULL THEN s.created_at ELSE t.created_at END AS created_at),
       TIMESTAMPTZ '{day} 02:00:00' AS load_date
FROM staged s LEFT JOIN {target_table} t ON s.customer_id = t.customer_id
UNION ALL
FROM {target_table} WHERE customer_id NOT IN (SELECT customer_id FROM staged)
"""


def _extract_day_sql(api_records: str, day: str, source: str = "raw_customers") -> str:
    return f"""
SELECT {CUSTOMER_COLUMNS} FROM {source} WHERE updated_at > DATE '{day}' - 1 AND updated_at <= DATE '{day}'
UNION ALL
SELECT {CUSTOMER_COLUMNS} FROM {api_records} WHERE fetched_at > DATE '{day}' - 1 AND fetched_at <= DATE '{day}'
"""


def _load_day_sql(
    target_table: str, api_records: str, day: str, source: str = "raw_customers"
) -> str:
    return _upsert_customers_sql(
        target_table,
        _stage_customers_sql(
            enriched(
                deduplicate_sql(
                    clean_rows_sql(_extract_day_sql(api_records, day, source))
                )
            )
        ),
        day,
    )


def _load_on_time_rows_sql(target_table: str, day: str) -> str:
    return _load_day_sql(
        target_table,
        "api_records",
        day,
        f"(FROM raw_customers WHERE landed_at <= '{day} 02:00:00')",
    )


def _nightly_run_sql(before_table: str, after_table: str, day: str) -> str:
    extract_sql = _extract_day_sql("api_records", day)
    return f"""
SELECT DATE '{day}' AS run_date, (SELECT count(*) FROM {before_table} WHERE load_date::DATE = DATE '{day}' - 1) AS backed_up,
       (SELECT count(*) FROM ({extract_sql})) AS extracted,
       (SELECT count(DISTINCT id) FROM ({extract_sql})) - count(*) AS rejected,
       count(*) - count(t.customer_id) AS inserted, count(t.customer_id) AS updated,
       DATE '{day}' + 7 AS last_partition_day,
       (SELECT count(*) FROM customer_transactions WHERE transaction_date::DATE = DATE '{day}' + 7) AS rows_moved,
       (SELECT count(*) FROM customer_transactions
        WHERE (transaction_date::DATE BETWEEN '2024-02-01' AND DATE '{day}' + 7) IS NOT TRUE) AS default_rows,
       (SELECT count(*) FROM {after_table} WHERE load_date::DATE = '{day}' AND email IS NULL) AS null_emails
FROM ({_stage_customers_sql(enriched(deduplicate_sql(clean_rows_sql(extract_sql))))}) s LEFT JOIN {before_table} t ON s.customer_id = t.customer_id
"""


def _day_metrics_sql(table: str, day: str) -> str:
    return f"""
SELECT DATE '{day}' AS metric_date, customer_segment AS segment, tier_name AS tier, count(*) AS customer_count,
       sum(discounted_value) AS total_value,
       round((100 * avg(1 - discounted_value / nullif(original_value, 0)))::DECIMAL(30, 9), 2) AS avg_discount
FROM {table} WHERE updated_at >= DATE '{day}' - 1 GROUP BY customer_segment, tier_name
"""


def _upsert_metrics_sql(metrics_sql: str) -> str:
    return f"""
SELECT DISTINCT ON (metric_date, segment, tier) metric_date, segment, tier, customer_count,
       total_value::DECIMAL(15, 2) AS total_value, avg_discount::DECIMAL(5, 2) AS avg_discount
FROM (SELECT *, 1 AS precedence FROM ({metrics_sql})
      WHERE length(segment) <= 50 AND length(tier) <= 50
        AND coalesce(abs(total_value), 0) < 1e13 AND coalesce(abs(avg_discount), 0) < 1000
      UNION ALL SELECT *, 2 FROM customer_metrics)
ORDER BY precedence
"""


def _quality_checks_sql(first_day: str, last_day: str) -> str:
    return f"""
WITH loads AS (
    SELECT day::DATE AS check_date, count(customer_id) AS customers,
           count(customer_id) FILTER (email IS NULL) AS without_email
    FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) days(day)
    LEFT JOIN dwh_customers ON load_date::DATE = day::DATE GROUP BY ALL)
SELECT check_date, 'customer_count' AS check_name, customers > 0 AS passed, customers AS records_checked
FROM loads
UNION ALL SELECT check_date, 'null_emails', without_email = 0, without_email FROM loads
"""


CUSTOMER_CONSTRAINT_VIOLATIONS = f"""
WITH customers AS ({ENRICH_CUSTOMERS})
SELECT id, column_name, 'too_long' AS violation, length(content)::INT AS text_length
FROM customers UNPIVOT (content FOR column_name IN (full_name, email, phone))
WHERE length(content) > CASE column_name WHEN 'phone' THEN 50 ELSE 255 END
UNION ALL
SELECT id, column_name, CASE WHEN isfinite(amount) THEN 'overflow' ELSE 'not_finite' END, NULL
FROM customers UNPIVOT (amount FOR column_name IN (value, discounted_value))
WHERE {cast_money_sql("amount")} IS NULL
"""

STAGE_CUSTOMERS = _stage_customers_sql(ENRICH_CUSTOMERS)
LOAD_WAREHOUSE_CUSTOMERS = _upsert_customers_sql(
    "dwh_customers", STAGE_CUSTOMERS, "2024-03-15"
)
LOAD_WAREHOUSE_METRICS = _upsert_metrics_sql(
    _day_metrics_sql("dwh_customers", "2024-03-01")
)
RECORD_QUALITY_CHECKS = (
    f"FROM dq_checks UNION ALL FROM ({_quality_checks_sql('2024-03-01', '2024-03-01')})"
)
DAILY_LOAD = _load_day_sql("dwh_customers", f"({API_RECORDS})", "2024-03-02")

STREAM_UPSERT_CUSTOMERS = _upsert_customers_sql(
    "dwh_customers",
    _stage_customers_sql(
        deduplicate_sql(
            _valid_customers_sql(enriched(clean_rows_sql("FROM raw_customers")))
        )
    ),
    "2024-03-15",
)

# One customer snapshot CTE per run day, each derived from the previous one.
_RUN_DAYS = {
    day_of_month: f"2024-03-{day_of_month:02d}" for day_of_month in range(2, 16)
}
_DAILY_TABLES = ", ".join(
    f"after_{day_of_month} AS MATERIALIZED ({_load_day_sql(f'after_{day_of_month - 1}', 'api_records', day)})"
    for day_of_month, day in _RUN_DAYS.items()
)
_DAILY_METRICS = " UNION ALL ".join(
    _day_metrics_sql(f"after_{day_of_month}", day)
    for day_of_month, day in _RUN_DAYS.items()
)

BACKFILL_DAILY_LOADS = f"""
WITH api_records AS MATERIALIZED ({API_RECORDS}), after_1 AS (FROM dwh_customers), {_DAILY_TABLES}
{_upsert_metrics_sql(_DAILY_METRICS)}
"""

NIGHTLY_WAREHOUSE_RUN = f"""
WITH api_records AS MATERIALIZED ({API_RECORDS}), after_1 AS (FROM dwh_customers), {_DAILY_TABLES}
{" UNION ALL ".join(_nightly_run_sql(f"after_{day_of_month - 1}", f"after_{day_of_month}", _RUN_DAYS[day_of_month]) for day_of_month in (2, 3, 4))}
"""

REPROCESS_DAY = f"""
WITH api_records AS MATERIALIZED ({API_RECORDS}),
first_run AS MATERIALIZED ({_load_on_time_rows_sql("dwh_customers", "2024-03-02")}),
whole_run AS MATERIALIZED ({_load_day_sql("dwh_customers", "api_records", "2024-03-02")}),
was AS MATERIALIZED ({_load_on_time_rows_sql("first_run", "2024-03-03")}),
should_be AS MATERIALIZED ({_load_on_time_rows_sql("whole_run", "2024-03-03")})
SELECT *, true AS corrected FROM (FROM should_be EXCEPT FROM was)
UNION ALL SELECT *, false FROM (FROM should_be INTERSECT FROM was)
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM t.{name} THEN '{name}' END"
    for name in _ATTRIBUTE_COLUMNS
)
_NULLED_COLUMN_COUNT = " + ".join(
    f"(s.{name} IS NULL AND t.{name} IS NOT NULL)::INT" for name in _ATTRIBUTE_COLUMNS
)

LOAD_CHANGE_SET = f"""
SELECT customer_id,
       CASE WHEN is_new THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END AS change_kind,
       CASE WHEN is_new THEN [] ELSE changed END AS changed_columns, is_stale, values_lost
FROM (SELECT s.customer_id, t.customer_id IS NULL AS is_new,
             list_filter([{_CHANGED_COLUMNS}], lambda c: c IS NOT NULL) AS changed,
             coalesce(s.updated_at < t.updated_at, false) AS is_stale, {_NULLED_COLUMN_COUNT} AS values_lost
      FROM ({STAGE_CUSTOMERS}) s LEFT JOIN dwh_customers t ON s.customer_id = t.customer_id)
"""

SEGMENT_MIGRATION = f"""
SELECT CASE WHEN id IS NULL THEN 'stored_only' WHEN customer_id IS NULL THEN 'incoming_only'
            ELSE 'both' END AS presence,
       t.customer_segment AS from_segment, e.customer_segment AS to_segment, count(*) AS customer_count,
       sum(original_value)::DECIMAL(20, 2) AS stored_value
FROM dwh_customers t FULL JOIN ({ENRICH_CUSTOMERS}) e ON customer_id = id GROUP BY ALL
"""

ROLLING_CALENDAR_METRICS = """
SELECT created_at::DATE + later::INT AS metric_date, customer_segment, tier_name,
       count(*) FILTER (later = 0) AS customer_count, count(*) AS rolling_7d_count,
       sum(discounted_value)::DECIMAL(20, 2) AS rolling_7d_value
FROM (SELECT *, unnest(range(7)) AS later FROM dwh_customers WHERE created_at IS NOT NULL) GROUP BY ALL
"""

RECHECK_QUALITY_HISTORY = f"""
SELECT c.*, count(l.passed) AS logged_runs, count(*) FILTER (NOT l.passed) AS logged_failures
FROM ({_quality_checks_sql("2024-01-01", "2024-03-02")}) c
LEFT JOIN dq_checks l ON c.check_date = l.check_date AND c.check_name = l.check_name GROUP BY ALL
"""

LINK_DUPLICATE_CUSTOMERS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'e' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM dwh_customers WHERE email <> ''
    UNION ALL SELECT customer_id, 'p' || phone FROM dwh_customers WHERE phone <> ''),
links AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM dwh_customers
    UNION SELECT customer_id, b FROM reachable JOIN edges ON other = a)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
"""
