"""DuckDB reference SQL for the ``customers`` queries. Assumes a UTC session time zone."""

CUSTOMER_COLUMNS = "id, name, email, phone, created_at, updated_at, status, value"

VERSION_ORDER = """
updated_at DESC NULLS LAST, created_at DESC NULLS LAST, value DESC NULLS LAST,
name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, status DESC
"""

SEGMENT = "CASE WHEN value > 1000 THEN 'high_value' WHEN value > 500 THEN 'medium_value' ELSE 'low_value' END"

_VALID_EMAIL = r"""
regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
"""


def clean_rows_sql(raw_sql: str) -> str:
    return f"""
SELECT id, name, CASE WHEN {_VALID_EMAIL} THEN email END AS email,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone, created_at, updated_at,
       CASE WHEN status IN ('active', 'inactive', 'pending') THEN status ELSE 'unknown' END AS status, value
FROM ({raw_sql}) WHERE id IS NOT NULL
"""


def deduplicate_sql(source_sql: str, key_columns: str = "id") -> str:
    return f"FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {VERSION_ORDER}) = 1"


def enriched(cleaned_sql: str) -> str:
    return f"""
SELECT *, value * (1 - discount) AS discounted_value, {SEGMENT} AS customer_segment,
       name || ' (ID: ' || id || ')' AS full_name
FROM ({cleaned_sql}) c
LEFT JOIN (VALUES (1, 'premium', 0.2::DOUBLE), (2, 'standard', 0.1), (3, 'basic', 0.0))
    tiers(tier_id, tier_name, discount) ON tier_id = id % 3 + 1
"""


def daily_metrics_sql(customers_sql: str) -> str:
    return f"""
SELECT created_at::DATE::VARCHAR AS metric_date, customer_segment, tier_name, count(*) AS customer_count,
       sum(discounted_value) AS total_value, avg(discount) AS avg_discount
FROM ({customers_sql}) GROUP BY ALL
"""


def rolling_metrics_sql(raw_sql: str) -> str:
    return f"""
SELECT *, sum(total_value) OVER week AS rolling_7d_value,
       avg(avg_discount) OVER week AS rolling_7d_avg_discount
FROM ({daily_metrics_sql(enriched(deduplicate_sql(clean_rows_sql(raw_sql))))})
WINDOW week AS (PARTITION BY customer_segment, tier_name ORDER BY metric_date NULLS FIRST ROWS 6 PRECEDING)
"""


CLEAN_CUSTOMERS = deduplicate_sql(clean_rows_sql("FROM raw_customers"))
ENRICH_CUSTOMERS = enriched(CLEAN_CUSTOMERS)
ROLLING_CUSTOMER_METRICS = rolling_metrics_sql("FROM raw_customers")
STREAM_CLEAN_CUSTOMERS = CLEAN_CUSTOMERS
STREAM_DAILY_METRICS = daily_metrics_sql(ENRICH_CUSTOMERS)

REFRESH_ROLLING_METRICS = f"""
SELECT later.*, coalesce(earlier.customer_count, 0) AS previous_count
FROM ({ROLLING_CUSTOMER_METRICS}) later
LEFT JOIN ({rolling_metrics_sql("FROM raw_customers WHERE landed_at < '2024-03-14'")}) earlier
  ON later.metric_date IS NOT DISTINCT FROM earlier.metric_date
 AND later.customer_segment = earlier.customer_segment
 AND later.tier_name IS NOT DISTINCT FROM earlier.tier_name
"""

CLEANING_AUDIT = f"""
SELECT landed_at::DATE AS landed_date, count(*) AS row_count, count(*) - count(id) AS null_ids,
       count(id) FILTER (NOT {_VALID_EMAIL}) AS emails_blanked,
       count(id) FILTER (regexp_matches(phone, '[^0-9]')) AS phones_changed,
       count(id) FILTER (status IS NULL OR status NOT IN ('active', 'inactive', 'pending', 'unknown'))
           AS statuses_replaced,
       count(DISTINCT id) FILTER (landed_at = first_landing) AS new_ids
FROM (SELECT *, min(landed_at) OVER (PARTITION BY id) AS first_landing FROM raw_customers)
GROUP BY ALL
"""

LATE_ROWS_REPORT = """
WITH dated AS (
    SELECT *, (updated_at - INTERVAL 1 MICROSECOND)::DATE + 1 AS ds, landed_at > ds + INTERVAL 2 HOUR AS missed
    FROM raw_customers WHERE updated_at IS NOT NULL)
SELECT ds, count(*) AS row_count, count(*) FILTER (missed) AS missed_rows,
       count(DISTINCT id) FILTER (missed) AS missed_customers, max(landed_at) AS last_landed_at
FROM dated GROUP BY ds
"""

_CONFLICTS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in CUSTOMER_COLUMNS.split(", ")[1:]
)

DUPLICATE_CONFLICTS = f"""
WITH versions AS (
    SELECT {CUSTOMER_COLUMNS}, count(*) AS copies FROM raw_customers WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
       count(*) FILTER (updated_at IS NOT DISTINCT FROM latest) AS tied_versions,
       list_filter([{_CONFLICTS}], lambda c: c IS NOT NULL) AS conflicting_columns
FROM (SELECT *, max(updated_at) OVER (PARTITION BY id) AS latest FROM versions)
GROUP BY id HAVING count(*) > 1
"""

CUSTOMER_HISTORY = f"""
WITH versions AS (
    SELECT id, updated_at, status, {SEGMENT} AS customer_segment
    FROM ({deduplicate_sql(clean_rows_sql("FROM raw_customers WHERE updated_at IS NOT NULL"), "id, updated_at")})),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at)
            - row_number() OVER (PARTITION BY id, status, customer_segment ORDER BY updated_at) AS island
    FROM versions)
SELECT id, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY id ORDER BY min(updated_at)) AS valid_to,
       status, customer_segment, count(*) AS version_count
FROM islands GROUP BY id, status, customer_segment, island
"""
