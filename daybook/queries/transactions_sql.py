"""DuckDB SQL equivalents of the ``transactions`` queries. Assumes a UTC session time zone."""

from daybook.queries.customers_sql import SEGMENT


def _partition_name_sql(last_day: str = "2024-03-22") -> str:
    return f"""
CASE WHEN transaction_date::DATE BETWEEN '2024-02-01' AND '{last_day}' THEN transaction_date::DATE::VARCHAR
     ELSE 'default' END
"""


def _assign_id_sql(existing_ids_table: str = "customer_transactions") -> str:
    return f"""
coalesce(transaction_id, (SELECT coalesce(max(transaction_id), 0) FROM {existing_ids_table})
    + row_number() OVER (PARTITION BY transaction_id IS NULL
                         ORDER BY transaction_date NULLS LAST, customer_id NULLS LAST,
                                  amount NULLS LAST, category NULLS LAST))
"""


def _valid_transactions_sql(source_table: str) -> str:
    return f"""
FROM (SELECT DISTINCT * FROM {source_table}) WHERE transaction_date IS NOT NULL AND coalesce(length(category), 0) <= 100
QUALIFY transaction_id IS NULL OR count(*) OVER (PARTITION BY transaction_id, transaction_date) = 1
"""


PARTITION_TRANSACTIONS = (
    f"SELECT *, {_partition_name_sql()} AS partition_name FROM customer_transactions"
)
STREAM_TRANSACTIONS = f"SELECT DISTINCT * FROM ({PARTITION_TRANSACTIONS})"

ASSIGN_TRANSACTION_IDS = f"""
SELECT * REPLACE ({_assign_id_sql()} AS transaction_id), transaction_id IS NULL AS is_new FROM customer_transactions
"""

LOAD_TRANSACTIONS = f"""
SELECT * REPLACE ({_assign_id_sql()} AS transaction_id), {_partition_name_sql()} AS partition_name
FROM ({_valid_transactions_sql("customer_transactions")})
"""

APPEND_TRANSACTIONS = f"""
WITH first_feed AS (
    FROM customer_transactions WHERE (transaction_date::DATE BETWEEN '2024-03-08' AND '2024-03-14') IS NOT TRUE),
second_feed AS (
    FROM customer_transactions WHERE transaction_date::DATE BETWEEN '2024-03-08' AND '2024-03-14'
        OR (transaction_date::DATE = '2024-03-07' AND transaction_id IS NOT NULL)),
first_load AS (SELECT * REPLACE ({_assign_id_sql("first_feed")} AS transaction_id) FROM ({_valid_transactions_sql("first_feed")})),
second_load AS (
    SELECT * REPLACE ({_assign_id_sql("(FROM first_load UNION ALL FROM second_feed)")} AS transaction_id)
    FROM ({_valid_transactions_sql("second_feed")}) ANTI JOIN first_load USING (transaction_id, transaction_date))
SELECT *, {_partition_name_sql()} AS partition_name, DATE '2024-03-08' AS loaded_on FROM first_load
UNION ALL SELECT *, {_partition_name_sql()}, DATE '2024-03-15' FROM second_load
"""

TRANSACTION_CONSTRAINT_VIOLATIONS = """
FROM (SELECT *, transaction_date IS NULL AS null_key,
             transaction_id IS NOT NULL AND transaction_date IS NOT NULL
                 AND count(*) OVER (PARTITION BY transaction_id, transaction_date) > 1 AS duplicate_key,
             coalesce(length(category), 0) > 100 AS category_too_long
      FROM customer_transactions)
WHERE null_key OR duplicate_key OR category_too_long
"""

DRAIN_DEFAULT_PARTITION = f"""
WITH placed AS (
    SELECT amount, {_partition_name_sql()} AS was_in, {_partition_name_sql("2024-03-29")} AS is_in FROM customer_transactions)
SELECT partition_name, (SELECT count(*) FROM placed WHERE was_in = partition_name) AS rows_before,
       (SELECT count(*) FROM placed WHERE is_in = partition_name) AS rows_after,
       (SELECT sum(amount)::DECIMAL(20, 2) FROM placed WHERE is_in = partition_name) AS total_amount
FROM (SELECT (DATE '2024-02-01' + range::INT)::VARCHAR AS partition_name FROM range(58) UNION SELECT 'default')
"""

TRANSACTIONS_BY_SEGMENT = """
SELECT transaction_date::DATE AS transaction_day, c.customer_id IS NOT NULL AS known_customer,
       customer_segment, tier_name, count(*) AS transaction_count,
       count(DISTINCT t.customer_id) AS customer_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM (SELECT DISTINCT * FROM customer_transactions) t
LEFT JOIN dwh_customers c ON t.customer_id = c.customer_id GROUP BY ALL
"""

TRANSACTIONS_AS_OF_SEGMENT = f"""
WITH versions AS (
    SELECT id, updated_at, max(value) AS value FROM raw_customers
    WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL)
SELECT t.*, updated_at AS version_at, CASE WHEN id IS NOT NULL THEN {SEGMENT} END AS customer_segment
FROM customer_transactions t ASOF LEFT JOIN versions ON customer_id = id AND transaction_date >= updated_at
"""

FORECAST_PARTITION_ROWS = """
WITH history AS (
    SELECT range AS day, count(transaction_date) AS actual
    FROM range(43) LEFT JOIN customer_transactions ON transaction_date::DATE - DATE '2024-02-01' = range
    GROUP BY ALL),
weekdays AS (SELECT day % 7 AS weekday, avg(day) AS mean_day, avg(actual) AS level FROM history GROUP BY ALL),
fitted AS (
    SELECT range AS day, level + (range - mean_day) * (
        SELECT sum((day - mean_day) * (actual - level)) / sum((day - mean_day) ** 2)
        FROM history JOIN weekdays ON day % 7 = weekday) AS forecast_rows
    FROM range(51) JOIN weekdays ON range % 7 = weekday)
SELECT DATE '2024-02-01' + day::INT AS partition_day, forecast_rows,
       (SELECT sqrt(avg((actual - forecast_rows) ** 2)) FROM history JOIN fitted USING (day)) AS fit_rmse
FROM fitted WHERE day >= 43
"""
