"""DuckDB SQL equivalents of the ``extraction`` queries. Assumes a UTC session time zone."""

from daybook.queries.customers_sql import CUSTOMER_COLUMNS, rolling_metrics_sql

_JSON_FIELDS = (
    "json_extract_string(item, ["
    + ", ".join(f"'$.{name}'" for name in CUSTOMER_COLUMNS.split(", "))
    + "])"
)

_TYPED_COLUMNS = """
try_cast(fields[1] AS BIGINT) AS id, fields[2] AS name, fields[3] AS email, fields[4] AS phone,
try_cast(fields[5] || CASE WHEN regexp_matches(fields[5], '(Z|[+-]..:..)$') THEN '' ELSE 'Z' END
         AS TIMESTAMPTZ) AS created_at,
try_cast(fields[6] || CASE WHEN regexp_matches(fields[6], '(Z|[+-]..:..)$') THEN '' ELSE 'Z' END
         AS TIMESTAMPTZ) AS updated_at,
fields[7] AS status, try_cast(fields[8] AS DOUBLE) AS value
"""

_RESPONSES = """
SELECT *, coalesce(http_status = 200 AND json_type(doc) = 'ARRAY'
                   AND len(list_filter(json_extract(doc, '$[*]'),
                                       lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0,
                   false) AS accepted
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses)
"""

API_RECORDS = f"""
SELECT request_id, file_name, fetched_at, record_no::INT AS record_no, {_TYPED_COLUMNS}
FROM (SELECT *, {_JSON_FIELDS} AS fields
      FROM (SELECT request_id, file_name, fetched_at, unnest(json_extract(doc, '$[*]')) AS item,
                   generate_subscripts(json_extract(doc, '$[*]'), 1) AS record_no
            FROM ({_RESPONSES}) WHERE accepted))
"""

_ACCEPTED_NAME = (
    "(file_name LIKE '%.csv' OR file_name LIKE '%.json' OR file_name LIKE '%.parquet')"
)

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

_LINES = f"""
WITH numbered AS (
    SELECT delivery_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\\r?\\n') AS lines FROM incoming_files))
SELECT delivery_id, file_name, line_no,
       CASE WHEN regexp_full_match(line, '{_CSV_FIELD}(?:,{_CSV_FIELD}){{7}}') THEN list_transform(
           regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) END AS fields
FROM numbered WHERE file_name LIKE '%.csv' AND line_no > 1 AND line <> ''
UNION ALL
SELECT delivery_id, file_name, line_no, CASE WHEN json_type(item) = 'OBJECT' THEN {_JSON_FIELDS} END
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS item FROM numbered)
WHERE file_name LIKE '%.json' AND line <> ''
"""

_LATEST_DELIVERIES = """
SELECT delivery_id FROM incoming_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) = 1
"""

_LATEST_RESPONSES = f"""
SELECT request_id FROM ({_RESPONSES}) WHERE accepted
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, request_id DESC) = 1
"""

EXTRACT_API_RECORDS = f"SELECT * EXCLUDE (fetched_at) FROM ({API_RECORDS})"

INGEST_INCOMING_FILES = f"""
SELECT delivery_id, file_name, {_TYPED_COLUMNS} FROM ({_LINES}) WHERE fields IS NOT NULL
UNION ALL
SELECT delivery_id, file_name, record.*
FROM (SELECT *, unnest(parquet_rows) AS record FROM incoming_files WHERE file_name LIKE '%.parquet')
WHERE record IS NOT NULL
"""

FEED_QUARANTINE = f"""
SELECT 'api' AS feed, request_id AS source_id, NULL::INT AS line_no, file_name,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM ({_RESPONSES}) WHERE NOT accepted
UNION ALL SELECT 'file', delivery_id, NULL, file_name, 'ignored_name' FROM incoming_files
          WHERE NOT {_ACCEPTED_NAME}
UNION ALL SELECT 'file', delivery_id, line_no, file_name, 'bad_line' FROM ({_LINES}) WHERE fields IS NULL
"""

ROUTE_CONTENT = """
SELECT delivery_id, file_name, data_type,
       CASE WHEN ends_with(data_type, '_delta') THEN 'changes'
            WHEN contains(data_type, 'customer') THEN 'customers' ELSE 'unmatched' END AS route
FROM incoming_files
"""

EXPORT_DAILY_CSV = f"""
SELECT (updated_at - INTERVAL 1 MICROSECOND)::DATE + 1 AS ds, {CUSTOMER_COLUMNS}
FROM raw_customers WHERE updated_at > '2024-03-01' AND updated_at <= '2024-03-15'
"""

STREAM_INCOMING = f"""
SELECT file_name AS source_name, delivery_id, 'unmatched' AS route, {CUSTOMER_COLUMNS}
FROM ({INGEST_INCOMING_FILES}) WHERE delivery_id IN ({_LATEST_DELIVERIES})
"""

EXTRACT_AND_LAND = f"""
SELECT 'file' AS feed, * EXCLUDE (delivery_id) FROM ({STREAM_INCOMING})
UNION ALL
SELECT 'api', file_name, 'unmatched', {CUSTOMER_COLUMNS} FROM ({API_RECORDS})
WHERE request_id IN ({_LATEST_RESPONSES})
UNION ALL
SELECT 'database', 'source_data', 'unmatched', {CUSTOMER_COLUMNS} FROM raw_customers
WHERE updated_at > '2024-03-01'
"""

LAND_NEW_ARRIVALS = f"""
SELECT 'file' AS feed, source_name, 1 + (arrived_at > '2024-03-08')::INT AS run_no, {CUSTOMER_COLUMNS}
FROM ({STREAM_INCOMING}) JOIN incoming_files USING (delivery_id)
UNION ALL
SELECT 'api', file_name, 1 + (fetched_at > '2024-03-08')::INT, {CUSTOMER_COLUMNS} FROM ({API_RECORDS})
WHERE request_id IN ({_LATEST_RESPONSES})
UNION ALL
SELECT 'database', 'source_data_1', 1, {CUSTOMER_COLUMNS} FROM raw_customers
WHERE updated_at > '2024-03-01' AND landed_at <= '2024-03-08'
UNION ALL
SELECT 'database', 'source_data_2', 2, {CUSTOMER_COLUMNS} FROM raw_customers WHERE updated_at > '2024-03-08'
"""

SOURCES_TO_ROLLING_METRICS = rolling_metrics_sql(EXTRACT_AND_LAND)
