"""Table definitions for the warehouse, the data lake and the streaming jobs."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

from daybook import schemas
from daybook.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from daybook.storage.store import Table

# Warehouse

CUSTOMERS = Table("dwh_customers", schemas.WAREHOUSE_CUSTOMER, key="customer_id")
CUSTOMERS_BACKUP = Table("customers_backup", schemas.WAREHOUSE_CUSTOMER)
METRICS = Table("customer_metrics", schemas.WAREHOUSE_METRIC)
QUALITY_CHECKS = Table("dq_checks", schemas.QUALITY_CHECK)
TRANSACTIONS = Table(
    "transactions",
    build_schema(schemas.TRANSACTION, partition_name=STRING, loaded_on=DATE),
    "partition_name",
    gather=True,
    sort_by=("transaction_date",),
)

CUSTOMER_REJECTS = Table(
    "customer_rejects",
    build_schema(schemas.ENRICHED_CUSTOMER, reason=STRING, run_date=DATE),
    "run_date",
    gather=True,
)
METRIC_REJECTS = Table(
    "metric_rejects",
    build_schema(
        metric_date=DATE,
        segment=STRING,
        tier=STRING,
        customer_count=LONG,
        total_value=DecimalType(38, 2),
        avg_discount=DecimalType(38, 2),
        reason=STRING,
    ),
    "metric_date",
)
TRANSACTION_REJECTS = Table(
    "transaction_rejects",
    build_schema(schemas.TRANSACTION, reason=STRING, loaded_on=DATE),
)

RUN_HISTORY = Table(
    "run_history",
    build_schema(
        run_date=DATE,
        backed_up=LONG,
        extracted=LONG,
        rejected=LONG,
        inserted=LONG,
        updated=LONG,
        last_partition_day=DATE,
        rows_moved=LONG,
        default_rows=LONG,
        null_emails=LONG,
    ),
)

ROLLBACK_REQUESTS = Table(
    "rollback_requests", build_schema(rollback_date=DATE, request_body=STRING)
)
ROLLBACK_NOTICES = Table(
    "rollback_notices",
    build_schema(
        rollback_date=DATE, cause=STRING, completed_at=TIMESTAMP, rollback_no=INT
    ),
)
HANDLED_TRIGGERS = Table(
    "handled_triggers",
    build_schema(received_at=TIMESTAMP, alertname=STRING, instance=STRING),
)

# Lake

RAW_ZONE = Table(
    "raw_zone",
    build_schema(
        schemas.CUSTOMER,
        feed=STRING,
        source_name=STRING,
        delivery_id=LONG,
        route=STRING,
        run_no=INT,
        shard=STRING,
    ),
    "shard",
)
LANDED_DELIVERIES = Table(
    "landed_deliveries",
    build_schema(
        feed=STRING,
        source_name=STRING,
        arrived_at=TIMESTAMP,
        delivery_id=LONG,
        shard=STRING,
    ),
)
FILE_QUARANTINE = Table(
    "file_quarantine",
    build_schema(
        source_id=LONG, file_name=STRING, reason=STRING, content=STRING, line_no=INT
    ),
)
RESPONSE_QUARANTINE = Table(
    "response_quarantine",
    build_schema(
        source_id=LONG,
        file_name=STRING,
        reason=STRING,
        content=STRING,
        url=STRING,
        http_status=INT,
    ),
)
TAKEN_RESPONSES = Table(
    "taken_responses", build_schema(request_id=LONG, fetched_at=TIMESTAMP)
)
TAKEN_DELIVERIES = Table(
    "taken_deliveries", build_schema(delivery_id=LONG, arrived_at=TIMESTAMP)
)
DATABASE_EXTRACTS = Table(
    "database_extracts",
    build_schema(build_schema(run_no=INT), schemas.CUSTOMER),
    "run_no",
)
CLEANED_ZONE = Table(
    "cleaned_zone", build_schema(schemas.CUSTOMER, run_date=DATE), "run_date"
)
ENRICHED_ZONE = Table(
    "enriched_zone", build_schema(schemas.ENRICHED_CUSTOMER, run_date=DATE), "run_date"
)

# Warehouse and lake: deleted row counts per rollback and table.

DELETIONS = Table(
    "deletions",
    build_schema(
        rollback_date=DATE, target=STRING, cause=STRING, row_count=LONG, rollback_no=INT
    ),
)

# Customer streams. METRIC_TERMS holds each customer's contribution to the metrics for its creation date.

CLEANED = Table("cleaned_customers", schemas.CUSTOMER, key="id")
METRIC_TERMS = Table(
    "metric_terms",
    build_schema(
        id=LONG,
        metric_date=STRING,
        created_at=TIMESTAMP,
        customer_segment=STRING,
        tier_name=STRING,
        discounted_value=DOUBLE,
        discount=DOUBLE,
    ),
    key="id",
)
DAILY_METRICS = Table("daily_metrics", schemas.DAILY_METRIC)

# Upsert stream state: each customer's latest valid version, and whether another job had loaded the customer.

WINNERS = Table(
    "stream_winners",
    build_schema(schemas.CUSTOMER, load_date=TIMESTAMP, is_established=BOOLEAN),
    key="id",
)
STREAM_REJECTS = Table(
    "stream_rejects", build_schema(schemas.ENRICHED_CUSTOMER, reason=STRING)
)

# Monitoring streams. The day and hour columns count days and hours since the Unix epoch.

COUNTED_LINES = Table(
    "counted_lines",
    build_schema(
        host=STRING,
        log_file=STRING,
        line_no=LONG,
        raw=STRING,
        logged_at=TIMESTAMP,
        log_level=STRING,
        day=LONG,
    ),
    "day",
    gather=True,
)
ERROR_RATES = Table(
    "error_rates",
    build_schema(
        host=STRING,
        period_start=TIMESTAMP,
        line_count=LONG,
        error_count=LONG,
        error_share=DOUBLE,
        day=LONG,
    ),
    "day",
    gather=True,
)

_SERIES = build_schema(
    labels_hash=LONG, metric=STRING, label_set=STRING, instance=STRING
)
LAST_IDLE_POINTS = Table(
    "last_idle_points",
    build_schema(_SERIES, step_time=TIMESTAMP, ts=TIMESTAMP, value=DOUBLE, hour=LONG),
    "hour",
)
CPU_USAGE = Table(
    "cpu_usage",
    build_schema(instance=STRING, step_time=TIMESTAMP, cpu_percent=DOUBLE, hour=LONG),
    "hour",
)

ALERT_MEMBERS = Table(
    "alert_members",
    build_schema(
        member=STRING,
        alertname=STRING,
        severity=STRING,
        instance=STRING,
        received_at=TIMESTAMP,
        status=STRING,
    ),
    key="member",
)
ALERT_GROUPS = Table(
    "alert_groups",
    build_schema(
        receiver=STRING,
        alertname=STRING,
        member_count=LONG,
        firing_members=LONG,
        is_firing=BOOLEAN,
        last_received_at=TIMESTAMP,
    ),
)
