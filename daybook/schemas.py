"""Schemas for the input tables, lake zones and warehouse. Every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMER = build_schema(
    id=LONG,
    name=STRING,
    email=STRING,
    phone=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    status=STRING,
    value=DOUBLE,
)

ENRICHED_CUSTOMER = build_schema(
    CUSTOMER,
    tier_id=INT,
    tier_name=STRING,
    discount=DOUBLE,
    discounted_value=DOUBLE,
    customer_segment=STRING,
    full_name=STRING,
)

DAILY_METRIC = build_schema(
    metric_date=STRING,
    customer_segment=STRING,
    tier_name=STRING,
    customer_count=LONG,
    total_value=DOUBLE,
    avg_discount=DOUBLE,
)

STAGED_CUSTOMER = build_schema(
    customer_id=LONG,
    full_name=STRING,
    email=STRING,
    phone=STRING,
    status=STRING,
    tier_name=STRING,
    customer_segment=STRING,
    original_value=MONEY,
    discounted_value=MONEY,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

WAREHOUSE_CUSTOMER = build_schema(STAGED_CUSTOMER, load_date=TIMESTAMP)

WAREHOUSE_METRIC = build_schema(
    metric_date=DATE,
    segment=STRING,
    tier=STRING,
    customer_count=LONG,
    total_value=DecimalType(15, 2),
    avg_discount=DecimalType(5, 2),
)

QUALITY_CHECK = build_schema(
    check_date=DATE, check_name=STRING, passed=BOOLEAN, records_checked=LONG
)

TRANSACTION = build_schema(
    transaction_id=LONG,
    customer_id=LONG,
    amount=MONEY,
    transaction_date=TIMESTAMP,
    category=STRING,
)

INPUT_TABLES = {
    "raw_customers": build_schema(CUSTOMER, landed_at=TIMESTAMP),
    "api_responses": build_schema(
        request_id=LONG,
        url=STRING,
        file_name=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "incoming_files": build_schema(
        delivery_id=LONG,
        file_name=STRING,
        arrived_at=TIMESTAMP,
        data_type=STRING,
        body=STRING,
        parquet_rows=ArrayType(CUSTOMER),
    ),
    "customer_transactions": TRANSACTION,
    "dwh_customers": WAREHOUSE_CUSTOMER,
    "customers_backup": WAREHOUSE_CUSTOMER,
    "enriched_zone": build_schema(ENRICHED_CUSTOMER, run_date=DATE, zone_copy=STRING),
    "customer_metrics": WAREHOUSE_METRIC,
    "dq_checks": QUALITY_CHECK,
    "log_lines": build_schema(
        host=STRING, log_file=STRING, line_no=LONG, ingested_at=TIMESTAMP, raw=STRING
    ),
    "metric_samples": build_schema(
        metric=STRING, labels=MapType(STRING, STRING), ts=TIMESTAMP, value=DOUBLE
    ),
    "alerts": build_schema(received_at=TIMESTAMP, payload=STRING),
}
