"""Parse customer records from stored HTTP API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, posexplode, when

from daybook.functions.parsing import parse_json_array, cast_fields
from daybook.operators.frames import with_column_computed_once
from daybook.schemas import CUSTOMER, STRING
from daybook.session import checkpoint_to_shared_dir
from daybook.sources.feed import CUSTOMER_STRING_SCHEMA, Feed

HTTP_OK = 200


def _with_parsed_records(responses_df: DataFrame) -> DataFrame:
    """Add a ``records`` column, which is null unless the request succeeded and its entire body parses."""
    if "records" in responses_df.columns:
        return responses_df
    body = when(col("http_status") == HTTP_OK, col("body"))
    return with_column_computed_once(
        responses_df, "records", parse_json_array(body, CUSTOMER_STRING_SCHEMA)
    )


def materialize_parsed_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``size`` and parsed ``records`` and checkpoint for reuse. Only failed responses keep their ``body``."""
    if "records" in responses_df.columns:
        return responses_df
    parsed_df = _with_parsed_records(
        responses_df.withColumn("size", octet_length("body"))
    )
    return checkpoint_to_shared_dir(
        parsed_df.withColumn("body", when(col("records").isNull(), col("body")))
    )


def api_records(responses_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one typed row per customer object, with ``keep_columns`` and a 1-based ``record_no``."""
    exploded_df = _with_parsed_records(responses_df).select(
        *keep_columns, posexplode("records").alias("index", "record")
    )
    return exploded_df.select(
        *keep_columns,
        (col("index") + 1).alias("record_no"),
        *cast_fields(col("record"), CUSTOMER),
    )


def get_failed_responses(responses_df: DataFrame) -> DataFrame:
    """Return failed requests and malformed responses in the quarantine schema."""
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .otherwise("bad_body")
    )
    failed_df = _with_parsed_records(responses_df).filter(col("records").isNull())
    return failed_df.select(
        lit("api").alias("feed"),
        col("request_id").alias("source_id"),
        lit(None).cast("int").alias("line_no"),
        "file_name",
        reason.alias("reason"),
        col("body").alias("content"),
        "url",
        "http_status",
    )


def build_api_feed(responses_df: DataFrame) -> Feed:
    """Build a feed with one delivery per accepted response, using its file name as the source name.

    Failed responses never overwrite an earlier delivery.
    """
    renamed_df = materialize_parsed_responses(responses_df).withColumnsRenamed(
        {
            "file_name": "source_name",
            "fetched_at": "arrived_at",
            "request_id": "delivery_id",
        }
    )
    accepted_df = renamed_df.dropna(subset=["records"]).select(
        "source_name", "arrived_at", "delivery_id", "size"
    )
    records_df = api_records(renamed_df, "source_name", "delivery_id").drop("record_no")
    return Feed(
        "api", accepted_df, records_df.withColumn("data_type", lit(None).cast(STRING))
    )
