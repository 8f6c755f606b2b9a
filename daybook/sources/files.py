"""Parse customer records from delivered CSV, JSON and Parquet files.

Deliveries arrive as a table with one file's content per row, or as files in a directory
(``incoming_folder``). Text from both is split into lines, so the same parser validates it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    posexplode,
    replace,
    split,
    url_decode,
    when,
)

from daybook.functions.parsing import parse_csv_record, parse_json_object, cast_fields
from daybook.operators.frames import union_sources, with_column_computed_once
from daybook.schemas import CUSTOMER, LONG, STRING
from daybook.sources.feed import CUSTOMER_STRING_SCHEMA, Feed

CSV, JSON, PARQUET = ".csv", ".json", ".parquet"
FILE_FEED = "file"

# Estimated size of a record delivered as a struct rather than as text.
_RECORD_BYTES = 150
_DELIVERY_COLUMNS = ("delivery_id", "file_name", "arrived_at", "data_type")


def _has_extension(*extensions: str) -> Column:
    return col("file_name").rlike(rf"(?:{'|'.join(map(re.escape, extensions))})\z")


class ParsedFiles(NamedTuple):
    """Accepted ``deliveries``, the parsed data ``lines`` of their text files and their ``parquet_records``.

    Each delivery has a ``size`` in bytes and, if its file could not be opened, an error in ``fault``.
    """

    deliveries: DataFrame
    lines: DataFrame
    parquet_records: DataFrame

    def records(self) -> DataFrame:
        """Return one typed row per parsed record, with its delivery metadata columns."""
        valid_df = self.lines.dropna(subset=["record"]).select(
            *_DELIVERY_COLUMNS, *cast_fields(col("record"), CUSTOMER)
        )
        return valid_df.unionByName(self.parquet_records.select(*valid_df.columns))

    def unreadable(self) -> DataFrame:
        """Return malformed lines and files that could not be opened, in the quarantine schema."""
        return union_sources(
            _to_quarantine_rows(
                self.lines.filter(col("record").isNull()), "bad_line", "line", "line_no"
            ),
            _to_quarantine_rows(
                self.deliveries.dropna(subset=["fault"]), "bad_file", "fault"
            ),
        )

    def feed(self) -> Feed:
        records_df = (
            self.records()
            .drop("arrived_at")
            .withColumnRenamed("file_name", "source_name")
        )
        return Feed(FILE_FEED, to_feed_deliveries(self.deliveries), records_df)


def to_feed_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.select(
        col("file_name").alias("source_name"), "arrived_at", "delivery_id", "size"
    )


def parse_lines(lines_df: DataFrame, file_name: Column) -> DataFrame:
    """Parse each ``line`` into a ``record`` column, keeping the raw text only if parsing fails."""
    line = col("line")
    record = when(file_name.endswith(CSV), parse_csv_record(line, CUSTOMER.names))
    parsed_df = with_column_computed_once(
        lines_df,
        "record",
        record.otherwise(parse_json_object(line, CUSTOMER_STRING_SCHEMA)),
    )
    return parsed_df.withColumn("line", when(col("record").isNull(), line))


def data_lines(parsed_df: DataFrame) -> DataFrame:
    """Drop empty lines and the first line of each CSV file, which is always treated as a header."""
    is_header = col("file_name").endswith(CSV) & (col("line_no") == 1)
    return parsed_df.filter(~is_header & ~col("line").eqNullSafe(""))


def _to_quarantine_rows(
    df: DataFrame, reason: str, content_column: str, *extra_columns: str
) -> DataFrame:
    return df.select(
        lit(FILE_FEED).alias("feed"),
        col("delivery_id").alias("source_id"),
        "file_name",
        lit(reason).alias("reason"),
        col(content_column).alias("content"),
        *extra_columns,
    )


def parse_deliveries(deliveries_df: DataFrame) -> ParsedFiles:
    """Parse a table of deliveries, skipping unsupported file extensions. Matching is case-sensitive."""
    text_files_df = deliveries_df.filter(_has_extension(CSV, JSON))
    lines_df = text_files_df.select(
        *_DELIVERY_COLUMNS, posexplode(split("body", r"\r?\n")).alias("index", "line")
    )
    parquet_df = deliveries_df.filter(_has_extension(PARQUET)).select(
        *_DELIVERY_COLUMNS, explode("parquet_rows").alias("record")
    )
    size = coalesce(
        octet_length("body"), array_size("parquet_rows.id").cast(LONG) * _RECORD_BYTES
    ).alias("size")
    null_fault = lit(None).cast(STRING).alias("fault")
    return ParsedFiles(
        deliveries_df.filter(_has_extension(CSV, JSON, PARQUET)).select(
            *_DELIVERY_COLUMNS, size, null_fault
        ),
        data_lines(
            parse_lines(
                lines_df.withColumn("line_no", col("index") + 1), col("file_name")
            )
        ),
        parquet_df.dropna(subset=["record"]).select(*_DELIVERY_COLUMNS, "record.*"),
    )


def ignored_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return deliveries with unsupported file extensions in the quarantine schema."""
    return _to_quarantine_rows(
        deliveries_df.filter(~_has_extension(CSV, JSON, PARQUET)),
        "ignored_name",
        "body",
        "parquet_rows",
    )


def percent_decode(column_name: str) -> Column:
    """Decode a percent-encoded file name or path from ``_metadata``, preserving literal "+" characters."""
    return url_decode(replace(column_name, lit("+"), lit("%2B")))
