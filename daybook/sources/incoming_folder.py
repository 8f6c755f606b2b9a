"""Read deliveries from files in a directory, leaving the source files in place.

The directory is listed through the Hadoop FileSystem API because Spark's listing skips empty and
hidden files. Every listed file is tracked: it yields records, has no records, or is quarantined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructField

from daybook.functions.parsing import parse_as_type
from daybook.operators.frames import create_empty_df, union_sources
from daybook.operators.keyed import broadcast_if_small
from daybook.schemas import CUSTOMER, LONG, STRING, TIMESTAMP, build_schema
from daybook.session import checkpoint_to_shared_dir
from daybook.sources.feed import CUSTOMER_STRING_SCHEMA
from daybook.sources.files import (
    CSV,
    JSON,
    PARQUET,
    ParsedFiles,
    data_lines,
    parse_lines,
    percent_decode,
)
from daybook.storage.folders import Folder, ListedFile, mount_file

_DELIVERY_SCHEMA = build_schema(
    delivery_id=LONG,
    file_name=STRING,
    arrived_at=TIMESTAMP,
    data_type=STRING,
    size=LONG,
    path=STRING,
    fault=STRING,
)
_SPLIT_LINE_SCHEMA = build_schema(
    path=STRING, split_start=LONG, row=LONG, line=STRING, record=CUSTOMER_STRING_SCHEMA
)

# Spark error classes and exceptions caused by a bad input file. Any other error fails the job.
_FILE_ERROR_PATTERN = re.compile(
    r"FAILED_READ_FILE[.\w]*|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_\w+|PARQUET_TYPE_\w+|COLUMN_ALREADY_EXISTS"
    r"|UNABLE_TO_INFER_SCHEMA|PATH_NOT_FOUND|URISyntaxException|FileNotFoundException"
)


def list_deliveries(spark: SparkSession, incoming_dir: str) -> list[ListedFile]:
    """Recursively list files with a supported extension. Modification time serves as arrival time."""
    return [
        file
        for file in Folder(spark, incoming_dir).files()
        if file.name.endswith((CSV, JSON, PARQUET))
    ]


def delivery_id(file: ListedFile) -> int:
    """Hash the modification time and URI into an ID, so an overwritten file is a new delivery."""
    digest = hashlib.sha256(
        f"{file.modified_at.isoformat()} {file.uri}".encode()
    ).digest()
    return int.from_bytes(digest[:8], signed=True)


def build_deliveries_df(
    spark: SparkSession, files: Sequence[ListedFile], **extra_columns: Sequence
) -> DataFrame:
    records = (
        {
            "delivery_id": delivery_id(file),
            "file_name": file.name,
            "arrived_at": file.modified_at,
            "size": file.size,
        }
        | {name: values[index] for name, values in extra_columns.items()}
        for index, file in enumerate(files)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(_DELIVERY_SCHEMA))
    )


def read_incoming(spark: SparkSession, files: Sequence[ListedFile]) -> ParsedFiles:
    """Read files using the same rules as ``parse_deliveries``. Large files are split across tasks."""
    aliased_files, options = _alias_hidden_files(files)
    non_empty_files = [file for file in aliased_files if file.size]
    read_files = partial(_read_with_error_isolation, spark, options)
    text_dfs, text_errors = read_files(
        _read_text_lines,
        [file for file in non_empty_files if not file.name.endswith(PARQUET)],
    )
    parquet_dfs, parquet_errors = read_files(
        _read_parquet_rows,
        [file for file in non_empty_files if file.name.endswith(PARQUET)],
    )
    errors = list(map((text_errors | parquet_errors).get, aliased_files))
    deliveries_df = build_deliveries_df(
        spark, files, path=[file.path for file in aliased_files], fault=errors
    )

    lines_df = union_sources(create_empty_df(spark, _SPLIT_LINE_SCHEMA), *text_dfs)
    splits_df = lines_df.groupBy("path", "split_start").agg(
        F.max("row").alias("last_row"), count("*").alias("lines")
    )
    last_line = F.sum("lines").over(Window.partitionBy("path").orderBy("split_start"))
    offsets_df = checkpoint_to_shared_dir(
        splits_df.withColumn("last_line", last_line).join(deliveries_df, "path")
    )
    numbered_df = lines_df.join(
        broadcast_if_small(offsets_df, offsets_df.count()), ["path", "split_start"]
    ).withColumn(
        "line_no", (col("last_line") - col("last_row") + col("row")).cast("int")
    )
    parquet_df = union_sources(
        create_empty_df(spark, build_schema(CUSTOMER, path=STRING)), *parquet_dfs
    )
    return ParsedFiles(
        deliveries_df,
        data_lines(numbered_df),
        parquet_df.join(broadcast_if_small(deliveries_df, len(files)), "path"),
    )


def _alias_hidden_files(
    files: Sequence[ListedFile],
) -> tuple[list[ListedFile], dict[ListedFile, dict[str, str]]]:
    """Alias files prefixed with "_" or ".", which Spark ignores. Return all files and their read options."""
    files_with_options = [
        (
            mount_file(file, f"delivery.{file.name.rpartition('.')[2]}")
            if file.name.startswith(("_", "."))
            else (file, {})
        )
        for file in files
    ]
    return [file for file, _ in files_with_options], dict(files_with_options)


def _classify_file_error(error: Exception) -> str:
    if match := _FILE_ERROR_PATTERN.search(str(error)):
        return match[0]
    raise error


def _read_with_error_isolation(
    spark: SparkSession,
    options: Mapping[ListedFile, Mapping[str, str]],
    read: Callable[[DataFrameReader, list[str]], DataFrame],
    files: Sequence[ListedFile],
) -> tuple[list[DataFrame], dict[ListedFile, str]]:
    """Return checkpointed DataFrames and per-file errors, bisecting failed reads to isolate bad files."""
    if not files:
        return [], {}
    reader = spark.read.options(
        **{name: value for file in files for name, value in options[file].items()}
    )
    try:
        return [
            checkpoint_to_shared_dir(
                read(
                    reader,
                    [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.uri) for file in files],
                )
            )
        ], {}
    except (PySparkException, Py4JJavaError) as error:
        if len(files) == 1:
            return [], {files[0]: _classify_file_error(error)}
    left_dfs, left_errors = _read_with_error_isolation(
        spark, options, read, files[: len(files) // 2]
    )
    right_dfs, right_errors = _read_with_error_isolation(
        spark, options, read, files[len(files) // 2 :]
    )
    return left_dfs + right_dfs, left_errors | right_errors


def _source_file_path() -> Column:
    return regexp_replace(
        percent_decode("_metadata.file_path"), r"^[^/]*:(//[^/]*)?", ""
    ).alias("path")


def _read_text_lines(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Read and parse text lines. Row IDs are consecutive within a split and are used to derive line numbers."""
    lines_df = reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        _source_file_path(),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return parse_lines(lines_df, col("path"))


def _read_parquet_rows(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Read Parquet with its source schema. Columns with mismatched types are cast to string and parsed."""
    df = reader.parquet(*paths, mergeSchema=True, recursiveFileLookup=True)
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        source_type = source_types.get(field.name)
        if source_type == field.dataType:
            return col(field.name)
        source_col = (
            col(field.name) if isinstance(source_type, AtomicType) else lit(None)
        )
        return parse_as_type(source_col.cast(STRING), field.dataType).alias(field.name)

    return df.select(*map(conform_column, CUSTOMER), _source_file_path())
