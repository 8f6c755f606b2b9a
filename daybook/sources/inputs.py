"""Batch and streaming readers for Parquet input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from daybook.schemas import INPUT_TABLES
from daybook.storage.folders import Folder

FILES_PER_BATCH = 1_000


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream, starting from its first file."""
    return stream_parquet(
        spark, input_path(data_dir, table_name), INPUT_TABLES[table_name]
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A single file is read as a bounded stream."""
    if Folder(spark, path).is_file():
        # Spark's file source accepts only directories and globs, so express the file path as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return file_stream(spark, files_per_batch).schema(schema).parquet(path)


def file_stream(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that limits the number of files per micro-batch.

    ``maxFileAge`` is raised because by default Spark ignores files over a week older than the newest.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
