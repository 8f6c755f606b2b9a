"""Plain Parquet zones: directories that are fully overwritten by one job and readable by any tool."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import CUSTOMER
from daybook.storage.folders import Folder
from daybook.storage.store import TableStore
from daybook.storage.tables import RAW_ZONE

# Entries Spark creates in an output directory: part files, partition directories and internal markers.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-\d+-.*|\w+=.*|_SUCCESS|_temporary|__magic.*|\.spark-staging-.*|\..*\.crc"
)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight customer columns from a raw zone. Columns missing from a file are null.

    ``path`` is either plain Parquet or a lake written by the extraction jobs.
    """
    lake = TableStore(spark, path)
    if lake.version:
        return lake.read(RAW_ZONE).to(CUSTOMER)
    return spark.read.schema(CUSTOMER).parquet(path).to(CUSTOMER)


def read_zone(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone using the schema stored in its files."""
    return spark.read.parquet(path)


def write_zone(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the zone at ``path`` with ``df`` and return a DataFrame over the written files."""
    validate_overwrite(path, df)
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def validate_overwrite(path: str, df: DataFrame) -> None:
    """Raise ``ValueError`` if ``path`` contains input files of ``df`` or anything but previous Spark output."""
    target = Folder(df.sparkSession, path)
    entries = target.names()
    if entries and any(map(target.contains, df.inputFiles())):
        raise ValueError(f"{path} holds this job's input and cannot also be its output")
    if target.is_file() or not all(map(_OUTPUT_ENTRY_PATTERN.fullmatch, entries)):
        raise ValueError(f"{path} holds files that no job wrote")
