"""Daily customer CSV exports that round-trip losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from daybook.schemas import CUSTOMER
from daybook.storage.zones import validate_overwrite

# Standard CSV quoting without whitespace trimming. Nulls are empty fields and empty strings are "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable on read, so cap the file size.
_ROWS_PER_FILE = 1_000_000


def export_path(export_dir: str, day: date) -> str:
    return f"{export_dir}/source_data_{day}"


def export_csv(customers: DataFrame, export_dir: str, day: date) -> None:
    """Overwrite the export for ``day``. Every file has a header, even if there are no rows."""
    path = export_path(export_dir, day)
    validate_overwrite(path, customers)
    writer = customers.to(CUSTOMER).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_exports(
    spark: SparkSession, export_dir: str, days: Sequence[date]
) -> DataFrame:
    """Read the exports for ``days``, adding the export date as ``ds``."""
    # Use a null marker that never occurs in the data; otherwise Spark also reads "" as null.
    reader = spark.read.schema(CUSTOMER).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    exports_df = reader.csv(
        [export_path(export_dir, day) for day in days], mode="FAILFAST"
    )
    day = regexp_extract("_metadata.file_path", r"/source_data_([\d-]+)/[^/]+$", 1)
    return exports_df.select(day.cast("date").alias("ds"), "*")
