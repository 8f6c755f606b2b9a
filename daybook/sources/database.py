"""Read and write tables over JDBC. The caller supplies the connection details and credentials."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.types import StructType

from daybook.operators.frames import create_single_row_df
from daybook.schemas import CUSTOMER, STRING
from daybook.session import is_local_mode
from daybook.sources.feed import Feed

JDBC_CONFIG_PREFIX = "spark.daybook.jdbc."
EMBEDDED_JDBC_URL = "jdbc:derby:memory:daybook;create=true"

_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcTable:
    """A table and its connection settings. ``options`` are Spark JDBC options, such as ``user``."""

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def settings(self) -> dict[str, object]:
        defaults = {
            "fetchsize": 10_000,
            "batchsize": 10_000,
            "numPartitions": self.connections,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": self.table}

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        partition_column: str,
        lower_bound: object,
        upper_bound: object,
    ) -> DataFrame:
        """Read the whole table in parallel. The bounds set the partition stride and do not filter rows."""
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        df = (
            spark.read.format("jdbc")
            .options(**self.settings(), **partition_options)
            .load()
        )
        return df.select(*(col(column.name).cast(column.dataType) for column in schema))


def get_jdbc_table(spark: SparkSession, table: str) -> JdbcTable:
    """Build a ``JdbcTable`` from the session's ``spark.daybook.jdbc.*`` settings.

    ``url`` is required on a cluster; all other settings are passed through as JDBC options. Local
    mode defaults to an embedded in-memory database, which is suitable for testing only.
    """
    settings = spark.conf.getAll.items()
    options = {
        name.removeprefix(JDBC_CONFIG_PREFIX): value
        for name, value in settings
        if name.startswith(JDBC_CONFIG_PREFIX)
    }
    if "url" not in options and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_CONFIG_PREFIX}url to a database that every executor can reach"
        )
    return JdbcTable(options.pop("url", EMBEDDED_JDBC_URL), table, options)


def filter_updated_since(df: DataFrame, last_execution: datetime) -> DataFrame:
    """Return rows updated strictly after ``last_execution``, including future-dated rows."""
    return df.filter(col("updated_at") > lit(last_execution))


def read_jdbc_since(
    spark: SparkSession, source: JdbcTable, last_execution: datetime, now: datetime
) -> DataFrame:
    """Read customers updated since the last execution, pushing the filter down to the database.

    The read is partitioned by ``updated_at``, with ``now`` as a bound, because ids can be heavily skewed.
    """
    lower_bound, upper_bound = sorted((last_execution, now))
    return filter_updated_since(
        source.read(
            spark,
            CUSTOMER,
            "updated_at",
            lower_bound.isoformat(),
            upper_bound.isoformat(),
        ),
        last_execution,
    )


def write_jdbc_staging(
    df: DataFrame, target: JdbcTable, partition_column: str
) -> DataFrame:
    """Overwrite ``target`` with ``df`` and read it back, partitioned by the numeric ``partition_column``.

    If an executor is lost just after committing its insert, Spark retries the task and duplicates rows.
    The row count is therefore verified, and the write is retried on a mismatch. ``df`` is read more
    than once, by as few tasks as there are connections, so it should be materialized first.
    """
    expected_count, lower_bound, upper_bound = df.agg(
        count("*"), F.min(partition_column), F.max(partition_column)
    ).first()
    for _ in range(_MAX_WRITE_ATTEMPTS):
        df.write.format("jdbc").options(**target.settings(), truncate=True).save(
            mode="overwrite"
        )
        written_df = target.read(
            df.sparkSession,
            df.schema,
            partition_column,
            lower_bound or 0,
            upper_bound or 0,
        )
        if written_df.count() == expected_count:
            return written_df
    raise RuntimeError(
        f"{target.table} does not hold the {expected_count} rows written to it"
    )


def build_database_feed(
    df: DataFrame, source_name: str, extracted_at: datetime
) -> Feed:
    """Build a feed with the extracted rows as a single delivery that replaces the previous extract."""
    arrived_at = lit(extracted_at).alias("arrived_at")
    key_columns = (
        lit(source_name).alias("source_name"),
        unix_micros(lit(extracted_at)).alias("delivery_id"),
    )
    records_df = df.select(
        *key_columns, lit(None).cast(STRING).alias("data_type"), *CUSTOMER.names
    )
    return Feed(
        "database",
        create_single_row_df(df.sparkSession, *key_columns, arrived_at),
        records_df,
    )
