"""Ingest customer files into the raw zone as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.routing import RouteRule
from daybook.plans.landing import land_raw, list_pending_files
from daybook.schemas import CUSTOMER
from daybook.session import new_run_dir
from daybook.sources.files import parse_deliveries
from daybook.sources.incoming_folder import read_incoming
from daybook.sources.inputs import FILES_PER_BATCH
from daybook.storage.store import Change, TableStore, append
from daybook.storage.tables import FILE_QUARANTINE, RAW_ZONE
from daybook.streaming.batches import run, run_into_store


def stream_deliveries(
    incoming_files: DataFrame,
    lake_dir: str,
    rules: Sequence[RouteRule] = (),
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest a stream of deliveries, keeping the latest arrival per name regardless of processing order."""

    def process_batch(lake: TableStore, batch_df: DataFrame) -> list[Change]:
        return land_raw(lake, [parse_deliveries(batch_df).feed()], rules)

    return _read_raw_zone(
        run_into_store(incoming_files, lake_dir, "deliveries", process_batch, every)
    )


def stream_folder(
    spark: SparkSession,
    incoming_dir: str,
    lake_dir: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Recursively ingest new and overwritten files from a directory, leaving the source files in place.

    Spark's file source processes each path only once, so each trigger compares the directory listing
    with the files already ingested. Unreadable input goes to the lake's file quarantine.
    """

    def ingest_new_files(*_: object) -> None:
        lake = TableStore(spark, lake_dir)
        files = list_pending_files(lake, incoming_dir)
        for start in range(0, len(files), FILES_PER_BATCH):
            parsed_files = read_incoming(spark, files[start : start + FILES_PER_BATCH])
            lake.commit(
                *land_raw(lake, [parsed_files.feed()]),
                append(FILE_QUARANTINE, parsed_files.unreadable()),
            )

    if every:
        trigger_df = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
        run(
            trigger_df.writeStream.foreachBatch(ingest_new_files),
            new_run_dir(spark, "ticks"),
            every,
        )
    else:
        ingest_new_files()
    return _read_raw_zone(TableStore(spark, lake_dir))


def _read_raw_zone(lake: TableStore) -> DataFrame:
    return lake.read(RAW_ZONE).select(
        "source_name", "delivery_id", "route", *CUSTOMER.names
    )
