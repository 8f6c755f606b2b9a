"""Tests that streaming results are independent of batch size, input order and restarts."""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook.functions.times import utc_datetime
from daybook.plans.loading import append_checks, load_metrics
from daybook.plans.recovery import backup_customers, restore_warehouse, rollback_day
from daybook.queries import (
    logs_sql,
)
from daybook.queries.calendar import CURRENT_LOAD_TIME, CURRENT_RUN_DAY
from daybook.schemas import CUSTOMER, INPUT_TABLES
from daybook.sources.inputs import stream_parquet
from daybook.storage import upserts
from daybook.storage.store import TableStore
from daybook.storage.tables import CUSTOMERS, FILE_QUARANTINE, RAW_ZONE, STREAM_REJECTS
from daybook.streaming import customers
from daybook.streaming.alerts import stream_alert_groups, stream_rollback_days
from daybook.streaming.incoming import stream_folder
from daybook.streaming.logs import stream_error_rates, stream_log_folder, stream_logs
from daybook.streaming.transactions import stream_transactions
from tests.helpers import arrow_table, assert_matches_sql, collect_sorted_rows

upsert = partial(customers.stream_upsert_customers, load_time=CURRENT_LOAD_TIME)


def write_input_slices(
    data_dir: str, table_name: str, output_dir: Path, *offsets: int
) -> None:
    """Write one Parquet file per offset, containing every fourth row of the table from that offset."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    for offset in offsets:
        pq.write_table(
            table.take(list(range(offset, table.num_rows, 4))),
            output_dir / f"{offset}.parquet",
        )


def test_log_stream_resumes_with_unindexed_lines(spark, awkward_dir, tmp_path_factory):
    lines_dir = tmp_path_factory.mktemp("lines")
    index_dir = tmp_path_factory.mktemp("index")
    for offsets in ((3, 1), (), (2, 0)):
        write_input_slices(awkward_dir, "log_lines", lines_dir, *offsets)
        lines_df = stream_parquet(
            spark, str(lines_dir), INPUT_TABLES["log_lines"], files_per_batch=1
        )
        index_df = stream_logs(lines_df, str(index_dir))
    assert_matches_sql(index_df, awkward_dir, logs_sql.STREAM_LOGS)


def test_multi_file_log_batch_writes_one_file_per_daily_partition(
    spark, awkward_dir, tmp_path_factory
):
    lines_dir = tmp_path_factory.mktemp("lines")
    index_dir = tmp_path_factory.mktemp("index")
    write_input_slices(awkward_dir, "log_lines", lines_dir, 0, 1, 2, 3)
    stream_logs(
        stream_parquet(spark, str(lines_dir), INPUT_TABLES["log_lines"]), str(index_dir)
    )
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in index_dir.glob("index_name=*")
    } == {1}


def write_change_file(changes_dir, number, day, **fields):
    record = {
        "id": number,
        "created_at": utc_datetime(2024, 1, day),
        "updated_at": utc_datetime(2024, 3, day),
        **fields,
    }
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table(CUSTOMER, [record]), changes_dir / f".{file_name}")
    (changes_dir / f".{file_name}").rename(changes_dir / file_name)


@contextmanager
def left_running(spark, job):
    """Run a streaming job in a background thread and yield a function that polls until a condition is true."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, every=timedelta(seconds=1))

        def wait_until(condition):
            deadline = time.monotonic() + 180
            while not condition():
                assert not future.done() or future.result() is None
                assert time.monotonic() < deadline
                time.sleep(0.2)

        try:
            yield wait_until
        finally:
            for query in spark.streams.active:
                query.stop()


def test_downstream_jobs_see_all_batches_of_running_stream(
    spark, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(upserts, "REWRITE_SHARE", 100)
    changes_dir = tmp_path_factory.mktemp("changes")
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    with left_running(
        spark,
        partial(
            upsert, stream_parquet(spark, str(changes_dir), CUSTOMER), warehouse_dir
        ),
    ) as wait_until:
        for batch_number in (1, 2, 3):
            write_change_file(changes_dir, batch_number, 15)
            wait_until(lambda: TableStore(spark, warehouse_dir).version == batch_number)
        assert collect_sorted_rows(
            TableStore(spark, warehouse_dir).read(CUSTOMERS), "customer_id"
        ) == [(1,), (2,), (3,)]
        assert backup_customers(spark, warehouse_dir, CURRENT_RUN_DAY).count() == 3
        assert (
            collect_sorted_rows(
                load_metrics(spark, warehouse_dir, CURRENT_RUN_DAY), "customer_count"
            )
            == [(1,)] * 3
        )
        assert (
            collect_sorted_rows(
                append_checks(spark, warehouse_dir, CURRENT_RUN_DAY), "records_checked"
            )
            == [(3,)] * 2
        )


@pytest.mark.parametrize(
    "undo",
    [
        lambda spark, store_dir, day: rollback_day(
            spark, store_dir, f"{store_dir}/lake", day
        ),
        restore_warehouse,
    ],
)
def test_upsert_stream_does_not_reapply_rolled_back_version(
    spark, tmp_path_factory, undo
):
    changes_dir = tmp_path_factory.mktemp("changes")
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    TableStore(spark, f"{warehouse_dir}/lake").commit()

    def ingest_change(day, load_day, **fields):
        write_change_file(changes_dir, 1, day, **fields)
        changes_df = stream_parquet(spark, str(changes_dir), CUSTOMER)
        return collect_sorted_rows(
            upsert(
                changes_df, warehouse_dir, load_time=utc_datetime(2024, 3, load_day)
            ),
            "created_at",
            "updated_at",
        )

    ingest_change(1, load_day=1)
    assert (
        ingest_change(2, load_day=2)
        == ingest_change(3, load_day=2, value=1e9)
        == [(utc_datetime(2024, 1, 2), utc_datetime(2024, 3, 2))]
    )
    assert collect_sorted_rows(
        TableStore(spark, warehouse_dir).read(STREAM_REJECTS), "value"
    ) == [(1e9,)]
    undo(spark, warehouse_dir, date(2024, 3, 2))
    assert ingest_change(1, load_day=3) == [
        (utc_datetime(2024, 1, 1), utc_datetime(2024, 3, 1))
    ]


# Per-stream SQL expressions that generate a synthetic input row from the ``id`` column.
_VERSION_EXPRS = (
    "id",
    "timestamp_seconds(id * 500) AS created_at",
    "timestamp_seconds(id) AS updated_at",
    "1D * id AS value",
)
_ALERT_EXPR = "to_json(named_struct('status', 'firing', 'labels', map('instance', string(id)))) AS payload"
GENERATOR_EXPRS = {
    "metrics": _VERSION_EXPRS,
    "upsert": _VERSION_EXPRS,
    "transactions": (
        "id AS transaction_id",
        "timestamp_seconds(id) AS transaction_date",
    ),
    "alert groups": ("timestamp_seconds(id) AS received_at", _ALERT_EXPR),
}


def test_folder_stream_ingests_new_files_and_overwrites_by_file_name(spark, tmp_path):
    def write_incoming_file(relative_path, text, mtime_offset):
        file = tmp_path / "incoming" / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (1_700_000_000 + mtime_offset,) * 2)

    def ingest_and_collect():
        return collect_sorted_rows(
            stream_folder(spark, f"{tmp_path}/incoming", f"{tmp_path}/lake"),
            "source_name",
            "id",
        )

    write_incoming_file("monday/a [1].json", '{"id":1}\n', 1)
    write_incoming_file("monday/b.csv", "header\r\n2,,,,,,,\r\n", 2)
    write_incoming_file("monday/c.csv.tmp", "header\n3,,,,,,,\n", 3)
    assert ingest_and_collect() == [("a [1].json", 1), ("b.csv", 2)]
    write_incoming_file("tuesday/a [1].json", '{"id":4}\n', 4)
    assert ingest_and_collect() == [("a [1].json", 4), ("b.csv", 2)]
    write_incoming_file(
        "tuesday/copied with its old date.json", '{"id":5}\n', -90 * 86_400
    )
    assert ingest_and_collect()[-1] == ("copied with its old date.json", 5)
    write_incoming_file("tuesday/a [1].json", '{"id":6}\nbroken', 5)
    write_incoming_file("wednesday/b.csv", "", 6)
    assert (
        ingest_and_collect()
        == ingest_and_collect()
        == [("a [1].json", 6), ("copied with its old date.json", 5)]
    )
    assert collect_sorted_rows(
        TableStore(spark, f"{tmp_path}/lake").read(FILE_QUARANTINE),
        "line_no",
        "content",
    ) == [(2, "broken")]


def test_folder_stream_runs_until_stopped(spark, tmp_path_factory):
    incoming_dir = tmp_path_factory.mktemp("incoming")
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    (incoming_dir / "a.json").write_text('{"id":1}')
    with left_running(
        spark, partial(stream_folder, spark, str(incoming_dir), lake_dir)
    ) as wait_until:
        wait_until(lambda: TableStore(spark, lake_dir).version)
    assert collect_sorted_rows(TableStore(spark, lake_dir).read(RAW_ZONE), "id") == [
        (1,)
    ]


def test_text_logs_are_indexed_from_a_folder(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    # These log lines are synthetic test data.
    (tmp_path / "logs/my task.log").write_text("2024-01-02 03:04:05,250 ERROR - boom\n")
    (tmp_path / "logs/task.txt").write_text("2024-01-02 03:04:05,250 ERROR - ignored\n")
    index_df = stream_log_folder(spark, f"{tmp_path}/logs", "edge", f"{tmp_path}/index")
    assert collect_sorted_rows(
        index_df, "host", "log_file", "message", "index_name"
    ) == [("edge", "my task.log", "boom", "etl-logs-2024.01.02")]
