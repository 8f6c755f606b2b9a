"""Incremental jobs preserve data from earlier runs and are idempotent on retry."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from daybook.functions.times import utc_datetime
from daybook.operators.enrichment import enrich_customers
from daybook.plans.loading import daily_load, load_customers
from daybook.plans.monitoring import (
    append_log_index,
    downsample_metrics,
    extend_summaries,
)
from daybook.plans.transactions import append_transactions
from daybook.plans.zones import enrich_zone
from daybook.queries import transactions
from daybook.schemas import CUSTOMER
from daybook.storage import upserts
from daybook.storage.store import TableStore, append
from daybook.storage.tables import (
    CLEANED,
    CUSTOMERS,
    ROLLBACK_REQUESTS,
    TRANSACTION_REJECTS,
    TRANSACTIONS,
)
from tests.helpers import frame, collect_sorted_rows
from tests.test_transactions import FIRST_DAY, feed


def test_second_feed_preserves_existing_rows_and_continues_id_sequence(spark, tmp_path):
    def load(*rows):
        transactions_df = append_transactions(
            feed(spark, *rows), str(tmp_path), FIRST_DAY, FIRST_DAY
        )
        return collect_sorted_rows(transactions_df, "transaction_id", "category")

    assert load((1, 1, "a"), (None, 1, "b"), (3, None, "undated")) == [
        (1, "a"),
        (4, "b"),
    ]
    second_batch = (
        (1, 1, "a"),
        (1, 1, "other"),
        (None, 1, "b"),
        (None, 2, "c"),
        (None, 20, "ahead"),
    )
    assert (
        load(*second_batch)
        == load(*second_batch)
        == [(1, "a"), (4, "b"), (5, "c"), (6, "ahead")]
    )
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read(TRANSACTION_REJECTS), "category", "reason"
    ) == [
        ("other", "transaction_id:already_stored"),
        ("undated", "transaction_date:missing"),
    ]


def test_later_load_appends_identical_keyless_row_and_rejects_existing_keys(
    spark, tmp_path
):
    feed_df = feed(spark, (1, 1, "a"), (None, 1, "b"), (2, 30, "ahead"))
    initial_files = append_transactions(
        feed_df, str(tmp_path), FIRST_DAY, FIRST_DAY
    ).inputFiles()
    next_day = date(2024, 3, 2)
    transactions_df = append_transactions(feed_df, str(tmp_path), FIRST_DAY, next_day)
    assert collect_sorted_rows(
        transactions_df.filter("category = 'b'"), "transaction_id", "loaded_on"
    ) == [(3, FIRST_DAY), (4, next_day)]
    assert set(initial_files) < set(transactions_df.inputFiles())
    rejects_df = TableStore(spark, str(tmp_path)).read(TRANSACTION_REJECTS)
    assert collect_sorted_rows(rejects_df, "transaction_id", "loaded_on") == [
        (1, next_day),
        (2, next_day),
    ]


def test_incremental_loads_cover_full_load_without_duplicate_keys(spark, awkward_dir):
    incremental_df = transactions.append_transactions(spark, awkward_dir)
    full_load_df = transactions.load_transactions(spark, awkward_dir)
    keys = collect_sorted_rows(incremental_df, "transaction_id", "transaction_date")
    assert len(keys) == len(set(keys))
    assert set(collect_sorted_rows(full_load_df.drop("transaction_id"))) <= set(
        collect_sorted_rows(incremental_df.drop("transaction_id", "loaded_on"))
    )


def test_daily_load_advances_transaction_partitions(spark, tmp_path):
    warehouse_dir = f"{tmp_path}/warehouse"
    append_transactions(
        feed(spark, (1, 9, "soon"), (2, 10, "later")),
        warehouse_dir,
        FIRST_DAY,
        FIRST_DAY,
    )
    sources = frame(spark, "raw_customers", []), frame(spark, "api_responses", [])
    daily_load(
        *sources,
        f"{tmp_path}/exports",
        f"{tmp_path}/lake",
        warehouse_dir,
        date(2024, 3, 2),
    )
    stored_df = TableStore(spark, warehouse_dir).read(TRANSACTIONS)
    assert collect_sorted_rows(stored_df, "partition_name") == [
        ("2024-03-09",),
        ("default",),
    ]


def test_log_index_appends_new_and_late_arriving_lines(spark, tmp_path):
    def index_lines(*entries):
        # Synthetic log lines.
        lines = [
            {"line_no": line_no, "raw": f"2024-03-0{day} 10:00:00 INFO - ok"}
            for line_no, day in entries
        ]
        return collect_sorted_rows(
            append_log_index(frame(spark, "log_lines", lines), str(tmp_path)),
            "line_no",
            "index_name",
        )

    first_index = "etl-logs-2024.03.01"
    second_index = "etl-logs-2024.03.02"
    index_lines((1, 1), (1, 1))
    assert (
        index_lines((2, 2), (3, 1))
        == index_lines((2, 2), (3, 1))
        == [(1, first_index), (1, first_index), (2, second_index), (3, first_index)]
    )


def test_line_with_new_ingestion_time_is_indexed_again(spark, tmp_path):
    def index_line(ingestion_day):
        # Synthetic log line.
        line = {
            "line_no": 1,
            "raw": "2024-03-01 10:00:00 INFO - ok",
            "ingested_at": utc_datetime(2024, 3, ingestion_day),
        }
        return append_log_index(
            frame(spark, "log_lines", [line]), str(tmp_path)
        ).count()

    assert [index_line(2), index_line(3), index_line(3), index_line(2)] == [1, 2, 2, 2]


def test_extend_summaries_preserves_earlier_days(spark, tmp_path):
    rows = [
        {"metric": "up", "ts": utc_datetime(2024, 3, day), "value": day}
        for day in (1, 2, 3)
    ]
    samples_df = frame(spark, "metric_samples", rows)
    downsample_metrics(samples_df.filter("value = 1"), str(tmp_path))
    for _ in range(2):
        extend_summaries(samples_df, str(tmp_path), date(2024, 3, 2))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "day", "mean_value"
    ) == [(FIRST_DAY, 1), (date(2024, 3, 2), 2)]


def test_small_load_does_not_rewrite_existing_files(spark, tmp_path):
    def load(ids, day):
        enriched_df = enrich_customers(
            frame(
                spark,
                CUSTOMER,
                [{"id": n, "created_at": utc_datetime(2024, 1, day)} for n in ids],
            )
        )
        return load_customers(enriched_df, str(tmp_path), utc_datetime(2024, 3, day))

    initial_files = load(range(5_000), 1).inputFiles()
    customers_df = load([0, 5_000], 2)
    assert (
        set(initial_files) < set(customers_df.inputFiles())
        and customers_df.count() == 5_001
    )
    recent_df = TableStore(spark, str(tmp_path)).read(CUSTOMERS.recent)
    assert collect_sorted_rows(recent_df, "customer_id", "created_at") == [
        (0, utc_datetime(2024, 1, 1)),
        (5_000, utc_datetime(2024, 1, 2)),
    ]


def test_upsert_compaction_and_rewrite_preserve_table_contents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_RECENT_WRITES", 2)
    monkeypatch.setattr(upserts, "MAX_LISTED_VALUES", 1)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    recent_write_counts = []
    for step, rewrite_threshold in enumerate((9, 9, 9, 9, 9, 0)):
        monkeypatch.setattr(upserts, "REWRITE_SHARE", rewrite_threshold)
        updates_df = frame(
            spark,
            CUSTOMER,
            [{"id": customer_id, "value": -step} for customer_id in (step, 99)],
        )
        store.commit(upserts.upsert(store, CLEANED, updates_df))
        expected |= {step: -step, 99: -step}
        assert collect_sorted_rows(store.read(CLEANED), "id", "value") == sorted(
            expected.items()
        )
        recent_write_counts.append(len(store.write_sizes(CLEANED.recent)))
    assert recent_write_counts == [0, 1, 2, 1, 2, 0]
    assert collect_sorted_rows(
        upserts.look_up(store, CLEANED, updates_df.select("id"))
    ) == collect_sorted_rows(updates_df)


def test_empty_append_does_not_create_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(append(ROLLBACK_REQUESTS, store.read(ROLLBACK_REQUESTS)))
    assert not store.has(ROLLBACK_REQUESTS)


def test_enrich_zone_reads_tiers_from_lookup_table(spark, tmp_path):
    tiers = pa.table(
        {"tier_id": [2, 1], "tier_name": ["odd", "even"], "discount": [0.5, 0]}
    )
    pq.write_table(tiers, tmp_path / "tiers")
    frame(
        spark, CUSTOMER, [{"id": 4, "value": 8}, {"id": 5, "value": 8}]
    ).write.parquet(f"{tmp_path}/cleaned")
    enriched_df = enrich_zone(
        spark, f"{tmp_path}/cleaned", f"{tmp_path}/enriched", f"{tmp_path}/tiers"
    )
    assert collect_sorted_rows(enriched_df, "tier_name", "discounted_value") == [
        ("even", 8),
        ("odd", 4),
    ]
