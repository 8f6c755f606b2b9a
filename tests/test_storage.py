"""Table commits are atomic, and exports round-trip without data loss."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error

from daybook import session
from daybook.functions.times import utc_datetime
from daybook.plans.upkeep import compact_table
from daybook.schemas import CUSTOMER, LONG, STRING, build_schema
from daybook.storage.store import Table, TableStore, append, clear, replace
from daybook.storage.tables import QUALITY_CHECKS
from daybook.storage.zones import read_zone, write_zone
from tests.helpers import frame, collect_sorted_rows

UNPARTITIONED_TABLE = Table("plain", build_schema(n=LONG))
PARTITIONED_TABLE = Table("split", build_schema(part=STRING, n=LONG), "part")


def make_numbers_df(spark, *values):
    return frame(
        spark,
        PARTITIONED_TABLE.schema,
        [{"n": n, "part": "odd" if n % 2 else "even"} for n in values],
    )


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(
        replace(UNPARTITIONED_TABLE, make_numbers_df(spark, 1, 2)),
        replace(PARTITIONED_TABLE, make_numbers_df(spark, 1, 2)),
        marks={"step": 1},
    )
    return store


def test_overwriting_table_from_itself_preserves_earlier_versions(spark, store):
    store.commit(
        replace(
            UNPARTITIONED_TABLE,
            store.read(UNPARTITIONED_TABLE).withColumn("n", col("n") * 10),
        )
    )
    assert collect_sorted_rows(
        TableStore(spark, store.root).read(UNPARTITIONED_TABLE)
    ) == [(10,), (20,)]
    assert collect_sorted_rows(
        TableStore(spark, store.root, version=1).read(UNPARTITIONED_TABLE)
    ) == [(1,), (2,)]


def test_failed_write_commits_no_data_or_metadata(spark, store):
    failing_df = spark.range(1).select(
        raise_error("broken on purpose").cast("long").alias("n")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        store.commit(
            append(PARTITIONED_TABLE, make_numbers_df(spark, 3)),
            replace(UNPARTITIONED_TABLE, failing_df),
            marks={"step": 2},
        )
    reopened_store = TableStore(spark, store.root)
    assert (
        collect_sorted_rows(reopened_store.read(PARTITIONED_TABLE), "n"),
        reopened_store.marks,
    ) == ([(1,), (2,)], {"step": 1})


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    TableStore(spark, store.root).commit(clear(UNPARTITIONED_TABLE))
    with pytest.raises(FileExistsError):
        store.commit(append(UNPARTITIONED_TABLE, make_numbers_df(spark, 3)))
    assert TableStore(spark, store.root).read(UNPARTITIONED_TABLE).isEmpty()


def test_empty_overwrite_clears_only_target_partition(spark, store):
    even_files = store.read(PARTITIONED_TABLE, ["even"]).inputFiles()
    store.commit(replace(PARTITIONED_TABLE, make_numbers_df(spark), ["odd"]))
    assert store.read(PARTITIONED_TABLE).inputFiles() == even_files
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == [("even", 2)]


def test_rebalancing_coalesces_small_partition_and_splits_large_partition(
    spark, tmp_path
):
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    # Use enough shuffle partitions that the small and large table partitions hash to different ones.
    test_session.conf.set("spark.sql.shuffle.partitions", "101")
    skewed_df = test_session.range(100_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS n", "if(id % 1000 = 0, 'small', 'large') AS part"
    )
    rebalanced_table = Table("gathered", PARTITIONED_TABLE.schema, "part", gather=True)
    store = TableStore(test_session, str(tmp_path))
    store.commit(replace(rebalanced_table, skewed_df))
    assert len(store.read(rebalanced_table, ["small"]).inputFiles()) == 1
    assert len(store.read(rebalanced_table, ["large"]).inputFiles()) == 8


def test_retired_folders_are_listed_but_not_deleted(spark, store):
    in_progress_dir = Path(store.root, "plain", "write=v9-00000000")
    in_progress_dir.mkdir()
    store.commit(
        replace(UNPARTITIONED_TABLE, make_numbers_df(spark, 3)),
        clear(PARTITIONED_TABLE, ["odd"]),
    )
    old_table_dir, old_partition_dir = map(Path, store.retired_folders())
    assert old_table_dir.match("plain/write=v1-*") and old_table_dir.exists()
    assert (
        old_partition_dir.match("split/write=v1-*/part=odd")
        and old_partition_dir.exists()
    )


def test_store_opens_at_latest_version(spark, tmp_path):
    for version in range(18):
        store = TableStore(spark, str(tmp_path))
        assert store.version == store.marks.get("commits", 0) == version
        store.commit(marks={"commits": version + 1})


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        *(
            append(QUALITY_CHECKS, frame(spark, "dq_checks", [{"records_checked": n}]))
            for n in (1, 1, 2)
        )
    )
    compacted_df = compact_table(spark, store.root, "dq_checks")
    assert (
        collect_sorted_rows(compacted_df, "records_checked"),
        len(compacted_df.inputFiles()),
    ) == ([(1,), (1,), (2,)], 1)
    with pytest.raises(ValueError, match="no partitions"):
        compact_table(spark, store.root, "dq_checks", "2024-03-01")


def test_external_data_files_are_never_modified(spark, tmp_path):
    make_numbers_df(spark, 1).write.parquet(str(tmp_path / "given"))
    external_files = sorted((tmp_path / "given").iterdir())
    store = TableStore(spark, str(tmp_path / "store"))
    store.adopt({UNPARTITIONED_TABLE: str(tmp_path / "given")})
    store.commit(append(UNPARTITIONED_TABLE, make_numbers_df(spark, 2)))
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(1,), (2,)]
    with pytest.raises(ValueError, match="already has data"):
        store.adopt({UNPARTITIONED_TABLE: str(tmp_path / "given")})
    store.commit(clear(UNPARTITIONED_TABLE))
    assert sorted((tmp_path / "given").iterdir()) == external_files
    assert not any("given" in folder for folder in store.retired_folders())


def test_write_zone_rejects_overwriting_its_input(spark, tmp_path):
    lake_path = tmp_path / "a lake"
    zone_df = write_zone(make_numbers_df(spark, 1), f"{lake_path}/zone-1")
    for target in (f"{lake_path}/zone-1", f"{lake_path}/"):
        with pytest.raises(ValueError, match="input"):
            write_zone(zone_df, target)
    assert collect_sorted_rows(
        write_zone(read_zone(spark, f"{lake_path}/zone-1"), f"{lake_path}/zone"), "n"
    ) == [(1,)]


def test_write_zone_rejects_overwriting_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="no job wrote"):
            write_zone(make_numbers_df(spark, 1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_intermediate_results_use_configured_shared_directory(spark):
    shared_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert session.new_run_dir(spark, "trial").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_directory():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(cluster_session)
