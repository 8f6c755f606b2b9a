"""Tests for the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from daybook import cli
from daybook.queries import extraction_sql, warehouse_sql
from daybook.storage.store import TableStore
from daybook.storage.tables import CUSTOMERS, RAW_ZONE
from tests.helpers import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("job", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_every_required_parameter_has_an_option(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    usage = capsys.readouterr().out
    for name, parameter in inspect.signature(job).parameters.items():
        assert (
            name == "spark"
            or parameter.default is not parameter.empty
            or f"--{name.replace('_', '-')}" in usage
        )


def test_daily_load_matches_reference_sql(spark, run, sample_dir, tmp_path):
    run(f"adopt-warehouse --data-dir {sample_dir} --warehouse-dir {tmp_path}/warehouse")
    run(
        f"daily-load --raw-customers {sample_dir}/raw_customers.parquet --run-day 2024-03-02"
        f" --api-responses {sample_dir}/api_responses.parquet --export-dir {tmp_path}/exports"
        f" --lake-dir {tmp_path}/lake --warehouse-dir {tmp_path}/warehouse"
    )
    assert_matches_sql(
        TableStore(spark, f"{tmp_path}/warehouse").read(CUSTOMERS),
        sample_dir,
        warehouse_sql.DAILY_LOAD,
    )


def test_stream_deliveries_applies_routing_rules(spark, run, sample_dir, tmp_path):
    deliveries_path = f"{sample_dir}/incoming_files.parquet"
    run(
        f"stream-deliveries --incoming-files {deliveries_path} --lake-dir {tmp_path} --rules changes=_delta$"
    )
    assert set(
        collect_sorted_rows(TableStore(spark, str(tmp_path)).read(RAW_ZONE), "route")
    ) == {("changes",), ("unmatched",)}


def test_query_prints_results_or_writes_to_output_dir(
    spark, run, sample_dir, tmp_path, capsys
):
    run(f"query route_content --data-dir {sample_dir}")
    assert "delivery_id" in capsys.readouterr().out
    run(f"query route_content --data-dir {sample_dir} --output-dir {tmp_path}")
    assert capsys.readouterr().out == ""
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), sample_dir, extraction_sql.ROUTE_CONTENT
    )
