"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from stallbook import cli
from stallbook.jobs import JOB_GROUPS, JOBS
from stallbook.plain_sql import build_standalone_sql
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark):
    return lambda *argv: cli.run_job(spark, cli.build_parser().parse_args(argv))


def test_every_job_has_unique_name_and_docstring():
    assert len(JOBS) == sum(map(len, JOB_GROUPS.values()))
    assert all(job.__doc__ for job in JOBS.values())


def test_prints_result(run, supplied_dir, capsys):
    assert run("top_customer_states", "--feed-dir", supplied_dir, "--count", "2") == 0
    stdout = capsys.readouterr().out
    assert "customer_count" in stdout and "|2 " in stdout and "|3 " not in stdout


def test_streaming_job_accepts_batch_size_and_writes_full_result(
    run, spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "states")
    assert (
        run(
            "stream_order_status",
            "--feed-dir",
            awkward_dir,
            "--batch-files",
            "1",
            "--output",
            output_dir,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_dir),
        awkward_dir,
        build_standalone_sql("stream_order_status"),
    )


def test_accepts_list_and_mapping_options(run, loaded_warehouse, tmp_path):
    options = [
        "--dimensions",
        "seller_id",
        "--measures",
        "total_orders",
        "--filters",
        '{"seller_id": ["s1", null]}',
    ]
    assert (
        run(
            "query_view",
            "--warehouse-dir",
            loaded_warehouse.location,
            *options,
            "--output",
            f"{tmp_path}/v",
        )
        == 0
    )
    assert set(pq.read_table(tmp_path / "v")["seller_id"].to_pylist()) == {"s1", None}


def test_existing_output_directory_is_not_overwritten(run, awkward_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    assert (
        run("orders_preview", "--feed-dir", awkward_dir, "--output", str(tmp_path)) == 1
    )
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_failed_analysis_returns_nonzero_exit_code(run, warehouse):
    assert (
        run("run_report", "--warehouse-dir", warehouse.location, "--analyses", "KPIs")
        == 1
    )
