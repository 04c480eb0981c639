"""Tests that every job with a reference SQL query matches DuckDB's result for that query."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

import stallbook
from stallbook.jobs import JOBS
from stallbook.plain_sql import build_standalone_sql
from stallbook.session import run_concurrently
from tests.comparing import assert_matches_sql

SQL_QUERY_NAMES = {path.stem for path in Path(stallbook.__file__).parent.rglob("*.sql")}


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_QUERY_NAMES])
def test_job_matches_reference_sql(spark, name, supplied_dir, awkward_dir, empty_dir):
    def compare(input_dir: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, input_dir), input_dir, build_standalone_sql(name)
        )

    run_concurrently(
        spark,
        [
            partial(compare, input_dir)
            for input_dir in (supplied_dir, awkward_dir, empty_dir)
        ],
    )
