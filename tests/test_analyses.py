"""Tests for the standard report and user-supplied SQL files."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.analysis import report, sql_file
from stallbook.plans.load.refresh import fact_order_items
from tests.comparing import fetch_sql_rows


def test_report_continues_after_failed_analysis(spark, warehouse, awkward_dir, caplog):
    fact_order_items(spark, awkward_dir, warehouse.location)
    rows = report.run_report(
        spark, warehouse.location, ["Sales by State", "KPIs"]
    ).collect()
    assert [row.analysis_type for row in rows] == ["KPIs"]
    assert "Sales by State failed: no table dim_customers" in caplog.text


def test_rejects_unknown_analysis(spark, warehouse):
    with pytest.raises(ValueError, match="Profit"):
        report.run_report(spark, warehouse.location, ["Profit"])


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT ';', \"a;\", `b;`, 'it\\'s;'",
        "-- don't; stop\nSELECT /* ; */ 2",
    ]
    assert (
        sql_file.split_statements(";\n".join(statements) + ";; -- the end;\n")
        == statements
    )


def test_statements_run_in_order_and_continue_after_failures(
    spark, loaded_warehouse, awkward_dir, tmp_path
):
    script = """
        CREATE TEMPORARY VIEW buyers AS SELECT DISTINCT customer_unique_id AS id FROM customer_rfm;
        SELECT nothing FROM nowhere;
        SELECT raise_error(order_id) FROM dim_orders;
        SELECT id FROM buyers ORDER BY id DESC;
        SELECT max(order_purchase_timestamp)::date - DATE '2023-11-29' AS days, NULL AS gap FROM dim_orders;
        SELECT 1 AS twice, 2 AS twice
    """
    (tmp_path / "own.sql").write_text(script)
    results, statuses = defaultdict(list), {}
    for row in sql_file.run_sql_file(
        spark, loaded_warehouse.location, str(tmp_path / "own.sql")
    ).collect():
        statuses[row.statement_no] = row.status
        results[row.statement_no].append(row.result_row or row.error)

    assert list(statuses.values()) == [
        "done",
        "failed",
        "failed",
        "done",
        "done",
        "done",
    ]
    assert results[1] == [None] and "nowhere" in results[2][0]
    buyers = sorted(
        {
            row[0]
            for row in fetch_sql_rows(
                awkward_dir, build_standalone_sql("customer_rfm_refresh")
            )
        },
        reverse=True,
    )
    assert [json.loads(row)["id"] for row in results[4]] == buyers
    assert results[5] + results[6] == ['{"days":2,"gap":null}', '{"twice":1,"twice":2}']
    assert not spark.catalog.tableExists("buyers")


def test_starter_analyses_run_on_fresh_load(spark, data_dir):
    rows = sql_file.analysis_file_run(spark, data_dir("sf0.001")).collect()
    assert {(row.statement_no, row.status) for row in rows if row.result_row} == {
        (n, "done") for n in range(1, 6)
    }
    assert all(
        ("datediff((" in row.statement) == (row.statement_no == 5) for row in rows
    )
    by_status = [json.loads(row.result_row) for row in rows if row.statement_no == 1]
    ((_, revenue, order_count, _),) = fetch_sql_rows(
        data_dir("sf0.001"), build_standalone_sql("kpi_summary")
    )
    assert sum(status["orders"] for status in by_status) == order_count
    assert sum(status["revenue"] or 0 for status in by_status) == pytest.approx(
        float(revenue)
    )
