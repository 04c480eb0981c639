"""Tests for the physical plans Spark executes when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest

from stallbook.jobs import JOBS
from tests.comparing import get_executed_plan

# Physical operators that compare every pair of rows or evaluate a Python UDF row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segment_labels",
        "seller_revenue_concentration",
        "seller_sales_by_state",
        "numeric_profile",
        "dashboard_sales_map",
        "revenue_cube",
        "payment_type_mix",
        "shipping_distance_bands",
    ],
)
def test_plan_has_no_single_partition_sort_or_forced_broadcast(
    cluster_like, data_dir, name
):
    plan = get_executed_plan(JOBS[name](cluster_like, data_dir("sf0.001")))
    assert not [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "BroadcastExchange")
        if operator in plan
    ]
    assert not re.search(
        r"Sort .*\n.*ShuffleQueryStage.*\n.*Exchange SinglePartition", plan
    )


def test_scans_prune_unused_columns(spark, supplied_dir):
    plan = get_executed_plan(JOBS["kpi_summary"](spark, supplied_dir))
    scanned_columns = {
        re.sub(r"#\w+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    }
    assert scanned_columns == {
        "order_id,customer_id",
        "customer_id",
        "order_id,price,freight_value",
    }


def test_fact_table_joins_order_dimension_without_shuffle(cluster_like, data_dir):
    plan = get_executed_plan(
        JOBS["fact_orders_colocated"](cluster_like, data_dir("sf0.001"))
    )
    assert "SortMergeJoin" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["purchase_month"]


@pytest.mark.parametrize(
    ("name", "most"), [("kpi_summary", 6), ("dashboard_review_by_delivery", 7)]
)
def test_order_grain_join_inputs_are_not_reshuffled(cluster_like, data_dir, name, most):
    plan = get_executed_plan(JOBS[name](cluster_like, data_dir("sf0.001")))
    assert 0 < plan.count("Exchange ") <= most
