"""Tests for join key skew, using a single order duplicated across the feeds.

A full join would fan out to trillions of sales rows, so a job can pass only if it avoids materializing them.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stallbook.jobs import JOBS
from stallbook.operators import joins
from stallbook.plans.star.sales import build_fact, order_sales
from stallbook.sources.feeds import ORDER_TIMES, Feeds
from tests.made_up import make_sales_tables, write_export

COPIES = 20_000
EXPECTED_SALES = COPIES**3
EXPECTED_REVENUE = 3 * EXPECTED_SALES


@pytest.fixture(scope="module")
def repeated_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    rows = {
        "raw_orders": {
            "order_id": "o",
            "customer_id": "c",
            **dict.fromkeys(ORDER_TIMES, "2023-01-01 00:00:00"),
        },
        "raw_customers": {
            "customer_id": "c",
            "customer_unique_id": "ann",
            "customer_state": "AA",
        },
        "raw_order_items": {
            "order_id": "o",
            "product_id": "p",
            "seller_id": "s",
            "price": 2,
            "freight_value": 1,
        },
        "raw_payments": {"order_id": "o", "payment_type": "wallet", "payment_value": 1},
        "raw_reviews": {"order_id": "o", "review_score": 4},
        "raw_products": {"product_id": "p", "product_category_name": "toys"},
        "raw_category_translation": {
            "product_category_name": "toys",
            "product_category_name_english": "toys",
        },
    }
    return write_export(
        tmp_path_factory.mktemp("repeated"),
        **{name: [row] * COPIES for name, row in rows.items()},
    )


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("kpi_summary", "total_revenue", [EXPECTED_REVENUE]),
        ("top_states_by_revenue", "total_revenue", [EXPECTED_REVENUE]),
        ("customer_rfm_refresh", "monetary", [EXPECTED_REVENUE]),
        ("dashboard_sales_map", "total_revenue", [EXPECTED_REVENUE]),
        ("dashboard_review_by_delivery", "review_score_sum", [4 * EXPECTED_SALES]),
        ("review_box_by_timeliness", "review_count", [COPIES**2]),
        ("top_category_revenue", "revenue", [2 * EXPECTED_SALES]),
        ("customer_address_history", "customer_state", ["AA"]),
        ("cohort_retention", "revenue", [EXPECTED_REVENUE]),
        ("late_delivery_causes", "order_count", [1]),
        ("fact_join_audit", "fact_rows", [EXPECTED_SALES]),
        ("foreign_key_audit", "row_count", [1, EXPECTED_SALES]),
        ("payment_type_mix", "paid", [COPIES]),
        ("revenue_cube", "average_order_value", [EXPECTED_REVENUE] * 8),
        ("seller_scorecard", "item_rows", [EXPECTED_SALES]),
        ("seller_top_categories", "item_rows", [EXPECTED_SALES]),
        ("seller_sales_by_state", "revenue", [EXPECTED_REVENUE]),
        ("seller_customer_rfm", "monetary", [EXPECTED_REVENUE]),
        ("seller_rolling_revenue", "revenue_30d", [EXPECTED_REVENUE]),
        ("shipping_distance_bands", "mean_freight", [1.0]),
        ("stream_daily_kpis", "revenue", [EXPECTED_REVENUE]),
    ],
)
def test_aggregates_duplicate_keys_without_join_fan_out(
    spark, repeated_dir, job, column, expected
):
    assert (
        sorted(row[column] for row in JOBS[job](spark, repeated_dir).collect())
        == expected
    )


@pytest.mark.parametrize("build", [build_fact, order_sales])
def test_duplicate_orders_are_partitioned_by_row_count_not_byte_size(
    cluster_like, export, monkeypatch, build
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1500)
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    tables = make_sales_tables(*[("ann", f"o{i}", None, "1.00") for i in range(2000)])
    tables["raw_orders"] += tables["raw_orders"][:1] * 30_000
    partition_totals = (
        build(Feeds(cluster_like, export(**tables)))
        .groupBy(F.spark_partition_id())
        .agg(F.sum("price"))
        .collect()
    )
    assert sum(total for _, total in partition_totals) == 32_000
    assert max(total for _, total in partition_totals) < 5000
