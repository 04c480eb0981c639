"""Tests for dashboard filters, stored extracts and custom views."""

from __future__ import annotations

import pytest

from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.dashboard import extracts, sheets, views
from stallbook.plans.load.refresh import dim_customers
from stallbook.plans.load.upkeep import read_table
from stallbook.sources.warehouse import TableNotFoundError
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows


@pytest.fixture
def view(spark, loaded_warehouse):
    return lambda *view_args: views.query_view(
        spark, loaded_warehouse.location, *view_args
    ).collect()


@pytest.fixture
def expected(awkward_dir):
    """Return a function that runs a DuckDB query against warehouse tables derived from the feeds."""
    query_names = {
        "fact": "fact_order_items",
        "people": "dim_customers",
        "rfm": "customer_rfm_refresh",
    }
    ctes = ", ".join(
        f"{alias} AS ({build_standalone_sql(name)})"
        for alias, name in query_names.items()
    )
    return lambda sql: fetch_sql_rows(awkward_dir, f"WITH {ctes} {sql}")


def test_refresh_overwrites_extracts_using_new_filters(
    spark, loaded_warehouse, awkward_dir
):
    extracts.refresh_extracts(spark, loaded_warehouse.location)
    extracts.refresh_extracts(
        spark, loaded_warehouse.location, states=["AA"], segments=["111", "222", "555"]
    )
    assert (
        len(
            [
                name
                for name in loaded_warehouse.table_names()
                if name.startswith("extract_")
            ]
        )
        == 6
    )

    sales_map_df = read_table(
        spark, loaded_warehouse.location, "extract_sales_by_state_map"
    )
    assert_matches_sql(
        sales_map_df,
        awkward_dir,
        f"FROM ({build_standalone_sql('dashboard_sales_map')}) WHERE customer_state = 'AA'",
    )
    rfm_rows = fetch_sql_rows(awkward_dir, build_standalone_sql("customer_rfm_refresh"))
    expected_rows = {
        (row[0], row[-1]) for row in rfm_rows if row[-1] in ("111", "222", "555")
    }
    rfm_df = read_table(spark, loaded_warehouse.location, "extract_rfm_analysis")
    assert expected_rows
    assert_same_rows(
        rfm_df.select("customer_unique_id", "rfm_segment").collect(), expected_rows
    )


def test_measures_from_different_tables_do_not_fan_out(view, expected):
    assert_same_rows(
        view(
            [],
            [
                "total_revenue",
                "count:dim_customers.customer_unique_id",
                "sum:frequency",
            ],
        ),
        expected("""
            SELECT (SELECT sum(price) + sum(freight_value) FROM fact),
                (SELECT count(customer_unique_id) FROM people), (SELECT sum(frequency) FROM rfm)
        """),
    )


def test_multiple_addresses_do_not_double_count_segment_sales(view, expected):
    assert_same_rows(
        view(["rfm_segment"], ["sum:price", "total_orders"]),
        expected("""
            SELECT (SELECT min(rfm_segment) FROM rfm WHERE rfm.customer_unique_id = fact.customer_unique_id) AS segment,
                sum(price), count(DISTINCT order_id)
            FROM fact GROUP BY segment
        """),
    )


def test_filter_propagates_to_related_tables_and_can_match_null(view, expected):
    assert_same_rows(
        view(["seller_id"], ["total_orders"], {"customer_state": ["AA", None]}),
        expected("""
            SELECT seller_id, count(DISTINCT order_id) FROM fact
            SEMI JOIN (FROM people WHERE ifnull(customer_state, 'AA') = 'AA') USING (customer_unique_id)
            GROUP BY seller_id
        """),
    )


def test_only_aggregate_returns_asterisk_for_multiple_distinct_strings(view, expected):
    assert_same_rows(
        view(["dim_customers.customer_unique_id"], ["only:customer_state"]),
        expected("""
            SELECT customer_unique_id, if(count(DISTINCT customer_state) > 1, '*', min(customer_state))
            FROM people GROUP BY customer_unique_id
        """),
    )


def test_view_requires_only_referenced_tables(spark, warehouse, awkward_dir, expected):
    dim_customers(spark, awkward_dir, warehouse.location)
    city_counts_df = views.query_view(
        spark, warehouse.location, ["customer_state"], ["count:customer_city"]
    )
    assert_same_rows(
        city_counts_df.collect(),
        expected("SELECT customer_state, count(customer_city) FROM people GROUP BY 1"),
    )
    with pytest.raises(TableNotFoundError, match="customer_rfm"):
        views.query_view(spark, warehouse.location, [], ["avg:recency"])


def test_view_over_export_materializes_referenced_columns(spark, awkward_dir, expected):
    view_args = (
        ["payment_type"],
        ["max:fact_order_items.order_item_id"],
        {"seller_id": ["s1"]},
    )
    assert_same_rows(
        views.dashboard_custom_view(spark, awkward_dir, *view_args).collect(),
        expected(
            "SELECT payment_type, max(order_item_id) FROM fact WHERE seller_id = 's1' GROUP BY 1"
        ),
    )


@pytest.mark.parametrize(
    "choices",
    [(["colour"], ["total_orders"]), ([], ["guess:price"]), (["seller_id"], [])],
)
def test_rejects_invalid_view_definition(view, choices):
    with pytest.raises(ValueError):
        view(*choices)


@pytest.mark.parametrize("sheet", ["kpi_cards", "sales_map", "review_by_delivery"])
def test_sheet_from_warehouse_matches_sheet_from_feeds(
    spark, loaded_warehouse, awkward_dir, sheet
):
    sheet_df = sheets.read_sheet(spark, loaded_warehouse.location, sheet)
    assert_matches_sql(
        sheet_df, awkward_dir, build_standalone_sql(f"dashboard_{sheet}")
    )


def test_custom_segments_scan_only_rfm_table(spark, loaded_warehouse, expected):
    sheet_df = sheets.read_sheet(
        spark, loaded_warehouse.location, "rfm", segments=["111", "222"]
    )
    assert {path.split("/")[-3] for path in sheet_df.inputFiles()} == {"customer_rfm"}
    expected_rows = expected(
        "SELECT DISTINCT customer_unique_id FROM rfm WHERE rfm_segment IN ('111', '222')"
    )
    assert_same_rows(sheet_df.select("customer_unique_id").collect(), expected_rows)
