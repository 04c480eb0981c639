"""Tests that incremental loads match a full load, even when rerun or interrupted."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.deliveries.ingest import parse_feed_records
from stallbook.plans.load import (
    delivered_dimensions,
    incremental,
    order_changes,
    refresh,
    schema,
)
from stallbook.plans.load.delivered_sales import SALES_FILES, delivered_sales_load
from stallbook.plans.quality.drift import fact_drift_audit
from stallbook.plans.star.sales import build_fact
from stallbook.sources.deliveries import read_files, read_lines
from stallbook.sources.feeds import FEEDS, Feeds
from stallbook.sources.tables import DIM_ORDERS, FACT_ORDER_ITEMS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import stop_at_write
from tests.made_up import IncrementalExport, make_delivery_tables, make_sales_tables


def test_incremental_fact_load_appends_without_rewrites_or_duplicates(
    spark, warehouse, tmp_path_factory
):
    export = IncrementalExport(
        tmp_path_factory.mktemp("export"), ["raw_orders"], in_order=True
    )
    refresh.fact_order_items(spark, export.folder, warehouse.location)
    initial_files = set(warehouse.read(FACT_ORDER_ITEMS).inputFiles())

    export.grow()
    with stop_at_write(FACT_ORDER_ITEMS, committed=True):
        incremental.fact_incremental_load(spark, export.folder, warehouse.location)
    export.grow()
    incremental.fact_incremental_load(spark, export.folder, warehouse.location)
    rerun_report = incremental.fact_incremental_load(
        spark, export.folder, warehouse.location
    ).collect()

    assert all(row.rows_before == row.rows_after for row in rerun_report)
    assert initial_files < set(warehouse.read(FACT_ORDER_ITEMS).inputFiles())
    assert_matches_sql(
        warehouse.read(FACT_ORDER_ITEMS),
        export.folder,
        build_standalone_sql("fact_order_items"),
    )


def test_drift_audit_detects_late_reviews_new_sales_and_removed_duplicates(
    spark, warehouse, export
):
    may_sale = ("ann", "o1", "2023-05-02 10:00:00", "5.00")
    june_sale = ("bob", "o2", "2023-06-02 10:00:00", "7.00")
    refresh.fact_order_items(
        spark,
        export(**make_sales_tables(may_sale, june_sale, june_sale)),
        warehouse.location,
    )
    updated_dir = export(
        **make_sales_tables(may_sale, june_sale, (None, "o3", None, "1.00")),
        raw_reviews=[{"order_id": "o1", "review_score": 4}],
    )
    assert_same_rows(
        fact_drift_audit(spark, updated_dir, warehouse.location).collect(),
        [
            (date(2023, 5, 1), 0, 1, 1, 0),
            (date(2023, 6, 1), 1, 0, 7, -49),
            (None, 0, 1, 0, 1),
        ],
    )


def test_incremental_load_rejects_fact_table_without_watermark(
    spark, warehouse, awkward_dir
):
    warehouse.replace(FACT_ORDER_ITEMS, build_fact(Feeds(spark, awkward_dir)))
    with pytest.raises(ValueError, match="refresh it first"):
        incremental.fact_incremental_load(spark, awkward_dir, warehouse.location)


def test_customer_measures_recover_from_failure_between_journal_and_merge(
    spark, warehouse, tmp_path_factory
):
    export = IncrementalExport(
        tmp_path_factory.mktemp("export"), ["raw_orders"], in_order=True
    )
    incremental.upsert_customer_measures(Feeds(spark, export.folder), warehouse)
    export.grow()
    with stop_at_write(incremental.CUSTOMER_MEASURES, committed=False):
        incremental.upsert_customer_measures(Feeds(spark, export.folder), warehouse)
    export.grow()
    expected_sql = f"SELECT * EXCLUDE (change_type) FROM ({build_standalone_sql('rfm_incremental_refresh')})"
    for _ in range(2):
        merged_df = incremental.rfm_incremental_refresh(
            spark, export.folder, warehouse.location
        )
        assert_matches_sql(merged_df.drop("change_type"), export.folder, expected_sql)


def test_order_merge_is_idempotent_and_handles_out_of_order_changes(
    spark, warehouse, awkward_dir
):
    refresh.dim_orders(spark, awkward_dir, warehouse.location)
    records_df = parse_feed_records(
        read_lines(spark, awkward_dir), read_files(spark, awkward_dir), "orders"
    )
    changes_df = records_df.filter(F.isnull("reason"))
    is_later_batch = F.dayofmonth("received_at") > 9
    assert 0 < changes_df.filter(is_later_batch).count() < changes_df.count()

    with stop_at_write(DIM_ORDERS, committed=False):
        order_changes.merge_order_changes(changes_df.filter(is_later_batch), warehouse)
    order_changes.merge_order_changes(changes_df.filter(~is_later_batch), warehouse)
    expected_sql = build_standalone_sql("dim_orders_upsert")
    assert_matches_sql(
        warehouse.read(DIM_ORDERS),
        awkward_dir,
        f"SELECT * EXCLUDE (change_type) FROM ({expected_sql})",
    )
    assert_matches_sql(
        order_changes.dim_orders_upsert(spark, awkward_dir, warehouse.location),
        awkward_dir,
        expected_sql,
    )


def test_upsert_replaces_entire_row(spark, export):
    header = "order_id,order_status"
    export_dir = export(
        raw_orders=[
            {"order_id": "o1", "customer_id": "c1", "order_status": "created"},
            {"order_id": "o2"},
        ],
        feed_files=[
            {
                "file_id": 1,
                "feed": "orders",
                "received_at": datetime(2024, 3, 1),
                "header_line": header,
            }
        ],
        feed_lines=[
            {"line_id": i, "file_id": 1, "raw_line": line}
            for i, line in enumerate(["o1,a", "o1,b", "o3,"])
        ],
    )
    merged_rows = (
        order_changes.dim_orders_upsert(spark, export_dir).orderBy("order_id").collect()
    )
    assert [
        (row.customer_id, row.order_status, row.change_type) for row in merged_rows
    ] == [
        (None, "b", "updated"),
        (None, None, "kept"),
        (None, None, "inserted"),
    ]


def test_previously_merged_changes_do_not_overwrite_newer_export(
    spark, warehouse, export
):
    initial_delivery = make_delivery_tables(
        (1, "orders", "order_id,order_status", "o1,shipped", "o2,created")
    )
    newer_orders = [
        {"order_id": order_id, "order_status": "delivered"} for order_id in ("o1", "o2")
    ]

    def upsert(**tables) -> list[tuple]:
        merged_df = order_changes.dim_orders_upsert(
            spark, export(**tables), warehouse.location
        )
        return (
            merged_df.orderBy("order_id")
            .select("order_status", "change_type")
            .collect()
        )

    assert upsert(raw_orders=[{"order_id": "o1"}], **initial_delivery) == [
        ("shipped", "updated"),
        ("created", "inserted"),
    ]
    refresh.dim_orders(spark, export(raw_orders=newer_orders), warehouse.location)
    assert upsert() == upsert(**initial_delivery) == [("delivered", "kept")] * 2
    later_delivery = make_delivery_tables(
        (1, "sellers", "unused"), (2, "orders", "order_id,order_status", "o2,returned")
    )
    assert upsert(**later_delivery) == [("delivered", "kept"), ("returned", "updated")]
    schema.recreate_tables(warehouse)
    assert upsert(**initial_delivery) == [
        ("shipped", "inserted"),
        ("created", "inserted"),
    ]


def test_customer_measures_reset_after_full_refresh(spark, warehouse, export):
    purchased_at = "2023-05-02 10:00:00"
    incremental.rfm_incremental_refresh(
        spark,
        export(**make_sales_tables(("ann", "o1", purchased_at, "5.00"))),
        warehouse.location,
    )
    renumbered_dir = export(
        **make_sales_tables(
            ("bob", "o2", purchased_at, "7.00"), ("ann", "o1", purchased_at, "6.00")
        )
    )
    refresh.fact_order_items(spark, renumbered_dir, warehouse.location)
    measures_df = incremental.rfm_incremental_refresh(
        spark, renumbered_dir, warehouse.location
    )
    assert_same_rows(
        measures_df.select("frequency", "monetary").collect(), [(1, 6), (1, 7)]
    )


def test_delivery_loads_exactly_once_when_complete_and_reloads_on_late_file(
    spark, warehouse, export
):
    lines_by_feed = {
        "orders": ["order_id,customer_id", "o1,c1"],
        "customers": ["customer_id,customer_unique_id", "c1,ann"],
        "order_items": ["order_id,price", "o1,5.00", "o1,five"],
    }
    delivered_feeds = [(1, feed) for feed in [*FEEDS, "order_items"]] + [
        (2, feed) for feed in FEEDS
    ]
    files = [
        (delivery_id, feed, *lines_by_feed.get(feed, ["unused"]))
        for delivery_id, feed in delivered_feeds
    ]
    with_late_file = [*files, (1, "order_items", "order_id,price", "o1,6.00")]
    steps = [
        (files[:-1], [(1, 5)]),
        *[(files, [(1, 5), (2, 5)])] * 2,
        (with_late_file, [(1, 5), (1, 6), (2, 5)]),
    ]
    with stop_at_write(SALES_FILES, committed=False):
        delivered_sales_load(
            spark, export(**make_delivery_tables(*files[:-1])), warehouse.location
        )
    for received_files, expected in steps:
        sales_df = delivered_sales_load(
            spark, export(**make_delivery_tables(*received_files)), warehouse.location
        )
        rows = sales_df.select(
            "delivery_id", "order_id", "customer_unique_id", "price"
        ).collect()
        assert sorted(rows) == [
            (delivery_id, "o1", "ann", price) for delivery_id, price in expected
        ]


def test_dimensions_converge_regardless_of_file_batching(spark, warehouse, export):
    def load_dimensions(files: list[tuple]) -> list[tuple]:
        export_dir = export(
            raw_products=[{"product_id": "p1", "product_category_name": "jogos"}],
            **make_delivery_tables(*files),
        )
        changes_df = delivered_dimensions.delivered_dimensions_load(
            spark, export_dir, warehouse.location
        )
        return sorted(changes_df.select("member_id", "category").collect())

    product_header = "product_id,product_category_name"
    translation_header = "product_category_name,product_category_name_english"
    files = [
        (1, "products", product_header, "p2,first"),
        (2, "products", product_header, "p1,other", "p2,second", "p3"),
    ]
    files += [(2, feed, "unused") for feed in FEEDS]
    assert load_dimensions(files) == [("p2", "second")]
    files += [
        (1, "category_translation", translation_header, "jogos,games"),
        *[(1, feed, "unused") for feed in FEEDS],
    ]
    with stop_at_write(delivered_dimensions.DIMENSION_LINES, committed=True):
        load_dimensions(files)
    assert (
        load_dimensions(files)
        == load_dimensions(files)
        == [("p1", "games"), ("p2", "first")]
    )
    quarantine_df = delivered_dimensions.quarantined_dimension_lines(
        spark, warehouse.location
    )
    assert quarantine_df.select("feed", "raw_line", "reason").collect() == [
        ("products", "p3", "malformed line")
    ]
