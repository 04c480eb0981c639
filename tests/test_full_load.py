"""Tests for the full refresh and for recreating the warehouse."""

from __future__ import annotations

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.deliveries.errors import load_errors
from stallbook.plans.load import diagnosis, refresh, schema
from stallbook.plans.quality.load_diff import compare_warehouses
from stallbook.sources.feeds import FEEDS, Feeds, MissingFeeds
from stallbook.sources.records import BadRecordsError
from stallbook.sources.tables import CUSTOMER_RFM, FACT_ORDER_ITEMS, STAR_TABLES
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    fetch_sql_rows,
)


def assert_warehouse_matches_export(warehouse, feed_dir: str) -> None:
    for table in STAR_TABLES:
        assert_matches_sql(
            warehouse.read(table), feed_dir, build_standalone_sql(table.name)
        )


def test_refresh_overwrites_all_tables_and_logs_row_counts(
    spark, warehouse, awkward_dir, supplied_dir, caplog
):
    refresh.etl_full_refresh(spark, supplied_dir, warehouse.location)
    with caplog.at_level(logging.INFO, "stallbook"):
        report = refresh.etl_full_refresh(
            spark, awkward_dir, warehouse.location
        ).collect()
    assert_warehouse_matches_export(warehouse, awkward_dir)
    assert caplog.messages == [
        f"{row.table_name} holds {row.row_count} rows" for row in report
    ]


def test_csv_load_matches_parquet_load(spark, warehouse, data_dir, tmp_path_factory):
    parquet_dir = data_dir("sf0.001")
    csv_dir = tmp_path_factory.mktemp("csv")
    with connect_duckdb(parquet_dir) as connection:
        for table in FEEDS.values():
            select_list = ", ".join(
                f'{name} AS "{name.upper()} "'
                for name in table.columns
                if name != "line_no"
            )
            relation = connection.sql(
                f"SELECT {select_list} FROM {table.name} ORDER BY {next(iter(table.columns))}"
            )
            relation.write_csv(str(csv_dir / f"{table.name}.csv"), na_rep="NA")
    refresh.etl_full_refresh(spark, str(csv_dir), warehouse.location)
    assert_warehouse_matches_export(warehouse, parquet_dir)


def test_refresh_writes_nothing_when_feed_is_missing(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingFeeds, match="reviews"):
        refresh.etl_full_refresh(
            spark, awkward_dir, str(tmp_path), file_names={"reviews": "gone.csv"}
        )
    assert list(tmp_path.iterdir()) == []


def test_bad_csv_records_fail_refresh_and_are_stored_as_load_errors(
    spark, warehouse, export, awkward_dir
):
    export_dir = export(raw_sellers=[{"seller_id": "kept"}])
    refresh.dim_sellers(spark, export_dir, warehouse.location)
    load_errors(spark, awkward_dir, warehouse.location)
    assert (
        diagnosis.latest_stored_error(spark, warehouse.location).first().line_id
        is not None
    )

    # Synthetic bad records: a non-numeric zip prefix and an unterminated quote.
    records = [
        "seller_id,seller_zip_code_prefix,seller_city,seller_state",
        "a,12x,b,c",
        'd,1,e,"f',
        "g,2,h,i",
    ]
    Path(export_dir, "shops.csv").write_text("\n".join(records))
    with pytest.raises(BadRecordsError, match="2 errors in all for raw_sellers"):
        refresh.etl_full_refresh(
            spark, export_dir, warehouse.location, file_names={"sellers": "shops.csv"}
        )
    assert [
        row.seller_id
        for row in warehouse.read(warehouse.declaration("dim_sellers")).collect()
    ] == ["kept"]
    assert_same_rows(
        diagnosis.failed_load_errors(spark, warehouse.location)
        .select("raw_line", "err_reason", "colname")
        .collect(),
        [
            (records[1], "invalid number", "seller_zip_code_prefix"),
            ("\n".join(records[2:]), "malformed line", None),
        ],
    )
    assert (
        diagnosis.latest_stored_error(spark, warehouse.location)
        .first()
        .file_path.endswith("shops.csv")
    )


def test_load_diff_compares_rows_including_duplicates(spark, export, tmp_path):
    before = [
        ("same", None),
        ("moved", "AA"),
        ("gone", "AA"),
        ("twice", "AA1"),
        ("twice", "AA2"),
    ]
    after = [("same", None), ("moved", "aa"), (None, "AA"), ("twice", "AA1")]
    for name, sellers in (("old", before), ("new", after)):
        rows = [
            {"seller_id": seller_id, "seller_state": state}
            for seller_id, state in sellers
        ]
        refresh.dim_sellers(spark, export(raw_sellers=rows), str(tmp_path / name))
    changes_df = compare_warehouses(
        spark, str(tmp_path / "old"), str(tmp_path / "new"), ["dim_sellers"]
    )
    expected = [
        ("moved", "updated", 1, 1, 1, 1),
        ("gone", "deleted", 1, 0, 1, 0),
        (None, "inserted", 0, 1, 0, 1),
    ]
    assert_same_rows(
        changes_df.drop("table_name").collect(),
        [*expected, ("twice", "updated", 2, 1, 1, 0)],
    )


def test_table_failure_aborts_load_and_retry_completes_it(
    spark, warehouse, awkward_dir, tmp_path
):
    star_schema = refresh.build_star_schema(Feeds(spark, awkward_dir))
    failing_fact_df = star_schema[FACT_ORDER_ITEMS].withColumn(
        "seller_id", F.coalesce("seller_id", F.raise_error("no seller"))
    )
    first_attempt = refresh.load_tables(
        warehouse, {**star_schema, FACT_ORDER_ITEMS: failing_fact_df}, run_id="monday"
    )
    assert [load.status for load in first_attempt] == ["loaded"] * 4 + [
        "failed",
        "skipped",
    ]
    assert (
        first_attempt[4].table_name == "fact_order_items"
        and "no seller" in first_attempt[4].error
    )
    assert warehouse.table_names() == [
        "dim_customers",
        "dim_geolocation",
        "dim_products",
        "dim_sellers",
    ]

    assert {
        load.status
        for load in refresh.load_tables(warehouse, star_schema, run_id="monday")
    } == {"loaded"}
    assert_warehouse_matches_export(warehouse, awkward_dir)
    assert len(list(tmp_path.glob("*/load=*"))) == 6
    assert not [*tmp_path.rglob("_temporary"), *tmp_path.rglob("*.draft")]


def test_recreate_records_schemas_and_populates_all_tables(
    spark, warehouse, awkward_dir, tmp_path
):
    refresh.fact_order_items(spark, awkward_dir, warehouse.location)
    catalog_rows = (
        schema.warehouse_recreate(spark, awkward_dir, warehouse.location)
        .drop("data_type")
        .collect()
    )

    widths = {"id": 32, "status": 32, "type": 32, "city": 256, "name": 256, "state": 2}
    expected = []
    for table in STAR_TABLES:
        (counts,) = fetch_sql_rows(
            awkward_dir,
            f"SELECT count(COLUMNS(*)) FROM ({build_standalone_sql(table.name)})",
        )
        for position, ((column, dtype), count) in enumerate(
            zip(table.columns.items(), counts, strict=True), 1
        ):
            width = widths[column.rpartition("_")[2]] if dtype == "string" else None
            expected.append(
                (
                    table.name,
                    column,
                    position,
                    width,
                    position == 1 and table.name.startswith("dim"),
                    count,
                )
            )
    assert len(expected) == 37
    assert_same_rows(catalog_rows, expected)
    assert set(warehouse.declaration("fact_order_items").foreign_keys.values()) == {
        "dim_products",
        "dim_sellers",
        "dim_customers",
    }
    assert_matches_sql(
        warehouse.read(CUSTOMER_RFM),
        awkward_dir,
        build_standalone_sql("customer_rfm_refresh"),
    )
    for table in (FACT_ORDER_ITEMS, CUSTOMER_RFM):
        assert_bucketed_and_sorted(tmp_path, table)


def assert_bucketed_and_sorted(warehouse_dir: Path, table) -> None:
    """Assert that each bucket key in the latest load appears in only one file and that each file is sorted."""
    latest_load_dir = max(
        path.parent for path in (warehouse_dir / table.name).glob("load=*/*.parquet")
    )
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in latest_load_dir.glob("*.parquet")
    ]
    bucket_keys = [
        key for rows in rows_per_file for key in {row[table.bucket_by] for row in rows}
    ]
    assert len(bucket_keys) == len(set(bucket_keys))
    for rows in rows_per_file:
        sort_keys = [
            [(row[name] is not None, row[name]) for name in table.sort_by]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
