"""Tests that load diffs avoid a shuffle when bucketing allows it and are exact for any storage layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stallbook.plans.quality.load_diff import compare_warehouses
from stallbook.session import create_local_dataframe
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_executed_plan

SALES = Table(
    "sales", {"order_id": "string", "product_id": "string"}, bucket_by="order_id"
)

UNCHANGED = [(f"order{i % 70}", f"product{i % 3}") for i in range(300)] + [
    ("bare", None)
]
BEFORE = [
    *UNCHANGED,
    ("gone", "a"),
    ("swapped", "a"),
    ("twice", "a"),
    ("twice", "a"),
    (None, None),
]
AFTER = [
    *UNCHANGED,
    ("new", "a"),
    ("swapped", "A"),
    ("twice", "a"),
    (None, None),
    (None, ""),
]
EXPECTED_CHANGES = [
    ("sales", "gone", "deleted", 1, 0, 1, 0),
    ("sales", "new", "inserted", 0, 1, 0, 1),
    ("sales", "swapped", "updated", 1, 1, 1, 1),
    ("sales", "twice", "updated", 2, 1, 1, 0),
    ("sales", None, "updated", 1, 2, 0, 1),
]


def load_warehouse(spark, rows: list[tuple], write=Warehouse.replace) -> str:
    warehouse = Warehouse(spark)
    write(warehouse, SALES, create_local_dataframe(spark, rows, SALES.ddl))
    return warehouse.location


def test_diff_avoids_shuffle_with_matching_bucketing(cluster_like):
    changes_df = compare_warehouses(
        cluster_like,
        load_warehouse(cluster_like, BEFORE),
        load_warehouse(cluster_like, AFTER),
        ["sales"],
    )
    assert_same_rows(changes_df.collect(), EXPECTED_CHANGES)
    assert "Exchange" not in get_executed_plan(changes_df)


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_diff_is_exact_with_mismatched_or_no_bucketing(cluster_like, write):
    old_location = load_warehouse(cluster_like, BEFORE)
    cluster_like.conf.set("spark.sql.shuffle.partitions", "6")
    changes_df = compare_warehouses(
        cluster_like,
        old_location,
        load_warehouse(cluster_like, AFTER, write),
        ["sales"],
    )
    assert_same_rows(changes_df.collect(), EXPECTED_CHANGES)


def test_diff_against_same_load_and_empty_load(spark):
    populated_location = load_warehouse(spark, [("only", "a")])
    empty_location = load_warehouse(spark, [])
    assert (
        compare_warehouses(
            spark, populated_location, populated_location, ["sales"]
        ).collect()
        == []
    )
    changes_df = compare_warehouses(
        spark, empty_location, populated_location, ["sales"]
    )
    assert_same_rows(changes_df.collect(), [("sales", "only", "inserted", 0, 1, 0, 1)])


def test_stored_ids_compress_below_raw_text_size(spark, warehouse, tmp_path):
    id_columns = [
        F.md5(F.concat(F.lit(name), "id")).alias(name) for name in SALES.columns
    ]
    warehouse.replace(SALES, spark.range(20_000, numPartitions=1).select(*id_columns))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.7 * 20_000 * 64
    )
