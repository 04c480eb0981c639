"""Upserts into the order dimension from incremental deliveries of the orders feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.dedup import last_per_key
from stallbook.operators.joins import semi_join
from stallbook.plans.deliveries.ingest import parse_feed_records
from stallbook.plans.load.refresh import refresh_table
from stallbook.scratch import materialize
from stallbook.sources.deliveries import read_files, read_lines
from stallbook.sources.feeds import Feeds
from stallbook.sources.file_log import (
    define_file_log,
    filter_lines_by_files,
    mark_files_loaded,
    find_unloaded_files,
)
from stallbook.sources.journal import filter_after_step
from stallbook.sources.tables import DIM_ORDERS, TIME, Table
from stallbook.sources.warehouse import Warehouse

MERGE_NO = "merge_no"

# Records every applied change and its source, so an older delivery merged out of order cannot
# overwrite a newer one. Loading a new full export resets the journal.
ORDER_CHANGE_JOURNAL = Table(
    "order_change_journal",
    {
        **DIM_ORDERS.columns,
        "received_at": TIME,
        "line_id": "bigint",
        "change_type": "string",
        MERGE_NO: "int",
    },
    lookup_by="order_id",
    belongs_to=DIM_ORDERS.name,
)

# Retained across refreshes so that previously merged deliveries don't overwrite the newer export.
MERGED_ORDER_FILES = define_file_log("merged_order_files")


def merge_order_changes(changes: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest change for each order, ordered by ``received_at`` and then ``line_id``.

    The merge is idempotent, and the result does not depend on the order in which deliveries are merged.
    """
    _append_newer_changes_to_journal(changes, warehouse)
    journal_merge_no = warehouse.progress(ORDER_CHANGE_JOURNAL).get(MERGE_NO)
    applied_merge_no = warehouse.progress(DIM_ORDERS).get(MERGE_NO)
    if applied_merge_no != journal_merge_no:
        pending_changes = last_per_key(
            filter_after_step(
                warehouse.read(ORDER_CHANGE_JOURNAL), MERGE_NO, applied_merge_no
            ),
            "order_id",
            MERGE_NO,
        )
        warehouse.upsert(
            DIM_ORDERS,
            DIM_ORDERS.project(pending_changes),
            {MERGE_NO: journal_merge_no},
        )


def _append_newer_changes_to_journal(changes: DataFrame, warehouse: Warehouse) -> None:
    arrival_key = F.struct("received_at", "line_id")
    valid_changes = changes.filter(F.isnotnull("order_id")).select(
        *DIM_ORDERS.columns, "received_at", "line_id"
    )
    latest_changes = materialize(last_per_key(valid_changes, "order_id", arrival_key))
    previous_changes = (
        warehouse.lookup(ORDER_CHANGE_JOURNAL, latest_changes)
        .groupBy("order_id")
        .agg(
            F.max(arrival_key).alias("earlier_arrival"),
            F.min_by("change_type", MERGE_NO).alias("earlier_type"),
        )
    )
    existing_orders = semi_join(
        warehouse.read(DIM_ORDERS), latest_changes, "order_id"
    ).select("order_id", F.lit(True).alias("stored"))
    merge_no = warehouse.progress(ORDER_CHANGE_JOURNAL).get(MERGE_NO, 0) + 1
    newer_changes = (
        latest_changes.join(previous_changes, "order_id", "left")
        .join(existing_orders, "order_id", "left")
        .filter(F.isnull("earlier_arrival") | (arrival_key > F.col("earlier_arrival")))
        .withColumn(
            "change_type",
            F.coalesce(
                "earlier_type", F.when(F.col("stored"), "updated").otherwise("inserted")
            ),
        )
        .withColumn(MERGE_NO, F.lit(merge_no))
    )
    warehouse.append(
        ORDER_CHANGE_JOURNAL,
        ORDER_CHANGE_JOURNAL.project(newer_changes),
        {MERGE_NO: merge_no},
    )


def dim_orders_upsert(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge delivered order files into the order dimension and return it with each order's change type.

    If the dimension does not exist, it is initialized from the full export. Each file is merged once, and
    change types are relative to the last full load.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(DIM_ORDERS):
        refresh_table(Feeds(spark, feed_dir), warehouse, DIM_ORDERS)
    lines = read_lines(spark, feed_dir)
    files = read_files(spark, feed_dir)
    new_files = find_unloaded_files(
        warehouse, MERGED_ORDER_FILES, lines, files.filter(F.col("feed") == "orders")
    )
    if not new_files.isEmpty():
        merge_order_changes(
            parse_feed_records(
                filter_lines_by_files(lines, new_files), new_files, "orders"
            ).filter(F.isnull("reason")),
            warehouse,
        )
        mark_files_loaded(warehouse, MERGED_ORDER_FILES, new_files)
    change_types = (
        warehouse.read_or_empty(ORDER_CHANGE_JOURNAL)
        .select("order_id", "change_type")
        .distinct()
    )
    return (
        warehouse.read(DIM_ORDERS)
        .join(change_types, "order_id", "left")
        .fillna({"change_type": "kept"})
    )
