"""Streaming upsert of each order's latest state as new exports arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import delivery_timeline
from stallbook.sources.feeds import FEEDS, with_parsed_times
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.runner import (
    BATCH,
    Pace,
    discard,
    is_batch_committed,
    read_stream,
    run,
)

ORDER_STATES = Table(
    "order_states",
    {
        "order_id": "string",
        "last_line_no": "bigint",
        "order_status": "string",
        "delivery_timeline": "string",
        "line_count": "bigint",
    },
    primary_key="order_id",
)


def get_latest_order_states(lines: DataFrame) -> DataFrame:
    """Return each order's latest state by ``line_no``, not arrival order. Streaming state is one small row per order."""
    return (
        with_parsed_times(lines)
        .select("order_id", "line_no", "order_status", delivery_timeline())
        .groupBy("order_id")
        .agg(
            F.max("line_no").alias("last_line_no"),
            F.max_by("order_status", "line_no").alias("order_status"),
            F.max_by("delivery_timeline", "line_no").alias("delivery_timeline"),
            F.count("*").alias("line_count"),
        )
    )


def upsert_states(warehouse: Warehouse, changed: DataFrame, batch_id: int) -> None:
    if is_batch_committed(warehouse, ORDER_STATES, batch_id):
        discard(changed)
    else:
        warehouse.upsert(ORDER_STATES, changed, {BATCH: batch_id})


def stream_order_status(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return a table of each order's latest status and delivery timeline."""
    warehouse = Warehouse(spark, warehouse_dir)
    states = get_latest_order_states(
        read_stream(spark, feed_dir, FEEDS["orders"], pace)
    )
    run(states, partial(upsert_states, warehouse), warehouse, "order_status", pace)
    return warehouse.read_or_empty(ORDER_STATES)
