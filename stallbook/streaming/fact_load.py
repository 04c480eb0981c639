"""Incremental fact table load from separate order and order item streams.

Either side may arrive first, with unbounded delay. A stream-stream join would have to keep both feeds
entirely in its state store, and could not split a skewed order key. Instead, incoming rows are appended
to a journal table, where each micro-batch looks up the other side of the join for its orders.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.star.sales import build_fact_rows, sale_rows
from stallbook.scratch import materialize
from stallbook.sources.feeds import FEEDS, Feeds
from stallbook.sources.tables import FACT_ORDER_ITEMS, Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.lookups import CUSTOMER_LOOKUP, ORDER_ATTRIBUTES_LOOKUP
from stallbook.streaming.runner import BATCH, Pace, is_batch_committed, read_stream, run

# The two streaming feeds, limited to the columns needed to build the fact table.
STREAM_TABLES = {
    "orders": FEEDS["orders"].narrowed_to(
        ["line_no", "order_id", "customer_id", "order_purchase_timestamp"]
    ),
    "order_items": FEEDS["order_items"],
}
SALES_JOURNAL = Table(
    "sales_journal",
    {
        **STREAM_TABLES["orders"].columns,
        **STREAM_TABLES["order_items"].columns,
        BATCH: "int",
        "feed": "string",
    },
    partition_by="feed",
    lookup_by="order_id",
)


def add_arrivals(
    feed_dir: str, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Journal a micro-batch of order lines and items, and append newly matched pairs to the fact table."""
    if is_batch_committed(warehouse, FACT_ORDER_ITEMS, batch_id):
        return
    if not is_batch_committed(warehouse, SALES_JOURNAL, batch_id):
        warehouse.append(
            SALES_JOURNAL, batch.withColumn(BATCH, F.lit(batch_id)), {BATCH: batch_id}
        )
    journal = warehouse.read(SALES_JOURNAL)
    # The first batch needs no lookup because the journal contains only its rows.
    if batch_id > 0:
        batch_rows = warehouse.read_last_load(SALES_JOURNAL).filter(
            F.col(BATCH) == batch_id
        )
        journal = materialize(warehouse.lookup(SALES_JOURNAL, batch_rows))
    rows_by_feed = {
        feed: journal.filter(F.col("feed") == feed).select(
            *table.columns, F.col(BATCH).alias(f"{feed}_batch")
        )
        for feed, table in STREAM_TABLES.items()
    }
    feeds = Feeds(warehouse.spark, feed_dir)
    customer_counts, order_attributes = (
        lookup.rows_for(rows_by_feed["orders"], feeds, warehouse)
        for lookup in (CUSTOMER_LOOKUP, ORDER_ATTRIBUTES_LOOKUP)
    )
    customers = customer_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    sales = sale_rows({**rows_by_feed, "customers": customers})
    new_sales = sales.filter(
        F.greatest("orders_batch", "order_items_batch") == batch_id
    )
    warehouse.append(
        FACT_ORDER_ITEMS,
        build_fact_rows(new_sales, order_attributes),
        {BATCH: batch_id},
    )


def stream_fact_load(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each sale to the fact table once its order line and its item have both arrived; return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    if (
        BATCH not in warehouse.progress(FACT_ORDER_ITEMS)
        and not warehouse.read_or_empty(FACT_ORDER_ITEMS).isEmpty()
    ):
        raise ValueError(
            "the stored fact table was filled by a batch load; streaming into it would double its rows"
        )
    orders, items = (
        read_stream(spark, feed_dir, table, pace).withColumn("feed", F.lit(feed))
        for feed, table in STREAM_TABLES.items()
    )
    combined_stream = orders.unionByName(items, allowMissingColumns=True)
    run(
        combined_stream,
        partial(add_arrivals, feed_dir, warehouse),
        warehouse,
        "fact_load",
        pace,
    )
    return warehouse.read_or_empty(FACT_ORDER_ITEMS)
