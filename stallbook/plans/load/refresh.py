"""Full refresh of the six star schema tables from a single export."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.customers.rfm import refresh_stored_rfm
from stallbook.plans.load.diagnosis import errors_stored
from stallbook.plans.star import dimensions
from stallbook.plans.star.sales import build_fact
from stallbook.session import summarize_error, create_local_dataframe, run_concurrently
from stallbook.sources import tables
from stallbook.sources.feeds import FeedFrames, Feeds
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Progress, Warehouse

log = logging.getLogger(__name__)

# Progress keys: a table's high-water mark in the orders feed, and the ID of the run that loaded it.
ORDERS_LINE = "orders_line"
RUN_ID = "run_id"

BUILDERS = {
    tables.DIM_CUSTOMERS: dimensions.build_dim_customers,
    tables.DIM_PRODUCTS: dimensions.build_dim_products,
    tables.DIM_SELLERS: dimensions.build_dim_sellers,
    tables.DIM_GEOLOCATION: dimensions.build_dim_geolocation,
    tables.FACT_ORDER_ITEMS: build_fact,
    tables.DIM_ORDERS: dimensions.build_dim_orders,
}


@dataclass(frozen=True)
class TableLoadResult:
    """Result of loading one table. ``status`` is ``loaded``, ``failed``, or ``skipped`` after an earlier failure."""

    table_name: str
    status: str
    row_count: int | None = None
    error: str | None = None


def build_star_schema(feeds: FeedFrames) -> dict[Table, DataFrame]:
    """Build a DataFrame for each of the six tables, in load order."""
    return {table: BUILDERS[table](feeds) for table in tables.STAR_TABLES}


def get_max_line_no(lines: DataFrame) -> int | None:
    return lines.agg(F.max("line_no")).first()[0]


def load_tables(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame],
    run_id: str | None = None,
    progress: Progress | None = None,
) -> list[TableLoadResult]:
    """Overwrite the tables in order, committing each separately and stopping at the first failure.

    The failed table and all later ones keep their existing rows. Calling again with the same ``run_id``
    resumes the load, skipping the tables that the run has already loaded.
    """
    run_id, error = run_id or uuid.uuid4().hex, None

    def is_loaded(table: Table) -> bool:
        return warehouse.progress(table).get(RUN_ID) == run_id

    pending_dfs = {table: df for table, df in table_dfs.items() if not is_loaded(table)}
    try:
        warehouse.replace_in_order(pending_dfs, {**(progress or {}), RUN_ID: run_id})
    except Exception as exc:
        error = summarize_error(exc)

    loaded_tables = list(takewhile(is_loaded, table_dfs))
    row_counts = run_concurrently(
        warehouse.spark, [warehouse.read(table).count for table in loaded_tables]
    )
    results = [
        TableLoadResult(table.name, "loaded", count)
        for table, count in zip(loaded_tables, row_counts, strict=True)
    ]
    for result in results:
        log.info("%s holds %d rows", result.table_name, result.row_count)
    if remaining_tables := list(table_dfs)[len(loaded_tables) :]:
        failed_table, *skipped_tables = remaining_tables
        log.error("%s failed to load in run %s: %s", failed_table.name, run_id, error)
        results.append(TableLoadResult(failed_table.name, "failed", error=error))
        results += [TableLoadResult(table.name, "skipped") for table in skipped_tables]
    return results


def refresh_warehouse(
    feeds: FeedFrames, warehouse: Warehouse, run_id: str | None = None
) -> list[TableLoadResult]:
    """Load the star schema and, on success, rebuild any existing RFM table so it isn't left stale."""
    results = load_tables(
        warehouse,
        build_star_schema(feeds),
        run_id,
        {ORDERS_LINE: get_max_line_no(feeds["orders"])},
    )
    if results[-1].status == "loaded" and warehouse.exists(tables.CUSTOMER_RFM):
        refresh_stored_rfm(warehouse.spark, warehouse.location)
    return results


def etl_full_refresh(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the nine feeds, overwrite the six warehouse tables in order, and return each table's load status.

    No table is modified if a feed is missing or has a bad record; bad records are stored for
    ``failed_load_errors``. Pass the ``run_id`` of a failed run to resume it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with errors_stored(warehouse):
        results = refresh_warehouse(
            Feeds(spark, feed_dir, file_names).verified(), warehouse, run_id
        )
    report_rows = [
        (result.table_name, load_order, result.status, result.row_count)
        for load_order, result in enumerate(results, 1)
    ]
    return create_local_dataframe(
        spark,
        report_rows,
        "table_name string, load_order int, status string, row_count bigint",
    )


def refresh_table(feeds: FeedFrames, warehouse: Warehouse, table: Table) -> DataFrame:
    """Overwrite one star schema table and return its stored rows."""
    with errors_stored(warehouse):
        progress = (
            {ORDERS_LINE: get_max_line_no(feeds["orders"])}
            if table is tables.FACT_ORDER_ITEMS
            else None
        )
        return warehouse.replace(table, BUILDERS[table](feeds), progress)


def create_temp_warehouse(
    feeds: FeedFrames, sales: DataFrame, dim_tables: Sequence[Table]
) -> Warehouse:
    """Create a temporary warehouse for one report, with the given dimensions and the fact columns in ``sales``."""
    warehouse = Warehouse(sales.sparkSession)
    fact_table = replace(tables.FACT_ORDER_ITEMS.narrowed_to(sales.columns), sort_by=())
    warehouse.replace_in_order(
        {
            fact_table: fact_table.project(sales),
            **{table: BUILDERS[table](feeds) for table in dim_tables},
        }
    )
    return warehouse


def dim_customers(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension with one row per distinct customer and address."""
    return refresh_table(
        Feeds(spark, feed_dir), Warehouse(spark, warehouse_dir), tables.DIM_CUSTOMERS
    )


def dim_products(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the product dimension with each product's first record and English category name."""
    return refresh_table(
        Feeds(spark, feed_dir), Warehouse(spark, warehouse_dir), tables.DIM_PRODUCTS
    )


def dim_sellers(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the seller dimension with one row per distinct seller and address."""
    return refresh_table(
        Feeds(spark, feed_dir), Warehouse(spark, warehouse_dir), tables.DIM_SELLERS
    )


def dim_geolocation(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the geolocation dimension with the first recorded coordinates of each zip prefix."""
    return refresh_table(
        Feeds(spark, feed_dir), Warehouse(spark, warehouse_dir), tables.DIM_GEOLOCATION
    )


def dim_orders(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the order dimension with each order's first record, parsing its five timestamps."""
    return refresh_table(
        Feeds(spark, feed_dir), Warehouse(spark, warehouse_dir), tables.DIM_ORDERS
    )


def fact_order_items(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the fact table with every sold item and its customer, purchase time, payment and review."""
    return refresh_table(
        Feeds(spark, feed_dir), Warehouse(spark, warehouse_dir), tables.FACT_ORDER_ITEMS
    )
