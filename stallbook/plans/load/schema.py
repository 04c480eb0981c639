"""Recreate the warehouse from its table definitions and describe its schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.load.delivered_dimensions import DIMENSION_FILES, DIMENSION_LINES
from stallbook.plans.load.diagnosis import errors_stored
from stallbook.plans.load.order_changes import MERGED_ORDER_FILES
from stallbook.plans.load.refresh import refresh_warehouse
from stallbook.sources.feeds import FeedFrames, Feeds
from stallbook.sources.tables import CUSTOMER_RFM, STAR_TABLES
from stallbook.sources.warehouse import Warehouse


class TableLoadError(RuntimeError):
    """Raised when a table fails to load."""


def recreate_tables(warehouse: Warehouse) -> None:
    """Drop the star schema and RFM tables in reverse dependency order, then recreate them empty.

    The logs of merged deliveries are also dropped, which resets the warehouse to its initial state.
    """
    tables = (*STAR_TABLES, CUSTOMER_RFM)
    for table in (
        MERGED_ORDER_FILES,
        DIMENSION_FILES,
        DIMENSION_LINES,
        *reversed(tables),
    ):
        warehouse.drop(table)
    for table in tables:
        warehouse.create(table)


def run_full_load(feeds: FeedFrames, warehouse: Warehouse) -> None:
    """Recreate and load the tables, including the RFM table. Raises ``TableLoadError`` if a load fails."""
    recreate_tables(warehouse)
    for result in refresh_warehouse(feeds, warehouse):
        if result.error:
            raise TableLoadError(f"{result.table_name}: {result.error}")


def describe_tables(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return one row per column of the given tables, with its metadata and non-null count."""
    return reduce(
        DataFrame.union,
        (_describe_table(warehouse, table_name) for table_name in table_names),
    )


def _describe_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    table = warehouse.declaration(table_name)
    column_structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
            F.lit(table.widths.get(column)).cast("int").alias("declared_width"),
            F.lit(column == table.primary_key).alias("is_primary_key"),
            F.count(column).alias("non_null_count"),
        )
        for position, (column, data_type) in enumerate(table.columns.items(), 1)
    ]
    return (
        warehouse.read(table)
        .agg(F.array(*column_structs).alias("columns"))
        .select(F.inline("columns"))
    )


def warehouse_recreate(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the warehouse with its declared columns, widths and keys, load it, and list its columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    with errors_stored(warehouse):
        run_full_load(Feeds(spark, feed_dir).verified(), warehouse)
    return describe_tables(warehouse, [table.name for table in STAR_TABLES])
