"""Maintenance operations for warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import create_local_dataframe
from stallbook.sources.warehouse import Warehouse


def read_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Return the current rows of a stored table."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.read(warehouse.declaration(table))


def publish_views(spark: SparkSession, warehouse_dir: str, database: str) -> DataFrame:
    """Create or update a view for each table in a Spark catalog database, for BI tools and other SQL clients.

    Each view points to the current snapshot of its table, so run this after every load.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    views = [
        (table_name, f"{database}.{table_name}")
        for table_name in warehouse.table_names()
    ]
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER({database})", database=database)
    for table_name, view_name in views:
        warehouse.create_view(warehouse.declaration(table_name), view_name)
    return create_local_dataframe(spark, views, "table_name string, view_name string")


def compact_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Compact the small files left by incremental loads and return the table's rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.compact(warehouse.declaration(table))
    return read_table(spark, warehouse_dir, table)


def superseded_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the folders of replaced, failed and dropped loads, which can be expired once they have no active readers."""
    return create_local_dataframe(
        spark,
        Warehouse(spark, warehouse_dir).superseded_folders(),
        "table_name string, folder string",
    )


def reclaim_space(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Free the storage used by loads that this application replaced or dropped, and report each folder.

    Stallbook deletes only data it wrote in the same run. Superseded folders from other runs are listed with
    ``is_freed`` false, for a retention policy to expire. Current tables are unaffected even if the job is interrupted.
    """
    report_rows = Warehouse(spark, warehouse_dir).reclaim()
    return create_local_dataframe(
        spark,
        report_rows,
        "table_name string, folder string, bytes bigint, is_freed boolean",
    )
