"""Export tables to staging files for bulk loading, and load tables from staging files."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.load.diagnosis import errors_stored
from stallbook.plans.load.refresh import build_star_schema
from stallbook.plans.star.dimensions import get_customer_addresses
from stallbook.plans.star.sales import build_fact
from stallbook.scratch import create_scratch_folder
from stallbook.session import run_concurrently
from stallbook.sources.feeds import Feeds
from stallbook.sources.records import read_records
from stallbook.sources.staging import (
    DELIMITER,
    validate_staged,
    read_staged,
    get_staged_folder,
    write_staged,
)
from stallbook.sources.tables import DIM_CUSTOMERS, FACT_ORDER_ITEMS, STAR_TABLES, Table
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stage_table(df: DataFrame, table: Table, staging_dir: str | None) -> str:
    """Write ``df`` to staging files and return their folder. Uses a temporary directory if ``staging_dir`` is unset."""
    spark = df.sparkSession
    staging_dir = staging_dir or create_scratch_folder(spark, "staging")
    write_staged(df, table, staging_dir)
    folder = get_staged_folder(spark, table, staging_dir)
    log.info("%s is staged in %s", table.name, folder)
    return folder


def load_staged(warehouse: Warehouse, table: Table, path: str) -> DataFrame:
    """Overwrite a table from the staging files at ``path``, truncating strings to their column widths.

    Any bad record fails the load and leaves the table unchanged. The files are reread only on failure,
    to store all their errors and raise ``BadRecordsError``.
    """
    with errors_stored(warehouse):
        staged_df = read_staged(warehouse.spark, table, path)
        try:
            return warehouse.replace(table, staged_df, rebalance=True)
        except Exception:
            validate_staged(warehouse.spark, table, path)
            raise


def fact_staging_export(
    spark: SparkSession, feed_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Export the fact table as pipe-delimited staging files and return the exported records."""
    return _read_staged_records(
        spark,
        stage_table(build_fact(Feeds(spark, feed_dir)), FACT_ORDER_ITEMS, staging_dir),
    )


def export_table(
    spark: SparkSession, warehouse_dir: str, table: str, staging_dir: str
) -> DataFrame:
    """Export a stored table as pipe-delimited staging files and return the exported records."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_def = warehouse.declaration(table)
    return _read_staged_records(
        spark, stage_table(warehouse.read(table_def), table_def, staging_dir)
    )


def _read_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, folder, DELIMITER).select(
        F.col("raw_line").alias("staged_line")
    )


def star_staging_export(
    spark: SparkSession, feed_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Export all six tables as staging files for another warehouse and return each table's record count."""
    staging_dir = staging_dir or create_scratch_folder(spark, "staging")

    def export_and_count(table: Table, df: DataFrame) -> DataFrame:
        staged_df = read_staged(spark, table, stage_table(df, table, staging_dir))
        load_order = F.lit(STAR_TABLES.index(table) + 1)
        return staged_df.agg(F.lit(table.name), load_order, F.count("*")).toDF(
            "table_name", "load_order", "record_count"
        )

    table_dfs = build_star_schema(Feeds(spark, feed_dir).verified())
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(export_and_count, *item) for item in table_dfs.items()]
        ),
    )


def load_staging_files(
    spark: SparkSession, warehouse_dir: str, table: str, path: str
) -> DataFrame:
    """Overwrite an existing table from the staging files at ``path`` and return the stored rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    return load_staged(warehouse, warehouse.declaration(table), path)


def staged_table_load(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Bulk-load the customer dimension via staging files and return the stored table."""
    folder = stage_table(
        get_customer_addresses(Feeds(spark, feed_dir)), DIM_CUSTOMERS, staging_dir
    )
    return load_staged(Warehouse(spark, warehouse_dir), DIM_CUSTOMERS, folder)
