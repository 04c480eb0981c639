"""Row-level diff of what a full refresh inserts, deletes or silently updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.tables import STAR_TABLES
from stallbook.sources.warehouse import Warehouse


def diff_by_key(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the before, after, removed and added row counts for each changed key. The first column is the key.

    Rows are compared on all columns with null-safe equality, and duplicates are counted. Both steps are aggregations,
    so even a hot key is partially aggregated before the shuffle. Inputs with the same bucketing on the key are compared
    bucket by bucket, without a shuffle.
    """
    key, *value_cols = old_df.columns

    def tag_version(df: DataFrame, is_new: bool) -> DataFrame:
        # A union preserves its inputs' bucketing only if the key is aliased to drop its source table qualifier.
        return df.select(
            F.col(key).alias("_key"), *value_cols, F.lit(is_new).alias("_is_new")
        )

    old_count = F.col("_old")
    new_count = F.col("_new")
    is_new = F.col("_is_new")
    change_type = (
        F.when(F.col("rows_before") == 0, "inserted")
        .when(F.col("rows_after") == 0, "deleted")
        .otherwise("updated")
    )
    counts = {
        "rows_before": old_count,
        "rows_after": new_count,
        "rows_removed": F.greatest(old_count - new_count, F.lit(0)),
        "rows_added": F.greatest(new_count - old_count, F.lit(0)),
    }
    return (
        tag_version(old_df, False)
        .union(tag_version(new_df, True))
        .groupBy("_key", *value_cols)
        .agg(F.count_if(~is_new).alias("_old"), F.count_if(is_new).alias("_new"))
        .groupBy("_key")
        .agg(*[F.sum(count).alias(name) for name, count in counts.items()])
        .filter("rows_removed > 0 OR rows_added > 0")
        .select(
            F.col("_key").cast("string").alias("key_value"),
            change_type.alias("change_type"),
            *counts,
        )
    )


def compare_warehouses(
    spark: SparkSession,
    old_warehouse_dir: str,
    new_warehouse_dir: str,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Compare two warehouses row by row without modifying either. Defaults to the six star schema tables."""
    old_warehouse = Warehouse(spark, old_warehouse_dir)
    new_warehouse = Warehouse(spark, new_warehouse_dir)

    def diff_table(table_name: str) -> DataFrame:
        table = old_warehouse.declaration(table_name)
        table.check(new_warehouse.declaration(table_name).columns)
        diff = diff_by_key(
            old_warehouse.read_bucketed(table), new_warehouse.read_bucketed(table)
        )
        return diff.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        map(diff_table, tables or [table.name for table in STAR_TABLES]),
    )
