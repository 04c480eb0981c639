"""Checks for the primary and foreign key constraints that the star schema declares but does not enforce."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.plans.load.refresh import BUILDERS
from stallbook.plans.star.dimensions import get_customer_addresses
from stallbook.plans.star.sales import build_item_sales
from stallbook.sources.feeds import Feeds

# Maps each relation to the feed and column that its foreign key references.
FOREIGN_KEY_TARGETS = {
    "product": ("products", "product_id"),
    "seller": ("sellers", "seller_id"),
    "zip": ("geolocation", "geolocation_zip_code_prefix"),
}


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, cast to string."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.isnull(key) | (F.col("row_count") > 1))
        .select(
            F.col(key).cast("string").alias("key_value"),
            F.when(F.isnull(key), "null key")
            .otherwise("repeated key")
            .alias("problem"),
            "row_count",
        )
    )


def unpivot_keys(
    df: DataFrame, key_columns: Mapping[str, str], weight: Column
) -> DataFrame:
    """Unpivot key columns, given by relation name, into ``relation``, ``key_value`` and ``weight`` in one scan."""
    keys = [
        F.col(column).cast("string").alias(relation)
        for relation, column in key_columns.items()
    ]
    return df.select(*keys, weight.alias("weight")).unpivot(
        "weight", list(key_columns), "relation", "key_value"
    )


def find_foreign_key_violations(
    foreign_keys: DataFrame, targets: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return the unpivoted ``foreign_keys`` that are null or missing from the referenced table and column.

    Uses a union and one aggregation instead of a join, which tolerates key skew on either side.
    """
    referenced_keys = [
        unpivot_keys(df, {relation: column}, F.lit(0))
        for relation, (df, column) in targets.items()
    ]
    problem = F.when(F.isnull("key_value"), "null reference").when(
        ~F.col("is_known"), "orphan"
    )
    return (
        reduce(DataFrame.union, referenced_keys, foreign_keys)
        .groupBy("relation", "key_value")
        .agg(
            F.sum("weight").alias("row_count"),
            F.bool_or(F.col("weight") == 0).alias("is_known"),
        )
        .select("relation", "key_value", problem.alias("problem"), "row_count")
        .filter(F.isnotnull("problem") & (F.col("row_count") > 0))
    )


def primary_key_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the five dimension tables."""
    feeds = Feeds(spark, feed_dir)
    audits = [
        find_key_violations(build(feeds), table.primary_key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, build in BUILDERS.items()
        if table.primary_key
    ]
    return reduce(DataFrame.union, audits)


def foreign_key_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report null and orphaned foreign keys: sales to products, sellers and customers, and addresses to geolocation."""
    feeds = Feeds(spark, feed_dir)
    # A sale's customer key comes from the customers feed, so it can be null but never orphaned.
    customers = feeds["customers"].withColumn(
        "buyer", F.when(F.isnotnull("customer_unique_id"), True)
    )
    sales = build_item_sales(ChainMap({"customers": customers}, feeds), "buyer")
    foreign_keys = (
        unpivot_keys(
            sales,
            {"product": "product_id", "seller": "seller_id", "customer": "buyer"},
            F.col("item_rows"),
        )
        .filter((F.col("relation") != "customer") | F.isnull("key_value"))
        .union(
            unpivot_keys(
                get_customer_addresses(feeds),
                {"zip": "customer_zip_code_prefix"},
                F.lit(1),
            )
        )
    )
    return find_foreign_key_violations(
        foreign_keys,
        {
            relation: (feeds[feed], column)
            for relation, (feed, column) in FOREIGN_KEY_TARGETS.items()
        },
    )


def fact_join_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report orders that the fact table joins drop or duplicate, with the reason, without building the fact rows."""
    feeds = Feeds(spark, feed_dir)
    customer_counts = (
        feeds["customers"].groupBy("customer_id").agg(F.count("*").alias("matches"))
    )
    order_lines = lookup_join(feeds["orders"], customer_counts, "customer_id", "left")
    row_counts = (
        order_lines.select("order_id", F.lit(True).alias("is_line"), "matches")
        .union(feeds["order_items"].select("order_id", F.lit(False), F.lit(None)))
        .groupBy("order_id")
        .agg(
            F.count_if("is_line").alias("order_rows"),
            F.count_if(~F.col("is_line")).alias("item_rows"),
            F.coalesce(F.sum("matches"), F.lit(0)).alias("customer_matches"),
        )
    )
    return row_counts.select(
        "order_id",
        _join_issue_reason().alias("problem"),
        "order_rows",
        "item_rows",
        "customer_matches",
        (F.col("customer_matches") * F.col("item_rows")).alias("fact_rows"),
    ).filter(F.isnotnull("problem"))


def _join_issue_reason() -> Column:
    return (
        F.when(F.col("order_rows") == 0, "no order")
        .when(F.col("item_rows") == 0, "no items")
        .when(F.col("customer_matches") == 0, "no customer")
        .when(F.col("customer_matches") > 1, "multiplied")
    )
