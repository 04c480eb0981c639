"""Load delivered customers, products, sellers, locations and translations into the dimension tables.

Files are parsed once into a journal table. Any dimension whose feeds have new lines is then rebuilt from the export
and the journal. Late-arriving files can't be merged into the stored rows because those are lossy: strings are
truncated, and products no longer have the source category needed to apply a category's first translation.
"""

from __future__ import annotations

from collections import ChainMap
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import NUMBER_PATTERN
from stallbook.plans.deliveries.inspection import filter_complete_deliveries
from stallbook.plans.load.refresh import BUILDERS
from stallbook.session import create_local_dataframe
from stallbook.sources import deliveries
from stallbook.sources.feeds import FeedFrames, Feeds
from stallbook.sources.file_log import (
    define_file_log,
    filter_lines_by_files,
    mark_files_loaded,
    find_unloaded_files,
)
from stallbook.sources.tables import (
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_PRODUCTS,
    DIM_SELLERS,
    TIME,
    Table,
)
from stallbook.sources.warehouse import Warehouse

# Source feeds for each dimension.
DIMENSION_FEEDS = {
    DIM_CUSTOMERS: ("customers",),
    DIM_PRODUCTS: ("products", "category_translation"),
    DIM_SELLERS: ("sellers",),
    DIM_GEOLOCATION: ("geolocation",),
}
_FEEDS = [feed for feeds in DIMENSION_FEEDS.values() for feed in feeds]
_VALUES = {
    name: dtype
    for feed in _FEEDS
    for name, dtype in deliveries.get_expected_columns(feed).items()
}

# Journal of all lines from loaded files. Lines with a ``reason`` are quarantined and keep their ``raw_line``.
# Its progress holds a version per feed, incremented by each run that loads files for that feed.
# Each dimension records the versions it was built from.
DIMENSION_LINES = Table(
    "delivered_dimension_lines",
    {"file_id": "bigint", "line_id": "bigint", "received_at": TIME, **_VALUES}
    | {"reason": "string", "raw_line": "string", "feed": "string"},
    primary_key="file_id",
    partition_by="feed",
)
DIMENSION_FILES = define_file_log("delivered_dimension_files")

# Maps each report column definition to the suffix of the dimension columns that populate it.
_REPORTED = {
    "member_id string": "_id",
    "zip_code_prefix bigint": "_zip_code_prefix",
    "city string": "_city",
    "state string": "_state",
    "category string": "_category_name",
    "latitude double": "_lat",
    "longitude double": "_lng",
}


def append_new_files_to_journal(
    lines_df: DataFrame, files_df: DataFrame, warehouse: Warehouse
) -> None:
    """Parse new dimension files from complete deliveries and upsert their lines into the journal."""
    eligible_files_df = filter_complete_deliveries(files_df).filter(
        F.col("feed").isin(*_FEEDS)
    )
    new_files_df = find_unloaded_files(
        warehouse, DIMENSION_FILES, lines_df, eligible_files_df
    )
    versions = warehouse.progress(DIMENSION_LINES)
    if new_versions := {
        row.feed: versions.get(row.feed, 0) + 1
        for row in new_files_df.select("feed").distinct().collect()
    }:
        split_df = deliveries.split_lines(
            filter_lines_by_files(lines_df, new_files_df), new_files_df
        )
        validated_df = split_df.withColumn(
            "reason", F.get(deliveries.line_errors(), 0)["err_reason"]
        )
        parsed_columns = {
            name: F.when(F.isnull("reason"), _parse_field(name, dtype))
            for name, dtype in _VALUES.items()
        }
        typed_df = validated_df.withColumns(
            {
                **parsed_columns,
                "raw_line": F.when(F.isnotnull("reason"), F.col("raw_line")),
            }
        )
        warehouse.upsert(
            DIMENSION_LINES, DIMENSION_LINES.project(typed_df), new_versions
        )
        mark_files_loaded(warehouse, DIMENSION_FILES, new_files_df)


def _parse_field(name: str, data_type: str) -> Column:
    raw_value = deliveries.get_field_by_name(name)
    return (
        raw_value
        if data_type == "string"
        else F.when(raw_value.rlike(NUMBER_PATTERN), raw_value.try_cast(data_type))
    )


def update_dimensions(feeds: FeedFrames, warehouse: Warehouse) -> None:
    """Rebuild missing or stale dimensions, ordering the journal's delivered rows after the exported rows."""
    versions = warehouse.progress(DIMENSION_LINES)
    journal_df = warehouse.read_or_empty(DIMENSION_LINES)

    def is_current(table: Table) -> bool:
        loaded_versions = warehouse.progress(table)
        return warehouse.exists(table) and all(
            loaded_versions.get(feed) == versions.get(feed)
            for feed in DIMENSION_FEEDS[table]
        )

    def union_with_journal(feed: str) -> DataFrame:
        delivered_df = journal_df.filter((F.col("feed") == feed) & F.isnull("reason"))
        combined_df = feeds[feed].unionByName(
            delivered_df.withColumnRenamed("line_id", "line_no"),
            allowMissingColumns=True,
        )
        # Exported rows have a null received_at, so they sort first.
        return combined_df.select(
            F.struct("received_at", "line_no").alias("line_no"),
            *deliveries.get_expected_columns(feed),
        )

    stale_tables = [table for table in DIMENSION_FEEDS if not is_current(table)]
    inputs = ChainMap(
        {
            feed: union_with_journal(feed)
            for table in stale_tables
            for feed in DIMENSION_FEEDS[table]
        },
        feeds,
    )
    warehouse.replace_in_order(
        {table: BUILDERS[table](inputs) for table in stale_tables}, versions
    )


def quarantined_dimension_lines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return delivered dimension lines that failed to parse, with their raw text and rejection reason."""
    rejected_df = (
        Warehouse(spark, warehouse_dir)
        .read_or_empty(DIMENSION_LINES)
        .filter(F.isnotnull("reason"))
    )
    return rejected_df.select("line_id", "file_id", "feed", "raw_line", "reason")


def delivered_dimensions_load(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the four dimensions from complete deliveries and return rows added or changed relative to the export.

    New addresses are inserted, the earliest listings and coordinates are retained, and a category's first
    translation updates the category name of its products.
    """
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    append_new_files_to_journal(
        deliveries.read_lines(spark, feed_dir),
        deliveries.read_files(spark, feed_dir),
        warehouse,
    )
    update_dimensions(feeds, warehouse)

    def get_changed_rows(table: Table) -> DataFrame:
        columns_by_suffix = {
            suffix: name
            for suffix in _REPORTED.values()
            for name in table.columns
            if name.endswith(suffix)
        }
        report_columns = [
            columns_by_suffix.get(suffix, F.lit(None)) for suffix in _REPORTED.values()
        ]
        return (
            warehouse.read(table)
            .exceptAll(BUILDERS[table](feeds))
            .select(F.lit(table.name), *report_columns)
        )

    empty_report_df = create_local_dataframe(
        spark, [], ", ".join(["table_name string", *_REPORTED])
    )
    return reduce(
        DataFrame.union, map(get_changed_rows, DIMENSION_FEEDS), empty_report_df
    )
