"""Streaming ingestion that validates CSV records and routes them by feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources import deliveries
from stallbook.sources.feeds import FEEDS, with_parsed_times
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.runner import BATCH, Pace, is_batch_committed, read_stream, run

# Routes in addition to the nine known feeds: rejected lines, and valid lines from any other feed.
QUARANTINE = "quarantine"
OTHER_FEEDS = "other_feeds"

ROUTED_LINES = Table(
    "routed_lines",
    {
        "line_id": "bigint",
        "file_id": "bigint",
        "feed": "string",
        "column_names": "array<string>",
        "fields": "array<string>",
        "raw_line": "string",
        "reason": "string",
        "route": "string",
    },
    partition_by="route",
)


def route_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Route valid lines with their fields and column names; quarantine the rest with their raw text and first error."""
    first_error = F.get(deliveries.line_errors(), 0)["err_reason"]
    validated_lines = deliveries.split_lines(lines, files, "left").withColumn(
        "reason", F.when(F.isnull("feed"), "unknown file").otherwise(first_error)
    )
    is_valid, feed = F.isnull("reason"), F.col("feed")
    return validated_lines.select(
        "line_id",
        "file_id",
        "feed",
        F.when(is_valid, F.col("column_names")).alias("column_names"),
        F.when(is_valid, F.col("fields")).alias("fields"),
        F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
        "reason",
        F.when(~is_valid, QUARANTINE)
        .when(feed.isin(*FEEDS), feed)
        .otherwise(OTHER_FEEDS)
        .alias("route"),
    )


def add_lines(
    feed_dir: str, warehouse: Warehouse, lines: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to all route partitions in a single pass and commit."""
    if not is_batch_committed(warehouse, ROUTED_LINES, batch_id):
        routed_lines = route_lines(
            lines, deliveries.read_files(warehouse.spark, feed_dir)
        )
        warehouse.append(ROUTED_LINES, routed_lines, {BATCH: batch_id})


def read_accepted_records(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read a feed's accepted lines, cast to its declared schema."""
    lines = warehouse.read(ROUTED_LINES).filter(F.col("route") == feed)
    columns = deliveries.get_expected_columns(feed).items()
    return with_parsed_times(
        lines.select(
            "line_id",
            *[
                deliveries.get_field_by_name(name).try_cast(data_type).alias(name)
                for name, data_type in columns
            ],
        )
    )


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined lines of all feeds, with their raw text and rejection reason."""
    lines = warehouse.read(ROUTED_LINES).filter(F.col("route") == QUARANTINE)
    return lines.select("line_id", "file_id", "feed", "raw_line", "reason")


def stream_csv_ingest(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream CSV records to their feed or to quarantine, and return accepted and rejected counts per file."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = read_stream(spark, feed_dir, deliveries.FEED_LINES, pace)
    run(lines, partial(add_lines, feed_dir, warehouse), warehouse, "csv_ingest", pace)
    is_rejected = F.col("route") == QUARANTINE
    return (
        warehouse.read_or_empty(ROUTED_LINES)
        .groupBy("file_id", "feed")
        .agg(
            F.count_if(~is_rejected).alias("accepted_lines"),
            F.count_if(is_rejected).alias("rejected_lines"),
        )
    )
