"""Helpers for reading feeds as file streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallbook.scratch import scratch_scope
from stallbook.sources.exports import conform_to_schema
from stallbook.sources.feeds import MissingFeeds
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse

# Name of the progress key and journal column that hold the micro-batch ID.
BATCH = "batch"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops. Each
    micro-batch reads all new files, or at most ``batch_files`` if set. A large micro-batch scans its lookup
    tables in full, so a backlog is cheapest to process in a single batch.
    """

    interval: str | None = None
    batch_files: int | None = None


def read_stream(
    spark: SparkSession, feed_dir: str, table: Table, trigger: Pace
) -> DataFrame:
    """Stream the table's existing and new Parquet files from ``feed_dir``, conformed to the declared schema."""
    folder = feed_dir.rstrip("/")
    name = f"{table.name}.parquet"
    if not HadoopFileSystem(spark).exists(f"{folder}/{name}"):
        raise MissingFeeds(folder, [table.name])
    # Infer the schema from existing files to get their exact column names; otherwise use the declared schema.
    has_files = HadoopFileSystem(spark).size(f"{folder}/{name}") > 0
    reader = spark.readStream.schema(
        spark.read.parquet(f"{folder}/{name}").schema if has_files else table.ddl
    )
    if trigger.batch_files:
        reader = reader.option("maxFilesPerTrigger", trigger.batch_files)
    # The file source accepts a directory or a glob, but not a single file. Braces turn either path into a glob.
    return conform_to_schema(
        reader.parquet(f"{folder}/{{{name}}}"), table, f"{folder}/{name}"
    )


def run(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger: Pace,
) -> None:
    """Call ``handler`` with each micro-batch's new and updated rows, then clean up the batch's scratch files.

    The checkpoint is stored in the warehouse under the query's ``name``, so a later run resumes from it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch, batch_id)

    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .trigger(
            **(
                {"processingTime": trigger.interval}
                if trigger.interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_committed(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    """Return whether the table already committed this batch, as can happen when it is replayed after a restart."""
    last_batch_id = warehouse.progress(table).get(BATCH, -1)
    if last_batch_id > batch_id:
        raise ValueError(
            f"{table.name} holds batch {last_batch_id}, the stream is at {batch_id}: its checkpoint is lost"
        )
    return last_batch_id == batch_id


def discard(batch: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since Spark commits its state only if every row is consumed."""
    batch.write.format("noop").mode("overwrite").save()
