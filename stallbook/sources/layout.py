"""Physical layout of Parquet tables (partitioning, bucketing, sorting) and their catalog registration."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.fence import with_pushdown_barrier
from stallbook.sources.tables import Table
from stallbook.sources.versions import VersionStore

# A bucket is too large for one task if it exceeds both this multiple of the mean size and the byte threshold.
HOT_BUCKET_FACTOR = 2
HOT_BUCKET_BYTES = 256 * 2**20

# Parquet skips data at page granularity, so this is how many rows a lookup reads per key.
LOOKUP_PAGE_ROWS = 1000

# Table size is dominated by hexadecimal IDs, which Spark's default codec compresses poorly.
CODEC = "zstd"


def rebalance_by_bucket(rows: DataFrame, table: Table, buckets: int) -> DataFrame:
    """Colocate rows by bucket. Unlike a repartition, a rebalance can still split a skewed bucket."""
    if not table.bucket_by:
        return rows
    bucket_id = F.pmod(F.hash(table.bucket_by), F.lit(buckets))
    return (
        rows.withColumn("_bucket", bucket_id)
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )


def write_rows(
    rows: DataFrame, table: Table, folder: str, buckets: int | None = None
) -> None:
    """Validate ``rows`` against the table schema, truncate strings and write them, bucketed if configured."""
    table.check(dict(rows.dtypes))
    rows = table.project(rows)
    if table.lookup_by:
        sort_columns = [*filter(None, [table.partition_by]), table.lookup_by]
        writer = _create_writer(
            rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
        )
        writer.option("parquet.page.row.count.limit", LOOKUP_PAGE_ROWS).parquet(
            folder, "append", table.partition_by
        )
    elif table.bucket_by and buckets:
        _write_buckets(rows, table, folder, buckets)
    else:
        _create_writer(rows).parquet(folder, "append", table.partition_by)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that compresses with ``CODEC`` unless the session sets a codec explicitly."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", CODEC),
    )


def _write_buckets(rows: DataFrame, table: Table, folder: str, buckets: int) -> None:
    writer = _create_writer(rows)
    if table.sort_by:
        # The writer's sort hashes both IDs on every comparison. Presorted input needs only one comparison per row.
        writer = _create_writer(
            with_pushdown_barrier(rows.sortWithinPartitions(*table.sort_by))
        ).sortBy(*table.sort_by)
    writer = writer.bucketBy(buckets, table.bucket_by)
    with _temp_catalog_table(rows.sparkSession, table) as name:
        writer.saveAsTable(name, "parquet", "append", table.partition_by, path=folder)


def read_buckets(
    spark: SparkSession, table: Table, folder: str, buckets: int
) -> DataFrame:
    """Read bucketed files through a temporary catalog table, so Spark can use the bucketing."""
    with _temp_catalog_table(spark, table) as name:
        layout_ddl = f"CLUSTERED BY ({table.bucket_by}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {layout_ddl} LOCATION {{folder}}",
            folder=folder,
        )
        return spark.table(name)


@contextmanager
def _temp_catalog_table(spark: SparkSession, table: Table) -> Iterator[str]:
    """Yield a name for the external table that bucketing requires. Drop the table on exit, keeping its files."""
    name = _catalog_name(table, uuid.uuid4().hex)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_external_table(
    spark: SparkSession,
    table: Table,
    buckets: int | None,
    versions: VersionStore,
    loads: Sequence[int],
) -> str:
    """Register a table's folders as an external table and return a SQL query that selects the given ``loads``."""
    layout_ddl = (
        f"PARTITIONED BY (load, {table.partition_by})"
        if table.partition_by
        else "PARTITIONED BY (load)"
    )
    if table.bucket_by and buckets:
        layout_ddl += f" CLUSTERED BY ({table.bucket_by}) INTO {buckets} BUCKETS"
    name = _catalog_name(table, versions.location, table.ddl, layout_ddl)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}, load string) USING parquet {layout_ddl} LOCATION {{folder}}",
        folder=versions.location,
    )
    spark.catalog.recoverPartitions(name)
    load_labels = ", ".join(f"'{versions.label(load)}'" for load in loads)
    return f"SELECT * EXCEPT (load) FROM {name} WHERE load IN ({load_labels or 'NULL'})"


def has_hot_bucket(
    spark: SparkSession, buckets: int, versions: VersionStore, loads: Sequence[int]
) -> bool:
    """Return whether any bucket across ``loads`` is too large for one task. Reads only file sizes."""
    total_bytes = versions.size(loads)
    skew_threshold = max(HOT_BUCKET_BYTES, HOT_BUCKET_FACTOR * total_bytes / buckets)
    if total_bytes <= skew_threshold:
        return False
    files = spark.read.format("binaryFile").load(
        [versions.folder(load) for load in loads]
    )
    bucket_sizes = files.groupBy(F.regexp_extract("path", r"_(\d+)\.[^/]*$", 1)).agg(
        F.sum("length").alias("bytes")
    )
    return not bucket_sizes.filter(F.col("bytes") > skew_threshold).isEmpty()


def _catalog_name(table: Table, *hash_inputs: str) -> str:
    return f"stallbook_{table.name}_{hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]}"
