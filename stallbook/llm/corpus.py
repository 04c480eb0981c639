"""Shared helpers for corpus operators: reading documents, building keys, and materializing intermediate results.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns; some operators also read ``lang`` and ``source``.
Throughout the package, null text is treated as empty, and a null language or source as a distinct value.
Extra columns may have any name. An operator's output column replaces any existing column with the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.scratch import passing_folder, create_scratch_folder
from stallbook.session import configure_session

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"

# A batch of text expands to roughly 20x its size as word and hash arrays.
BATCH_BYTES = "2m"

# Tens of megabytes, assuming a few hundred bytes per row.
MAX_BROADCAST_ROWS = 100_000


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a corpus folder."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a document key that handles null and duplicate ids, ordered by id (nulls last) and then text hash."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_rows(docs: DataFrame, **helper_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the added ``helper_cols``."""
    return docs.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in helper_cols.items()],
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by ``pack_rows`` and add the ``results`` columns."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def pack_unique_documents(docs: DataFrame) -> DataFrame:
    """Return the ``row`` struct and ``document`` key, deduplicating by id and text before the rows are shuffled."""
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    packed_df = pack_rows(docs, document=document_key(), others=tiebreaker)
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("others"))
    return (
        packed_df.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row", "document")
    )


def with_join_hint(
    df: DataFrame, row_count: int | None = None, max_rows: int | None = None
) -> DataFrame:
    """Add a join hint to a materialized table for a join where the other side may be skewed.

    The table is counted unless ``row_count`` is given, and broadcast if small. Otherwise a sort-merge join is forced
    so adaptive query execution splits skewed partitions; without the hint it might shuffle but not split them.
    """
    is_small = (row_count or df.count()) <= (max_rows or MAX_BROADCAST_ROWS)
    return F.broadcast(df) if is_small else df.hint("merge")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the user has configured a size."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if configure_session(spark).conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to Arrow batches of ``column``.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """
    configure_arrow_batch_size(spark)

    def apply(batch: pa.Array) -> pa.Array:
        result = func(batch)
        # Idle workers are reused for later tasks and would otherwise retain the Arrow pool's peak allocation.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of text, first replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return apply_arrow_udf(
        docs.sparkSession, func, F.make_valid_utf8(text_or_empty()), return_type
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage to survive executor loss, and clean up their shuffle files."""
    return _materialize_to(create_scratch_folder(rows.sparkSession, "corpus"), rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, for a large result used only inside the ``with`` block. The data is deleted on exit."""
    with passing_folder(rows.sparkSession, "corpus") as path:
        yield _materialize_to(path, rows)


def _materialize_to(path: str, rows: DataFrame) -> DataFrame:
    spark = configure_session(rows.sparkSession)
    with shuffles_freed(spark):
        rows.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
