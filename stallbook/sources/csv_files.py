"""Read records from CSV files that share a header.

Files with one complete record per line are read in parallel input splits, regardless of size. Other files fall back
to Spark's multiline CSV reader, which reads each file in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import (
    BYTE_ORDER_MARK,
    clean_name_column,
    has_valid_quoting,
    split_record,
)
from stallbook.operators.fence import with_pushdown_barrier
from stallbook.operators.running_totals import with_running_totals
from stallbook.scratch import materialize
from stallbook.sources.records import read_records
from stallbook.sources.tables import SchemaMismatchError


def read_csv(
    spark: SparkSession, path: str, numbered: bool = False
) -> tuple[list[str], DataFrame]:
    """Read a file or folder into normalised column names and a DataFrame of ``file_path``, ``raw_line`` and ``fields``.

    ``fields`` is null for records with invalid quoting. A quote inside an unquoted field, such as an inch mark, is
    treated as a literal. With ``numbered``, a ``record_no`` column numbers records across all files in file name
    order, counting headers. Blank lines are skipped.
    """
    # IDs are consecutive within a split, but their offset depends on the scan. Materialize to keep them stable.
    records = materialize(
        _read_nonblank_records(spark, path).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    is_first_split = F.col("split.file_block_start") == 0
    splits = materialize(
        records.groupBy("split").agg(
            F.min("id").alias("first_id"),
            F.when(is_first_split, F.min_by("raw_line", "id")).alias("header"),
            F.count("*").alias("records"),
        )
    )
    headers = (
        splits.filter(is_first_split)
        .select(F.transform(_fields(F.col("header")), clean_name_column))
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or headers[0][0] is None:
        raise SchemaMismatchError(f"{path}: the files don't share one readable header")

    columns = [
        "split.file_path",
        "raw_line",
        _fields(F.col("raw_line")).alias("fields"),
    ]
    if numbered:
        splits = materialize(
            with_running_totals(splits, F.col("split"), {"through": F.col("records")})
        )
        columns.append(
            (
                F.col("through")
                - F.col("records")
                + F.col("id")
                - F.col("first_id")
                + 1
            ).alias("record_no")
        )
    data_records = records.join(splits, "split").filter(
        ~is_first_split | (F.col("id") != F.col("first_id"))
    )
    return headers[0][0], with_pushdown_barrier(data_records.select(*columns))


def _read_nonblank_records(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n")
    lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("raw_line"),
    )
    is_partial_record = F.col("raw_line").contains('"') & ~has_valid_quoting(
        _strip_bom_and_cr(), stray_quotes=True
    )
    # Safe to collect: the result is no larger than the file listing, which Spark already holds in memory.
    if unsplittable_paths := [
        row.file_path
        for row in lines.filter(is_partial_record)
        .select("file_path")
        .distinct()
        .collect()
    ]:
        is_unsplittable = F.col("file_path").isin(unsplittable_paths)
        multiline_records = (
            read_records(spark, path, ",")
            .filter(is_unsplittable)
            .withColumn("file_block_start", F.lit(0))
        )
        lines = lines.filter(~is_unsplittable).unionByName(multiline_records)
    records = lines.select(
        F.struct("file_path", "file_block_start").alias("split"),
        _strip_bom_and_cr().alias("raw_line"),
    )
    return records.filter(F.trim("raw_line") != "")


def _strip_bom_and_cr() -> Column:
    """Strip a leading byte-order mark and a trailing carriage return (from CRLF endings) from ``raw_line``."""
    line = F.col("raw_line")
    has_bom_or_cr = line.startswith(BYTE_ORDER_MARK) | line.endswith("\r")
    return F.when(
        has_bom_or_cr, F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}|\r\z", "")
    ).otherwise(line)


def _fields(record: Column) -> Column:
    return split_record(record, stray_quotes=True)
