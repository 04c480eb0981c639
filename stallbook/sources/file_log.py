"""Track which delivered files a job has loaded, so each is parsed only once.

A job logs its files after committing their rows. If it fails in between, the files are reprocessed on the next run,
so processing must be idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.scratch import materialize
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse

_COLUMNS = {"file_id": "bigint", "line_count": "bigint"}


def define_file_log(name: str) -> Table:
    return Table(name, _COLUMNS)


def find_unloaded_files(
    warehouse: Warehouse, log_table: Table, lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Return files that are not in the log or whose line count changed. Reads only ``file_id`` from ``lines``."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    files_with_counts = files.join(line_counts, "file_id", "left").fillna(
        {"line_count": 0}
    )
    return materialize(
        files_with_counts.join(
            warehouse.read_or_empty(log_table), list(_COLUMNS), "left_anti"
        )
    )


def filter_lines_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``lines`` to the materialized ``files``. The ID range predicate lets Parquet skip earlier deliveries."""
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    return lines.filter(F.col("file_id").between(F.lit(min_id), F.lit(max_id))).join(
        files, "file_id", "left_semi"
    )


def mark_files_loaded(warehouse: Warehouse, log_table: Table, files: DataFrame) -> None:
    """Append files returned by ``find_unloaded_files`` to the log."""
    warehouse.append(log_table, log_table.project(files))
