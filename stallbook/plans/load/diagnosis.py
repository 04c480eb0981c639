"""Store errors from failed bulk loads so they can be queried after the run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.deliveries.errors import LOAD_ERRORS
from stallbook.sources.records import BadRecordsError
from stallbook.sources.tables import TIME, Table
from stallbook.sources.warehouse import Warehouse

BULK_LOAD_ERRORS = Table(
    "bulk_load_errors",
    {
        "table_name": "string",
        "starttime": TIME,
        "err_reason": "string",
        "raw_line": "string",
        "field_position": "int",
        "raw_field_value": "string",
        "colname": "string",
        "col_type": "string",
        "file_path": "string",
    },
)


@contextmanager
def errors_stored(warehouse: Warehouse) -> Iterator[None]:
    """On ``BadRecordsError``, store the bad records with the block's UTC start time, then re-raise."""
    start_time = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    try:
        yield
    except BadRecordsError as exc:
        load_metadata = {
            "table_name": F.lit(exc.table_name),
            "starttime": F.lit(start_time).cast(TIME),
        }
        warehouse.append(BULK_LOAD_ERRORS, exc.errors.withColumns(load_metadata))
        raise


def failed_load_errors(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return all errors from the latest failed staging or CSV export load, with their file paths and raw records."""
    return Warehouse(spark, warehouse_dir).read_last_load(BULK_LOAD_ERRORS)


def latest_stored_error(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the most recent error stored in the warehouse, from either a failed bulk load or a delivery."""
    warehouse = Warehouse(spark, warehouse_dir)
    errors_df = warehouse.read_last_load(BULK_LOAD_ERRORS)
    errors_df = errors_df.unionByName(
        warehouse.read_or_empty(LOAD_ERRORS), allowMissingColumns=True
    )
    return errors_df.orderBy(
        F.desc("starttime"),
        F.desc("line_id"),
        "file_path",
        "raw_line",
        "field_position",
    ).limit(1)
