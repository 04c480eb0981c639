"""Pipe-delimited staging files for warehouse bulk loaders.

Files have no header, and nulls are written as unquoted NULL. Strings are double-quoted, with embedded
quotes doubled, only if they contain a pipe, a quote or a line break.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import quote_field, split_record, value_parse_error
from stallbook.operators.fence import with_pushdown_barrier
from stallbook.sources.records import (
    format_load_error,
    field_errors,
    read_records,
    require_no_errors,
)
from stallbook.sources.tables import Table
from stallbook.sources.versions import VersionStore

log = logging.getLogger(__name__)

DELIMITER = "|"
NULL_MARKER = "NULL"

# Files with quoted line breaks are not splittable, so keep each one small enough for a single task.
RECORDS_PER_FILE = 1_000_000


def to_staging_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a staging record in the ``staged_line`` column.

    Spark's CSV writer is not used because it always quotes empty strings.
    """
    fields = [
        (
            quote_field(F.col(name), DELIMITER)
            if data_type == "string"
            else F.col(name).cast("string")
        )
        for name, data_type in df.dtypes
    ]
    line = F.concat_ws(
        DELIMITER, *[F.coalesce(field, F.lit(NULL_MARKER)) for field in fields]
    )
    return df.select(line.alias("staged_line"))


def write_staged(df: DataFrame, table: Table, staging_dir: str) -> None:
    """Export ``df`` under the table's folder in ``staging_dir``, without truncating strings.

    Once complete, the export supersedes the previous one, which is deleted if this application wrote it.
    Exports from other runs are never deleted; they are logged in a warning and ignored by ``get_staged_folder``.
    """
    table.check(dict(df.dtypes))
    writer = to_staging_records(df.select(*table.columns)).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    exports = _get_export_versions(df.sparkSession, table, staging_dir)
    with exports.draft() as pending:
        writer.mode("append").text(pending.folder)
        exports.publish(pending, {"columns": table.columns})
    for version in exports.numbers():
        if version < pending.number and not exports.free(version):
            log.warning(
                "%s is superseded but was written by another run, and stays",
                exports.folder(version),
            )


def get_staged_folder(spark: SparkSession, table: Table, staging_dir: str) -> str:
    """Return the folder to bulk load from, which contains only the table's latest complete export."""
    exports = _get_export_versions(spark, table, staging_dir)
    latest_version = exports.newest()
    if latest_version is None:
        raise FileNotFoundError(f"no complete export in {exports.location}")
    return exports.folder(latest_version)


def read_staged(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a staging file or folder and cast its records to the table's schema.

    The first malformed record fails the job with an error naming its file; use ``validate_staged`` to find them all.
    """
    records = with_pushdown_barrier(
        _split_records(spark, path).withColumn(
            "error", F.get(_staging_errors(table), 0)
        )
    )
    validated = F.when(F.isnull("error"), F.col("fields")).otherwise(
        F.raise_error(format_load_error(F.col("error")))
    )
    typed_columns = [
        F.nullif(F.get("fields", index), F.lit(NULL_MARKER)).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(table.columns.items())
    ]
    return with_pushdown_barrier(records.select(validated.alias("fields"))).select(
        *typed_columns
    )


def validate_staged(spark: SparkSession, table: Table, path: str) -> None:
    """Raise ``BadRecordsError`` for all records with invalid quoting, a wrong field count or an unparsable value."""
    require_no_errors(_split_records(spark, path), _staging_errors(table), table.name)


def _split_records(spark: SparkSession, path: str) -> DataFrame:
    records = read_records(spark, path, DELIMITER)
    return with_pushdown_barrier(
        records.withColumn("fields", split_record(F.col("raw_line"), DELIMITER))
    )


def _staging_errors(table: Table) -> Column:
    def get_parse_error(field: Column, data_type: str) -> Column:
        return F.when(field != NULL_MARKER, value_parse_error(field, data_type))

    columns = [
        (index, name, data_type)
        for index, (name, data_type) in enumerate(table.columns.items())
    ]
    return field_errors(len(columns), columns, get_parse_error)


def _get_export_versions(
    spark: SparkSession, table: Table, staging_dir: str
) -> VersionStore:
    return VersionStore(spark, f"{staging_dir.rstrip('/')}/{table.name}")
