"""Incremental feed deliveries, which land as two tables: CSV file metadata and raw text records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import (
    clean_name_column,
    null_if_missing,
    numeric_parse_error,
    split_header,
    split_record,
)
from stallbook.functions.money import AMOUNT_TYPE
from stallbook.session import configure_session
from stallbook.sources.exports import read_parquet_export
from stallbook.sources.feeds import FEEDS
from stallbook.sources.records import load_error, record_errors
from stallbook.sources.tables import TIME, Table

FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "feed": "string",
        "received_at": TIME,
        "header_line": "string",
    },
)
FEED_LINES = Table(
    "feed_lines", {"line_id": "bigint", "file_id": "bigint", "raw_line": "string"}
)

# Columns validated during a bulk load, regardless of which feed contains them.
SMALLINT_COLUMNS = ("order_item_id", "payment_installments", "review_score")
AMOUNT_COLUMNS = ("price", "freight_value", "payment_value")
INT_COLUMN_SUFFIX = "_zip_code_prefix"


def read_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _read(spark, feed_dir, FEED_FILES)


def read_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _read(spark, feed_dir, FEED_LINES)


def _read(spark: SparkSession, feed_dir: str, table: Table) -> DataFrame:
    return read_parquet_export(
        configure_session(spark), f"{feed_dir.rstrip('/')}/{table.name}.parquet", table
    )


def get_expected_columns(feed: str) -> dict[str, str]:
    """Return the column names and types expected in a delivered file for ``feed``."""
    return {
        name: data_type
        for name, data_type in FEEDS[feed].columns.items()
        if name != "line_no"
    }


def with_parsed_headers(files: DataFrame) -> DataFrame:
    """Replace ``header_line`` with normalised ``column_names`` and their numeric validation ``checks``.

    Headers are parsed once per file, so the per-line work is limited to array lookups.
    """
    column_names = F.transform(split_header(F.col("header_line")), clean_name_column)
    column_specs = F.transform(
        "column_names",
        lambda name, index: F.struct(
            index.alias("index"),
            name.alias("name"),
            validation_type(name).alias("type"),
        ),
    )
    return (
        files.withColumn("column_names", column_names)
        .withColumn(
            "checks", F.filter(column_specs, lambda spec: spec["type"].isNotNull())
        )
        .drop("header_line")
    )


def validation_type(column_name: Column) -> Column:
    """Return the data type a bulk load validates the column against, or null if it is not validated."""
    return (
        F.when(column_name.isin(*SMALLINT_COLUMNS), "smallint")
        .when(column_name.isin(*AMOUNT_COLUMNS), AMOUNT_TYPE)
        .when(column_name.endswith(INT_COLUMN_SUFFIX), "int")
    )


def split_lines(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join each line to its file metadata and parse it into ``fields`` (null if the quoting is invalid)."""
    return lines.join(with_parsed_headers(files), "file_id", how).withColumn(
        "fields", split_record(F.col("raw_line"))
    )


def is_well_formed() -> Column:
    """Check that a ``split_lines`` row and its header both parsed and have the same field count."""
    return F.coalesce(
        F.array_size("fields") == F.array_size("column_names"), F.lit(False)
    )


def get_field_by_name(name: str) -> Column:
    """Return the first field called ``name`` in a ``split_lines`` row, or null if absent or a null marker."""
    return null_if_missing(
        F.get("fields", F.array_position("column_names", name).cast("int") - 1)
    )


def line_errors() -> Column:
    """Return an array of all bulk load validation errors for a ``split_lines`` row."""

    def validate_field(spec: Column) -> Column:
        value = F.get("fields", spec["index"])
        name = spec["name"]
        data_type = spec["type"]
        return load_error(
            spec["index"] + 1,
            numeric_parse_error(value, data_type),
            value,
            name,
            data_type,
        )

    return record_errors(is_well_formed(), F.transform("checks", validate_field))
