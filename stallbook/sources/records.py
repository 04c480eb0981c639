"""Read raw records from delimited files and report the validation errors that prevent loading them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import quote_field
from stallbook.scratch import materialize

MALFORMED = "malformed line"


class BadRecordsError(ValueError):
    """Raised when records fail validation. ``errors`` has ``file_path``, ``raw_line`` and the ``load_error`` fields."""

    def __init__(self, table_name: str, errors: DataFrame):
        first_error = (
            errors.orderBy("file_path", "raw_line", "field_position")
            .select(format_load_error(F.struct("*")))
            .first()[0]
        )
        super().__init__(
            f"{first_error} ({errors.count()} errors in all for {table_name})"
        )
        self.table_name, self.errors = table_name, errors


def read_records(spark: SparkSession, path: str, delimiter: str) -> DataFrame:
    """Read the ``file_path`` and ``raw_line`` of each record, in order.

    Quoted fields may contain newlines, so each file is read in a single task.

    Spark's CSV reader detects record boundaries but would silently repair invalid quoting. With a single-column
    schema, it returns every multi-field record verbatim in the corrupt record column, allowing strict validation.
    """
    options = {
        "sep": delimiter,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "columnPruning": False,
    }
    records = spark.read.options(**options).csv(
        path, "single string, raw string", columnNameOfCorruptRecord="raw"
    )
    # The reader prepends skipped blank lines to the next record, so strip them.
    raw_record = F.when(
        F.col("raw").startswith("\n"), F.regexp_replace("raw", r"\A\n+", "")
    ).otherwise(F.col("raw"))
    single_field = F.col("single")
    raw_line = F.coalesce(
        raw_record,
        F.when(single_field.rlike(r"\A *\r\z"), single_field),
        quote_field(single_field, delimiter),
        F.lit('""'),
    )
    return records.select("_metadata.file_path", raw_line.alias("raw_line"))


def load_error(
    position: Column,
    reason: Column,
    value: Column,
    column_name: Column,
    data_type: Column,
) -> Column:
    """Build an error struct for the field at the 1-based ``position``."""
    return F.struct(
        position.alias("field_position"),
        reason.alias("err_reason"),
        value.alias("raw_field_value"),
        column_name.alias("colname"),
        data_type.alias("col_type"),
    )


def record_errors(is_well_formed: Column, checks: Column) -> Column:
    """Return the ``load_error`` structs in ``checks`` that have a reason, or one error at position 0 if malformed."""
    null_string = F.lit(None).cast("string")
    malformed_error = load_error(
        F.lit(0), F.lit(MALFORMED), null_string, null_string, null_string
    )
    failed_checks = F.filter(checks, lambda check: check["err_reason"].isNotNull())
    return F.when(is_well_formed, failed_checks).otherwise(F.array(malformed_error))


def field_errors(
    field_count: int,
    column_specs: Iterable[tuple[int, str, str]],
    get_error_reason: Callable[[Column, str], Column],
) -> Column:
    """Validate the ``fields`` array against ``column_specs`` (index, name, type) and return its ``record_errors``."""
    checks = []
    for index, name, data_type in column_specs:
        field = F.get("fields", index)
        reason = (
            F.lit(None).cast("string")
            if data_type == "string"
            else get_error_reason(field, data_type)
        )
        checks.append(
            load_error(F.lit(index + 1), reason, field, F.lit(name), F.lit(data_type))
        )
    return record_errors(F.array_size("fields") == field_count, F.array(*checks))


def format_load_error(error: Column) -> Column:
    """Format a ``load_error`` as a message with the ``file_path`` and the truncated value or ``raw_line``."""
    description = F.concat_ws(" in ", error["err_reason"], error["colname"])
    snippet = F.left(F.coalesce(error["raw_field_value"], "raw_line"), F.lit(200))
    return F.format_string("cannot load %s: %s: %s", "file_path", description, snippet)


def require_no_errors(records: DataFrame, errors: Column, table_name: str) -> None:
    """Raise ``BadRecordsError`` with all ``errors`` if any record fails validation."""
    errors_df = records.select("file_path", "raw_line", F.inline(errors))
    if not errors_df.isEmpty():
        raise BadRecordsError(table_name, materialize(errors_df))
