"""Parse delimited text into column names, fields and typed values using only built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.money import AMOUNT_TYPE

BYTE_ORDER_MARK = "\ufeff"

# Strings treated as null in a CSV feed.
NULL_MARKERS = ("", "NULL", "null", "NA", "N/A", "NaN", "nan", "None")

INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Types that bulk loads validate strictly, mapped to the pattern their values must match.
STRICT_TYPES = {
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    AMOUNT_TYPE: NUMBER_PATTERN,
}


def _field_pattern(delimiter: str, stray_quotes: bool) -> str:
    """Build the regex for one field. Possessive quantifiers keep matching linear and avoid stack overflows."""
    unquoted_pattern = (
        rf'(?!")[^{delimiter}]*+' if stray_quotes else rf'[^"{delimiter}]*+'
    )
    return rf'"[^"]*+(?:""[^"]*+)*+"|{unquoted_pattern}'


def has_valid_quoting(
    line: Column, delimiter: str = ",", stray_quotes: bool = False
) -> Column:
    """Check that every field either has no double quotes or is enclosed in them, with embedded quotes doubled.

    With ``stray_quotes``, a field that doesn't start with a quote may contain unescaped quotes.
    """
    pattern = _field_pattern(delimiter, stray_quotes)
    return line.rlike(rf"\A(?:{pattern})(?:[{delimiter}](?:{pattern}))*+\z")


def split_record(
    line: Column, delimiter: str = ",", stray_quotes: bool = False
) -> Column:
    """Split a record into unquoted fields. Return null if the record is null or has invalid quoting.

    ``from_csv`` is unsuitable because it silently repairs invalid quoting and needs the field count up front.
    """
    terminated_field_pattern = F.lit(
        f"({_field_pattern(delimiter, stray_quotes)})[{delimiter}]"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), terminated_field_pattern, 1
    )
    return F.when(~line.contains('"'), F.split(line, f"\\{delimiter}")).when(
        has_valid_quoting(line, delimiter, stray_quotes),
        F.transform(raw_fields, _unquote_field),
    )


def quote_field(text: Column, delimiter: str) -> Column:
    """Quote text that contains the delimiter, a quote or a line break, doubling any embedded quotes."""
    needs_quoting = (
        text.contains(delimiter)
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quoting, quoted).otherwise(text)


def _unquote_field(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_header(line: Column) -> Column:
    return split_record(F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", ""))


def normalize_column_name(name: str) -> str:
    """``' Product Category '`` becomes ``'product_category'``."""
    return name.removeprefix(BYTE_ORDER_MARK).lower().strip().replace(" ", "_")


def clean_name_column(name: Column) -> Column:
    """Column-expression version of ``normalize_column_name``, for headers read as data."""
    return F.translate(
        F.regexp_replace(F.lower(name), r"(?U)\A\s+|\s+\z", ""), " ", "_"
    )


def null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*NULL_MARKERS), field)


def numeric_parse_error(field: Column, data_type: Column) -> Column:
    """Return the error from parsing ``field`` as one of the ``STRICT_TYPES``, or null if it is valid or missing."""
    error = F.when(null_if_missing(field).isNull(), F.lit(None))
    for type_name in STRICT_TYPES:
        error = error.when(data_type == type_name, value_parse_error(field, type_name))
    return error


def value_parse_error(field: Column, data_type: str) -> Column:
    """Return the error from parsing a non-missing field as ``data_type``, or null if it is valid."""
    cast_failed = field.try_cast(data_type).isNull()
    if data_type in STRICT_TYPES:
        return F.when(~field.rlike(STRICT_TYPES[data_type]), "invalid number").when(
            cast_failed, "overflow"
        )
    return F.when(
        cast_failed,
        (
            "invalid number"
            if data_type.startswith(("double", "decimal"))
            else "invalid value"
        ),
    )
