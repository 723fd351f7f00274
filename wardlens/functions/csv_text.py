"""Strict conversion between CSV text and typed values.

Spark's CSV parser and casts are permissive: they repair misplaced quotes, trim numbers and parse
``2024`` or ``2024-01-02 junk`` as a date. Loads must reject such input, so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from wardlens.functions.columns import ColumnLike, as_column
from wardlens.schema import DATE, FLAG, ID, INT, MONEY, TEXT

# The record and field patterns expect a comma after every field. Possessive quantifiers keep
# matching to linear time and constant stack space, regardless of field length.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+),)*+\z'
_FIELD_CONTENT_PATTERN = rf'"?((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)"?,'

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    ID: "-?[0-9]+",
    INT: "-?[0-9]+",
    DATE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    FLAG: "(?i:true|false)",
    MONEY: r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?",
}
PARSED_TYPES = tuple(_TYPE_PATTERNS)


def split_record(line: ColumnLike) -> Column:
    """Split a record into fields to read with ``unquoted`` or ``field_at``. Return null for invalid quoting."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~F.contains(line, F.lit('"')), F.split(line, ",")).when(
        terminated.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(terminated, F.lit(_FIELD_CONTENT_PATTERN)),
    )


def unquoted(field: ColumnLike) -> Column:
    """Unescape doubled quotes in a field, returning null if the field is empty."""
    return F.replace(F.nullif(field, F.lit("")), F.lit('""'), F.lit('"'))


def field_at(fields: ColumnLike, index: int | Column) -> Column:
    """Return the unescaped field at a zero-based index, or null if it is empty or absent."""
    return unquoted(F.get(fields, index))


def parse_value(text: ColumnLike, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null unless it matches the format exactly and is in range."""
    text = as_column(text)
    if data_type == TEXT:
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def is_malformed_value(text: ColumnLike, data_type: DataType) -> Column:
    """Check whether the text is non-null and cannot be parsed as ``data_type``."""
    return F.isnotnull(text) & F.isnull(parse_value(text, data_type))


def format_value(field: StructField) -> Column:
    """Format a typed column as CSV text: ISO dates, ``True`` or ``False``, and amounts with two decimals."""
    value = F.col(field.name)
    if field.dataType == FLAG:
        return F.when(value, "True").when(~value, "False")
    return value.cast(TEXT)
