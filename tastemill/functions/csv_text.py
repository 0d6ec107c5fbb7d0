"""Column expressions for splitting CSV text into records and fields.

Spark's CSV reader applies one column order to all files and does not expose a record's position or
field count. Review exports differ in column order and their malformed records must be reported, so
they are parsed with these expressions instead. The patterns use possessive quantifiers, so they run
in linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_FIELD = r'((?:[^",]++|"[^"]*+")*+),'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def records(text: Column) -> Column:
    """Split a file's contents into non-blank records, without line endings."""
    return regexp_extract_all(strip_byte_order_mark(text), lit(_RECORD), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first non-blank record of a file, or null if there is none."""
    return regexp_substr(strip_byte_order_mark(text), lit(_RECORD))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes so that callers only unquote the fields they use."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)


def unquoted(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def unquote_field(field: Column) -> Column:
    """Unquote a raw field, returning null if it is empty (quoted or not)."""
    return when(~field.isin("", '""'), unquoted(field))


def column_names(header: Column) -> Column:
    """Return the column names in a header record, or an empty array if the header is null."""
    return coalesce(
        transform(split_raw_fields(header), unquoted), array().cast("array<string>")
    )
