"""Strict RFC 4180 CSV parsing for a column that contains whole files.

Spark's CSV parser silently repairs malformed quoting, so it cannot distinguish a valid file from a
truncated one. These expressions can, and run entirely in the JVM. All quantifiers are possessive,
so matching takes linear time and constant stack space regardless of file or field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?+\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'


def strip_bom(content: Column) -> Column:
    return when(
        content.startswith("\N{BYTE ORDER MARK}"), substr(content, lit(2))
    ).otherwise(content)


def is_well_formed(content: Column) -> Column:
    """Check that every field is either fully quoted or free of quotes, commas and line breaks."""
    return content.rlike(_FILE_PATTERN)


def records(content: Column) -> Column:
    """Split a well-formed file into records, header first, skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def first_record(content: Column) -> Column:
    """Return the header of a well-formed file, or an empty string if the file has no records."""
    return regexp_extract(content, _RECORD_PATTERN, 0)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
