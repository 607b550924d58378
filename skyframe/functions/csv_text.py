"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV reader requires files with a common header, and ``from_csv`` requires a single record with a fixed schema.
API responses fit neither. The regexes use possessive quantifiers, so matching is linear in the length of the body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED = r'"[^"]*+"'
_FIELD = rf'(?:(?:{_QUOTED})++|(?:[^",\r\n]++|\r(?!\n))*+)'
_WELL_QUOTED = rf"\A(?:{_FIELD}(?:,|\r?\n))*+{_FIELD}\z"
_RECORD = rf'(?<![^\n])(?![ \t]*+(?:\r?\n|\z))(?:{_QUOTED}|[^"\r\n]++|\r(?!\n))++'
_FIELD_AND_COMMA = rf'((?:{_QUOTED}|[^",]++)*+),'


def is_well_quoted(body: Column) -> Column:
    """Check that every quote opens a field, closes a field or is escaped by doubling inside a quoted field."""
    return ~body.contains('"') | body.rlike(_WELL_QUOTED)


def split_records(body: Column) -> Column:
    """Split CSV text into records, keeping the header and skipping blank lines. Return null for malformed quoting."""
    return when(is_well_quoted(body), regexp_extract_all(body, lit(_RECORD), 0))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
