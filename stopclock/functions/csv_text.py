"""Parse and format the fields of CSV lines stored in a string column.

``from_csv`` maps fields by position and accepts an unclosed quote. These functions expose a line's
fields as an array, so that callers can map them by each file's own header and detect truncated lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma. An escaped (doubled) quote matches as two adjacent quoted segments.
_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'
_INTEGER_PATTERN = r"^[+-]?\d+\z"


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line has an odd number of quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes; null if a quote is unclosed."""
    return F.when(
        ~has_unclosed_quote(line),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)),
    )


def field_value(raw_field: Column) -> Column:
    """Unquote a field without trimming whitespace; null if it is empty."""
    is_quoted = raw_field.startswith('"') & raw_field.endswith('"')
    unquoted = F.substring(raw_field, 2, F.length(raw_field) - 2)
    return (
        F.when(raw_field.isin("", '""'), None)
        .when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(raw_field)
    )


def parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if a quote is unclosed. An empty field may be "" or null."""
    return F.when(
        line.contains('"'), F.transform(split_raw_fields(line), field_value)
    ).otherwise(F.split(line, ","))


def format_csv_field(value: Column) -> Column:
    """Format a string as a CSV field, quoting it if it is empty or contains a comma, quote or line break."""
    needs_quoting = (
        (value == "")
        | value.contains(",")
        | value.contains('"')
        | value.contains("\n")
        | value.contains("\r")
    )
    return F.when(
        needs_quoting,
        F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(value)


def read_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; null for anything else, including whitespace padding."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
