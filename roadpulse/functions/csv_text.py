"""SQL expressions for splitting CSV lines and parsing typed fields.

Spark's CSV reader does not report why a line failed to parse, and its casts accept values such as
'1d' or a date without a time. Ingestion needs both the failure reason and stricter type validation.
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
    transform,
    when,
)

# Matches a quoted field (inner quotes escaped by doubling) or anything up to the next comma.
# Possessive quantifiers prevent a regex stack overflow on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Regex that a field must match before it is cast to each type.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}


def split_lines(content: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        is_quoted = field.like('"%"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def is_missing_sql(field: str) -> str:
    """Build a SQL predicate that checks whether a field is empty or 'NaN'."""
    return f"{field} IN ('', 'NaN')"


def parse_sql(field: str, data_type: str) -> str:
    """Build SQL that casts a field to `data_type`, returning null if it is missing or invalid."""
    if data_type == "string":
        return f"IF({is_missing_sql(field)}, NULL, {field})"
    matches_pattern = f"{field} RLIKE r'\\A(?:{TYPE_PATTERNS[data_type]})\\z'"
    return f"IF({matches_pattern}, try_cast({field} AS {data_type}), NULL)"
