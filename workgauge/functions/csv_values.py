"""Strict parsing of CSV lines.

Spark's casts accept padded numbers, NaN, "yes" and dates without a day. A staging file with any of
those is malformed, so each field must match the exact format of its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is quoted, with inner quotes doubled, or runs to the next comma. The quantifiers are
# possessive so that matching stays linear on very long lines.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

# Regex patterns for the accepted format of each staging type.
_DATE = r"[0-9]{4}(?<!0000)-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
_OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_TYPE_PATTERNS = {
    "date": _DATE,
    "timestamp": f"{_DATE}T{_TIME}{_OFFSET}",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": "(?i:true|false)",
}


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, returning null if its quotes are unbalanced."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD}),"), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD}),)++\z"), fields
    )


def cast_field(field: Column, sql_type: str) -> Column:
    """Cast a field to `sql_type`, returning null if it is empty or invalid for that type."""
    if sql_type == "string":
        return F.when(field != "", field)
    is_valid = field.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}\z")
    if sql_type == "timestamp":
        # Spark only parses an offset after the seconds, which are optional in ISO 8601.
        field = F.when(field.substr(17, 1) == ":", field).otherwise(
            F.overlay(field, F.lit(":00"), 17, 0)
        )
    value = field.try_cast(sql_type)
    if sql_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
