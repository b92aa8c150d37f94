"""Format and parse text records: unquoted ``(key,value)``, or one field without parentheses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.integers import parse_long

_PAIR_VALUE = "-?[0-9]+"
_COUNTER_VALUE = "[0-9]{1,18}"


def format_record(*fields: Column) -> Column:
    """Format the fields as one line, rendering null fields as ``null``."""
    formatted = [F.coalesce(field.cast("string"), F.lit("null")) for field in fields]
    if len(formatted) == 1:
        return formatted[0]
    return F.concat(F.lit("("), F.concat_ws(",", *formatted), F.lit(")"))


def pair_key(line: Column) -> Column:
    """Extract a pair's key: the text between the opening parenthesis and the last comma."""
    return F.substr(
        line, F.lit(2), F.length(line) - F.length(_after_last_comma(line)) - 2
    )


def pair_value(line: Column) -> Column:
    """Parse the value of a ``(key,value)`` line as a long, or return null if it is malformed."""
    suffix = _after_last_comma(line)
    is_pair = line.startswith("(") & suffix.rlike(rf"\A{_PAIR_VALUE}\)\z")
    return F.when(is_pair, F.substring_index(suffix, ")", 1).try_cast("long"))


def counter_value(line: Column) -> Column:
    """Parse a line of counter output as a long, or return null if it is malformed."""
    return parse_long(line, _COUNTER_VALUE)


def _after_last_comma(line: Column) -> Column:
    return F.substring_index(line, ",", -1)
