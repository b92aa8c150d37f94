"""Parse raw ``<epoch ms> <key>`` lines into typed events, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.integers import parse_long
from millrace.operators.aggregate import drop_null_rows

OK = "ok"
BAD_TIMESTAMP = "bad_timestamp"
NO_KEY = "no_key"


def parse_event_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status``, ``ts_ms`` and ``event_key``; the last two are null for invalid lines.

    Fields are delimited by single spaces, so two spaces after the timestamp yield an empty key.
    Trailing spaces and extra fields are ignored. With ``strict``, an invalid line fails the job.
    """

    def reject(reason: str) -> Column:
        message = F.format_string(f"bad event line at seq %s: {reason}", "seq")
        return F.raise_error(message) if strict else F.lit(reason)

    head = F.col("_head")
    time = F.col("_time")
    key = F.col("_key")
    fields = lines.withColumn(
        "_head", F.substring_index(F.rtrim("line"), " ", 2)
    ).withColumns(
        {
            "_time": parse_long(F.substring_index(head, " ", 1), "[+-]?[0-9]+"),
            "_key": F.when(head.contains(" "), F.substring_index(head, " ", -1)),
        }
    )
    status = (
        F.when(time.isNull(), reject(BAD_TIMESTAMP))
        .when(key.isNull(), reject(NO_KEY))
        .otherwise(OK)
    )
    parse_result = F.struct(
        status.alias("status"),
        F.when(key.isNotNull(), time).alias("ts_ms"),
        F.when(time.isNotNull(), key).alias("event_key"),
    )
    # The generator blocks predicate pushdown, which would re-parse the line for each filter.
    return fields.select(*lines.columns, F.inline(F.array(parse_result)))


def select_valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == OK).drop("status", "line")


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with ``seq``, ``reason`` and the raw ``line``."""
    status = F.col("status")
    return parsed.filter(status != OK).select("seq", status.alias("reason"), "line")


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp or key from an already typed source."""
    return drop_null_rows(events, "ts_ms", "event_key")
