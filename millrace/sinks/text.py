"""Text output. Every writer here refuses a folder that already exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import format_record
from millrace.functions.text import has_line_break, remove_suffix

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The low 33 bits of monotonically_increasing_id are the row index in a task, which writes one file.
_ROW_INDEX_MASK = 2**33 - 1


def format_line_column(df: DataFrame) -> Column:
    return format_record(*(df[name] for name in df.columns))


def format_as_lines(df: DataFrame) -> DataFrame:
    """Format each record as text in a single ``line`` column."""
    return df.select(format_line_column(df).alias("line"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as UTF-8 text with LF line endings.

    Readers strip a file's leading byte order mark (BOM), so if the first line starts with one, an
    extra BOM is prepended to preserve it.
    """
    line = F.col("line")
    is_first_line = F.col("_row").bitwiseAND(_ROW_INDEX_MASK) == 0
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(
        needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    text_df = lines.withColumn("_row", F.monotonically_increasing_id()).select(
        escaped_line
    )
    text_df.write.option("maxRecordsPerFile", 0).text(folder)


def write_records(df: DataFrame, folder: str, set_aside: str) -> None:
    """Write records as ``(a,b)`` lines, or as plain values if they have a single field.

    Records containing a CR or LF would span lines, so they are quarantined as Parquet in
    ``set_aside``.
    """
    is_multiline = has_line_break(format_line_column(df))
    write_lines(format_as_lines(df.filter(~is_multiline)), folder)
    df.filter(is_multiline).write.parquet(set_aside)


def write_texts(df: DataFrame, text_col: str, folder: str) -> None:
    """Concatenate the texts in ``text_col`` into a few large files, preserving lines exactly."""
    text = F.col(text_col)
    write_lines(
        df.filter(text != "").select(remove_suffix(text, "\n").alias("line")), folder
    )
