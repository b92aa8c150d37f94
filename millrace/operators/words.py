"""Tokenization, word counts and vocabulary reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sketches import hll_sketch
from millrace.functions.text import (
    Tokenizer,
    lower_case,
    normalized_words,
    spellings,
    remove_suffix,
)
from millrace.operators.aggregate import top_n_per_group
from millrace.storage import pin


def split_lines(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Split the text in ``column`` into one row per ``line``, retaining the ``keep`` columns.

    Lines end at LF or at the end of the text, and one trailing CR is stripped. A final LF does not
    start a new line, and null or empty text produces no rows.
    """
    text = F.col(column)
    return (
        df.filter(text != "")
        .select(
            *keep, F.explode(F.split(remove_suffix(text, "\n"), "\n")).alias("line")
        )
        .withColumn("line", remove_suffix(F.col("line"), "\r"))
    )


def explode_words(
    lines: DataFrame, tokenizer: Tokenizer = normalized_words, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode ``line`` into one row per ``word`` occurrence, retaining the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokenizer(F.col("line"))).alias("word"))


def tokenize(lines: DataFrame, tokenizer: Tokenizer = normalized_words) -> DataFrame:
    """Return one row per token with the line's ``seq``, ``pos``, ``word`` and a ``weight`` of 1."""
    tokens = F.posexplode(tokenizer(F.col("line"))).alias("pos", "word")
    return lines.select("seq", tokens, F.lit(1).cast("long").alias("weight"))


def count_words(
    lines: DataFrame, tokenizer: Tokenizer = normalized_words, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``total`` occurrences of each ``word`` within each ``by`` group."""
    return (
        explode_words(lines, tokenizer, by)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("total"))
    )


def get_top_words(lines: DataFrame, by: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent words per group, breaking ties by ascending code point."""
    ranked_df = top_n_per_group(
        count_words(lines, by=[by]), [by], [F.desc("total"), F.asc("word")], n
    )
    return ranked_df.select(by, "place", "word", "total")


def find_case_variants(lines: DataFrame) -> DataFrame:
    """Find words with multiple case variants, along with the most frequent spelling of each."""
    most_frequent = F.min(F.struct((-F.col("total")).alias("negated"), "spelling"))
    return (
        count_words(lines, spellings)
        .withColumnRenamed("word", "spelling")
        .groupBy(lower_case(F.col("spelling")).alias("word"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("total").alias("total"),
            most_frequent["spelling"].alias("top_spelling"),
            F.max("total").alias("top_total"),
        )
        .filter(F.col("spellings") > 1)
    )


def estimate_vocabulary(lines: DataFrame, by: str) -> DataFrame:
    """Return each group's exact word ``total``, with per-group and overall distinct estimates.

    The text is read only once, since the overall estimate is the union of the groups' HLL sketches.
    """
    group_sketches = pin(
        explode_words(lines, keep=[by])
        .groupBy(by)
        .agg(F.count("*").alias("total"), hll_sketch(F.col("word")).alias("sketch"))
    )
    overall_estimate = group_sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    return group_sketches.select(
        by,
        "total",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
        overall_estimate.alias("all_distinct_words"),
    )
