"""Exact duplicates by progressive refinement, with built-in functions only.

Documents are grouped by the length of their text, those that are not alone by a hash of its start,
and only those that are still not alone are read again for a hash of all of it. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.llm.layout import join_groups, maybe_among, deduplicate_by_id, exclude_ids
from millrace.storage import pin

_ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without any ASCII white space; null counts as empty."""
    return reduce(
        lambda rest, blank: F.replace(rest, F.lit(blank)),
        _ASCII_WHITE_SPACE,
        F.coalesce(text, F.lit("")),
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    prefix_chars: int = 256,
) -> DataFrame:
    """Per document its id, the ``keep_id`` of its group, the ``group_size``, and ``kept``.

    Documents whose texts are identical after ``normalize`` form a group; null counts as empty. The
    one with the most code points in its original text stays, and among those the smallest id.
    ``prefix_chars`` changes only how many texts are hashed whole.
    """
    require_at_least(1, prefix_chars=prefix_chars)
    text = F.coalesce(text_col, F.lit(""))
    texts = deduplicate_by_id(docs, id_col).select(
        F.col(id_col).alias("doc_id"), text.alias("text")
    )
    content = normalize(F.col("text"))

    outlines = pin(
        texts.select("doc_id", content.alias("content")).select(
            "doc_id",
            F.octet_length("content").alias("length"),
            F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix_hash"),
        )
    )
    same_length = pin(_filter_duplicate_keys(outlines, "length"))
    same_prefix = _filter_duplicate_keys(same_length, "length", "prefix_hash")
    hashed = pin(
        maybe_among(texts, same_prefix, "doc_id").select(
            "doc_id",
            F.length("text").alias("code_points"),
            F.unhex(F.sha2(content, 256)).alias("full_hash"),
        )
    )

    keeper = F.min_by("doc_id", F.struct(-F.col("code_points"), "doc_id"))
    classes = hashed.groupBy("full_hash").agg(
        keeper.alias("keep_id"), F.count("*").alias("count")
    )
    groups = pin(classes.filter(F.col("count") > 1))
    members = join_groups(hashed, groups, "full_hash")
    keep_id = F.coalesce("keep_id", "doc_id")
    return outlines.join(members, "doc_id", "left").select(
        F.col("doc_id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
) -> DataFrame:
    """The documents that ``find_exact_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs, id_col)
    found = find_exact_duplicates(
        docs, id_col=id_col, text_col=text_col, normalize=normalize
    )
    return exclude_ids(docs, pin(found.filter(~F.col("kept")).select(id_col)), id_col)


def _filter_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that share their ``keys`` with another.

    The loners are taken out by id, so that the members of a large group never meet in one task.
    """
    groups = rows.groupBy(*keys).agg(
        F.count("*").alias("size"), F.min("doc_id").alias("doc_id")
    )
    return rows.join(
        groups.filter(F.col("size") == 1).select("doc_id"), "doc_id", "left_anti"
    )
