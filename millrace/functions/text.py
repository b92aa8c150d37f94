"""Text helpers and tokenizers. Only U+0020 delimits words; tabs and punctuation do not."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column], Column]


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix`` from ``text``, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Without a collation, Spark would use the JVM's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("binary").cast("string")


def spellings(line: Column) -> Column:
    """Split a line into non-empty tokens, preserving case."""
    return F.array_remove(F.split(line, " "), "")


def normalized_words(line: Column) -> Column:
    """Split a line into non-empty, lowercase tokens."""
    return spellings(lower_case(line))


def verbatim_words(line: Column) -> Column:
    """Split a line on spaces, preserving case and dropping only trailing empty tokens.

    An empty line yields one empty token; a line of only spaces yields none.
    """
    trimmed = F.rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


TOKENIZERS: dict[str, Tokenizer] = {
    "normalized": normalized_words,
    "verbatim": verbatim_words,
}


def tokenizer_name(tokenizer: Tokenizer) -> str:
    """Return the name a job stores to ensure that it resumes with the same tokenizer."""
    return getattr(tokenizer, "__name__", type(tokenizer).__name__)
