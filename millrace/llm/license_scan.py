"""Detect licence texts and notices in documents, in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_slices
from millrace.llm.layout import text_or_empty
from millrace.llm.license_templates import TEMPLATES, Template
from millrace.llm.template_automaton import TemplateAutomaton, tokenize_words

_MATCH = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "kind": pa.string()}
)
_SCAN = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``matches`` and ``coverage`` (fraction of words matched).

    A match has its template's ``label`` and ``kind``, and zero-based word offsets ``start``
    (inclusive) and ``end`` (exclusive). Matches are sorted by position, then label, and can overlap
    only if they come from different templates. Null text is treated as empty, and text without
    words has coverage 0. Rows are not deduplicated.
    """
    automata = [
        (template, TemplateAutomaton(template.markup)) for template in templates
    ]
    mandatory_words = set().union(*(automaton.mandatory for _, automaton in automata))

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = tokenize_words(text)
        present_words = mandatory_words.intersection(words)
        return len(words), sorted(
            (*span, template.label, template.kind)
            for template, automaton in automata
            if automaton.mandatory <= present_words
            for span in automaton.find(words)
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan_text, texts.cast(pa.binary()).to_pylist()), _SCAN)

    scanned = docs.select(
        F.col(id_col).alias("id"),
        map_slices(text_or_empty(text_col), scan_batch, _SCAN).alias("scan"),
    )
    coverage = F.try_divide(
        _count_covered_words(F.col("scan.matches")), F.col("scan.n_words")
    )
    return scanned.select(
        F.col("id").alias(id_col),
        "scan.*",
        F.coalesce(coverage, F.lit(0.0)).alias("coverage"),
    )


def format_labels(matches: Column) -> Column:
    """Format the distinct labels of ``matches`` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_state(n_covered: Column, max_end: Column) -> Column:
        return F.struct(
            n_covered.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        start, end = (
            F.greatest(acc["reach"], match[bound]) for bound in ("start", "end")
        )
        return make_state(acc["words"] + end - start, end)

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_match)["words"]
