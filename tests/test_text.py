"""Tests for line splitting, tokenizers, word counts and record text formatting."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from millrace.functions.text import normalized_words, verbatim_words
from millrace.operators import printed, words
from millrace.sinks.text import write_records, write_texts
from millrace.sources.files import read_lines
from millrace.sources.tables import SCHEMAS
from tests.support import to_multiset, numbered, table, read_sorted_lines

BOM = "\N{BYTE ORDER MARK}"

# (input line, expected normalized words, expected verbatim words)
TOKENIZER_CASES = [
    ("A a", ["a", "a"], ["A", "a"]),
    (" a  b ", ["a", "b"], ["", "a", "", "b"]),
    ("", [], [""]),
    ("  ", [], []),
    (None, [], []),
    ("a\tb, c\t", ["a\tb,", "c\t"], ["a\tb,", "c\t"]),
    ("a\N{IDEOGRAPHIC SPACE}", ["a\N{IDEOGRAPHIC SPACE}"], ["a\N{IDEOGRAPHIC SPACE}"]),
    ("ΟΔΟΣ İ", ["οδος", "i\N{COMBINING DOT ABOVE}"], ["ΟΔΟΣ", "İ"]),
]

# (input text, expected lines)
LINE_SPLIT_CASES = [
    (f"{BOM}first\n{BOM}second", [f"{BOM}first", f"{BOM}second"]),
    ("a\nb", ["a", "b"]),
    ("a\r\nb\r\n", ["a", "b"]),
    ("a\rb\r\r\n", ["a\rb\r"]),
    ("a\n\n", ["a", ""]),
    ("\n", [""]),
    ("\r", [""]),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize(
    ("tokenizer", "column"), [(normalized_words, 1), (verbatim_words, 2)]
)
def test_tokenizers(spark, tokenizer, column):
    lines_df = table(
        spark, numbered(case[:1] for case in TOKENIZER_CASES), "seq bigint, line string"
    )
    assert to_multiset(words.tokenize(lines_df, tokenizer)) == to_multiset(
        (seq, pos, word, 1)
        for seq, case in enumerate(TOKENIZER_CASES)
        for pos, word in enumerate(case[column])
    )


def test_line_splitting_matches_for_dataframes_and_files(spark, output):
    texts_df = table(spark, [(text,) for text, _ in LINE_SPLIT_CASES], "body string")
    expected = to_multiset((line,) for _, lines in LINE_SPLIT_CASES for line in lines)
    assert to_multiset(words.split_lines(texts_df, "body")) == expected
    write_texts(texts_df, "body", output)
    assert to_multiset(read_lines(spark, output)) == expected


def test_word_ranking_breaks_ties_by_ascending_code_point(spark):
    lines_df = table(
        spark, [("x", "😀 ～ b B"), ("y", " ")], "folder string, line string"
    )
    assert to_multiset(words.get_top_words(lines_df, "folder", 2)) == to_multiset(
        [("x", 1, "b", 2), ("x", 2, "～", 1)]
    )
    assert to_multiset(words.find_case_variants(lines_df)) == to_multiset(
        [("b", 2, 2, "B", 1)]
    )


def test_writes_unquoted_records_and_quarantines_rows_with_line_breaks(
    spark, output, quarantine
):
    rows = [
        ("a", 3),
        ("a", 3),
        (None, None),
        ("", -1),
        (' "x",', 0),
        ("l\nf", 1),
        ("c\r", 2),
    ]
    write_records(table(spark, rows, "key string, value int"), output, quarantine)
    assert read_sorted_lines(output) == sorted(
        ["(a,3)", "(a,3)", "(null,null)", "(,-1)", '( "x",,0)']
    )
    assert to_multiset(spark.read.parquet(quarantine)) == to_multiset(rows[-2:])


def test_writes_single_field_without_parentheses_and_rejects_overwrite(
    spark, output, quarantine
):
    write_records(spark.range(2), output, quarantine)
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(spark.range(5), output, quarantine)
    assert read_sorted_lines(output) == ["0", "1"]


def test_parses_printed_output(spark):
    # The malformed lines are synthetic test data.
    lines = [
        "(a,9)",
        "(a,2)",
        "(x,(y),-4)",
        "(,1)",
        "0",
        "1",
        "1",
        "4",
        "(a,7",
        "(a,7)\n",
        None,
    ]
    rows = [(1, line_number, 0, line) for line_number, line in enumerate(lines)]
    printed_df = table(spark, rows + rows[4:6], SCHEMAS["printed_lines"])
    assert to_multiset(printed.get_latest_totals(printed_df)) == to_multiset(
        [(1, "a", 1, 2), (1, "x,(y)", 2, -4), (1, "", 3, 1)]
    )
    assert to_multiset(printed.audit_counters(printed_df)) == to_multiset(
        [(1, 0, 4, 5, 1, 2, False)]
    )
    assert to_multiset(printed.find_malformed_lines(printed_df)) == to_multiset(
        rows[-3:]
    )


def test_lowercasing_is_locale_independent(spark):
    locale_cls = spark._jvm.java.util.Locale
    original_locale = locale_cls.getDefault()
    locale_cls.setDefault(locale_cls.forLanguageTag("tr"))
    try:
        lines_df = table(spark, [("TITLE É",), ("TITLE",)], "line string")
        assert to_multiset(words.count_words(lines_df)) == to_multiset(
            [("title", 2), ("é", 1)]
        )
    finally:
        locale_cls.setDefault(original_locale)
