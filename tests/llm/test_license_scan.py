from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.license_scan import scan_licenses
from millrace.llm.license_templates import Template
from millrace.llm.template_automaton import TemplateAutomaton, tokenize_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    write_table,
)
from tests.support import table

# Public license text with fictitious copyright holders.
ISC_HEADER = """/* Copyright (c) 2031 Example Mills Ltd.
 *
 * Permission to use, copy, modify, and distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice appear
 * in all copies.
 *
 * The software is provided "as is" and Example Mills disclaims all warranties with regard to this
 * software including all implied warranties of merchantability and fitness. In no event shall the
 * author be liable for any special, direct, indirect, or consequential damages or any damages
 * whatsoever resulting from loss of use, data or profits, whether in an action of contract,
 * negligence or other tortious action, arising out of or in connection with the use or performance
 * of this software. */"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation, either
# version 2 of the License, or (at your option) any later version."""

# Template markup fragments, each paired with an equivalent regular expression.
_WORD_STRATEGY = st.sampled_from([(letter, f"{letter} ") for letter in "abc"])
_REGION_STRATEGY = st.sampled_from(
    [
        ('<<var;name="x";match="a|b c">>', "(a |b c )"),
        ('<<var;name="x";original="a > b";match=".{1,3}">>', "(. ){1,2}"),
        ('<<var;match=".{0,1}">>', "(. )?"),
        ('<<var;match=".+">>', "(. )+"),
    ]
)


def join_pieces(pieces):
    return " ".join(markup for markup, _ in pieces), "".join(
        pattern for _, pattern in pieces
    )


def optional(pieces):
    markup, pattern = join_pieces(pieces)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"({pattern})?"


_PIECES_STRATEGY = st.lists(
    st.recursive(
        _WORD_STRATEGY | _REGION_STRATEGY,
        lambda inner: st.lists(inner, max_size=3).map(optional),
        max_leaves=4,
    ),
    max_size=3,
)


@settings(max_examples=400)
@given(_PIECES_STRATEGY, _WORD_STRATEGY, _PIECES_STRATEGY, st.text("abc", max_size=12))
def test_automaton_finds_leftmost_longest_matches(prefix, word, suffix, letters):
    markup, pattern = join_pieces([*prefix, word, *suffix])
    text = "".join(f"{letter} " for letter in letters)
    expected = [(0, 0)]
    for start in range(len(letters)):
        ends = range(start + 1, len(letters) + 1)
        match_ends = [
            end for end in ends if re.fullmatch(pattern, text[2 * start : 2 * end])
        ]
        if match_ends and start >= expected[-1][1]:
            expected.append((start, match_ends[-1]))
    assert (
        list(TemplateAutomaton(markup).find(tokenize_words(text.encode())))
        == expected[1:]
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>> b",
        "a <<endOptional>> b",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError, match="template"):
        TemplateAutomaton(markup)


def test_required_text_must_match_exactly(spark):
    cases = {
        ISC_HEADER: {"isc"},
        ISC_HEADER.replace("and distribute", "and/or distribute").partition("\n")[2]: {
            "isc"
        },
        ISC_HEADER.replace("any purpose", "any peaceful purpose"): set(),
        ISC_HEADER.replace("the\n * author", "word " * 40): set(),
        GPL_HEADER: {"gpl", "gpl-2.0"},
        GPL_HEADER.replace("GNU", "GNU Affero").replace("2", "3"): {"gpl", "agpl-3.0"},
        "Licensed under CC BY-NC 4.0. All rights reserved": {
            "cc-by-nc-4.0",
            "all-rights-reserved",
        },
        "Submit license forms. All the rights reserved.": set(),
    }
    result = collect_by_id(scan_licenses(create_documents_df(spark, cases)))
    assert [{match.label for match in result[n].matches} for n in range(8)] == list(
        cases.values()
    )
    assert (result[0].coverage, result[2].coverage) == (1, 0)


def test_spans_ties_and_coverage_with_duplicate_rows_and_null_ids(spark):
    markup_by_label = {"y": "b c", "x": "b c", "z": "c d"}
    templates = [
        Template(label, "text", markup) for label, markup in markup_by_label.items()
    ]
    docs = table(
        spark, [(1, "a B, c-d e")] * 2 + [(None, "a b c d e")], "n int, body string"
    )
    result = scan_licenses(docs, templates, id_col="n", text_col="body").collect()
    matches = [(1, 3, "x", "text"), (1, 3, "y", "text"), (2, 4, "z", "text")]
    assert [tuple(row) for row in result] == [
        (n, 5, matches, 0.6) for n in (1, 1, None)
    ]
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def assert_query_matches_brute_force(spark, data_dir):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    result = collect_by_id(queries.license_findings(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        lowercased = (doc.text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_offset = {
            offset: label
            for label, phrase in zip(phrases, map(str.split, phrases.values()))
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        }
        labels = sorted(set(labels_by_offset.values()))
        row = result.pop(doc.doc_id)
        bounds = (
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert not result


def test_query_matches_brute_force_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " MIT_license",
        "mit mit license license Apache\nLICENSE; general general-public license, MIT License",
        "mit\u00a0license ÉMIT license MİT license mit licenses",
    ]
    data_dir = write_table(
        tmp_path, "documents", enumerate(texts), "doc_id bigint, text string"
    )
    assert_query_matches_brute_force(spark, data_dir)


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    assert_query_matches_brute_force(spark, str(data_root / "sf0.01"))
