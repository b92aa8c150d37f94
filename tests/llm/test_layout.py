from __future__ import annotations

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.layout import join_lookup, maybe_among, deduplicate_by_id, exclude_ids
from millrace.llm.tokens import letter_words, spaced_words, words_and_symbols
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, table


def test_deduplicate_by_id_drops_null_ids_and_duplicates(any_session):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)]
    forward_result, reversed_result = (
        to_multiset(
            deduplicate_by_id(
                with_conflicting_columns(
                    table(any_session, input_rows, "n bigint, text string")
                ),
                "n",
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert sorted(row[0] for row in forward_result.elements()) == [1, 2, 3]


def test_filters_by_id(any_session):
    df = any_session.range(1000)
    ids_df = any_session.range(0, 1000, 50)
    filter_ids = {row.id for row in ids_df.collect()}
    assert {row.id for row in exclude_ids(df, ids_df, "id").collect()} == set(
        range(1000)
    ) - filter_ids
    candidate_ids = {row.id for row in maybe_among(df, ids_df, "id").collect()}
    assert filter_ids <= candidate_ids
    assert len(candidate_ids) < 500


@pytest.mark.parametrize("hot", [7, None])
def test_join_lookup_spreads_hot_key_across_partitions(spark, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, hot if n % 10 else n) for n in range(20_000)]
    skewed_df = table(session, rows, "n bigint, key bigint")
    lookup_df = table(session, [(hot, "hot"), (10, "cold")], "key bigint, fact string")
    joined_df = join_lookup(skewed_df, lookup_df, "key", spread_by="n", how="left")
    assert to_multiset(joined_df) == to_multiset(
        (n, key, {hot: "hot", 10: "cold"}.get(key)) for n, key in rows
    )
    assert max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 14_000


def test_connected_components_on_path_star_and_cycle_graphs(any_session):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 500)),
        *[(-1, -2), (-2, -3), (-3, -1), (-1, -2), (77, 77)],
    ]
    expected_roots = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 500), 999], 100
    )
    result_df = connected_components(table(any_session, edges, "a bigint, b bigint"))
    assert to_multiset(result_df) == to_multiset(
        (expected_roots | {-1: -3, -2: -3}).items()
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.text("aZ9 .!\t\n\x0b\x00\u00a0Éé\u0301語😀\U00010400٣", max_size=12),
        max_size=5,
    )
)
def test_tokenizers_match_reference_patterns(texts):
    def run_tokenizer(tokenizer):
        tokens = tokenizer(pa.array(["cut off", *texts], pa.string())[1:])
        return [
            tokens.vocabulary.take(tokens.codes[start:stop]).to_pylist()
            for start, stop in zip(tokens.offsets, tokens.offsets[1:])
        ]

    def regex_tokenize(pattern):
        return [regex.findall(pattern, text.lower()) for text in texts]

    ascii_lowercased = [text.encode().lower().split() for text in texts]
    assert run_tokenizer(spaced_words) == [
        [word.decode() for word in words] for words in ascii_lowercased
    ]
    assert run_tokenizer(letter_words) == regex_tokenize(r"[\p{L}\p{M}]+")
    assert run_tokenizer(words_and_symbols) == regex_tokenize(
        r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+"
    )
