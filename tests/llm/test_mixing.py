from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.mixing import (
    MixBudget,
    sample_copies,
    select_mixed_documents,
    assign_round_robin_weights,
    compute_sampling_rates,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_multiset, table

WEIGHTS_SCHEMA = "source string, weight double"


def test_round_robin_weights_follow_code_point_order_with_nulls_last(any_session):
    sorted_sources = ["", "B", "a", "a10", "a2", "é", "\uffee", "😀", "😀a", None]
    docs = table(
        any_session, [(source,) for source in sorted_sources[::-1] * 2], "source string"
    )
    assert to_multiset(assign_round_robin_weights(docs, (3, 1, 2))) == to_multiset(
        zip(sorted_sources, [3.0, 1.0, 2.0] * 4)
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = [("a", 10), ("b", 150), (None, 400), (None, 40), ("d", 0), ("unlisted", 0)]
    weights = [
        ("a", 3.0),
        ("b", 2.0),
        ("b", 0.5),
        (None, 1.0),
        ("d", 2.0),
        ("absent", 9.0),
    ]
    sizes_df = table(spark, sizes, "source string, size bigint")
    rates = compute_sampling_rates(
        sizes_df, table(spark, weights, WEIGHTS_SCHEMA), MixBudget(1.5, 2)
    )
    # With a budget of 900, a and d exceed their caps immediately; b only after redistribution.
    assert to_multiset(rates) == to_multiset(
        [
            ("a", 10, 20.0, 2.0),
            ("b", 150, 300.0, 2.0),
            (None, 440, 580.0, 580 / 440),
            ("d", 0, 0.0, 0.0),
            ("unlisted", 0, 0.0, 0.0),
        ]
    )


def test_oversized_budget_samples_every_weighted_source_at_max_rate(spark):
    sizes = table(spark, [("a", 3), ("b", 7), ("c", 5)], "source string, size bigint")
    weights = table(spark, [("a", 1.0), ("b", 1.0), ("c", math.nan)], WEIGHTS_SCHEMA)
    rates = compute_sampling_rates(sizes, weights, MixBudget(100, 2)).select(
        "source", "rate"
    )
    assert to_multiset(rates) == to_multiset([("a", 2.0), ("b", 2.0), ("c", 0.0)])


def test_copy_counts_use_unbiased_reproducible_stochastic_rounding(any_session):
    source = F.when(F.col("id") % 2 == 0, "even")
    docs = any_session.range(20_000).select(
        F.col("id").alias("n"), source.alias("origin")
    )
    weights = table(any_session, [("even", 9.0), (None, 1.0)], WEIGHTS_SCHEMA)

    def count_sampled_copies(df, seed):
        options = {
            "size": F.lit(1),
            "id_col": "n",
            "source_col": "origin",
            "seed": seed,
        }
        return to_multiset(
            select_mixed_documents(
                sample_copies(df, weights, MixBudget(1.25), **options)
            )
        )

    copies = count_sampled_copies(docs, 0)
    even_counts = [copies[n, "even"] for n in range(0, 20_000, 2)]
    odd_counts = [copies[n, None] for n in range(1, 20_000, 2)]
    assert (set(even_counts), set(odd_counts)) == ({2, 3}, {0, 1})
    assert (sum(even_counts), sum(odd_counts)) == pytest.approx(
        (22_500, 2_500), abs=200
    )
    assert (
        copies
        == count_sampled_copies(docs.repartition(7), 0)
        != count_sampled_copies(docs, 1)
    )


def test_mix_preserves_columns_duplicate_rows_and_null_ids(spark):
    rows = [*[(1, "a b", None, "s")] * 2, (None, "c", None, "s"), (2, "", None, "t")]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    mix = select_mixed_documents(
        sample_copies(docs, assign_round_robin_weights(docs, [1]), MixBudget(2))
    )
    assert mix.columns == docs.columns
    assert to_multiset(mix.select("doc_id")) == {(1,): 4, (None,): 2}


def test_query_handles_edge_case_texts_and_empty_input(spark, tmp_path):
    rows = [
        (n, text, None, None if n > 5 else "s")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result = collect_by_id(
        queries.source_mix(
            spark, write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
        )
    )
    sizes = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert [result[n].size for n in range(8)] == sizes
    assert [result[n].taken for n in range(6)] == [2 * size for size in sizes[:6]]
    assert result[7].target == 1.5 * sum(sizes) - 2 * sum(sizes[:6])
    assert (
        queries.source_mix(
            spark, write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
        ).count()
        == 0
    )


def test_query_reports_duplicate_and_null_id_rows_individually(spark, tmp_path):
    rows = [(1, "a b", None, "s"), (None, "c d", None, "s")] * 2 + [
        (2, "e " * 8, None, "t")
    ]
    result = queries.source_mix(
        spark, write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    )
    assert to_multiset(result.select("doc_id", "taken")) == {
        (1, 4): 2,
        (None, 4): 2,
        (2, 8): 1,
    }


def test_query_meets_source_targets_within_tolerance(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1/documents.parquet"))
    by_source = defaultdict(list)
    result = queries.source_mix(spark, str(data_root / "sf0.1"))
    for row in docs.select("doc_id", "source").join(result, "doc_id", "left").collect():
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    first_rows = [rows[0] for rows in by_source.values()]
    assert sum(r.target for r in first_rows) == pytest.approx(
        1.5 * sum(r.source_size for r in first_rows)
    )
    for rows in by_source.values():
        max_stddev = math.sqrt(sum(row.size**2 for row in rows)) / 2
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 4 * max_stddev
