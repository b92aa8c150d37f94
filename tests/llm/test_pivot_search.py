from __future__ import annotations

import math
import random

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.pivot_search import (
    CandidateBlock,
    build_pivot_table,
    distances_to,
    search,
)
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns, write_table
from tests.support import to_multiset, table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(rows, k):
    valid_vectors = {
        n: vector
        for n, vector in rows
        if None not in (n, vector) and None not in vector
    }
    for query_id, query in valid_vectors.items():
        inner_products = {
            n: sum(a * b for a, b in zip(query, valid_vectors[n]))
            for n in valid_vectors
            if n != query_id
        }
        scores = {
            n: min(max(score, -(2**63)), 2**63 - 1)
            for n, score in inner_products.items()
        }
        for rank, n in enumerate(sorted(scores, key=lambda n: (-scores[n], n))[:k], 1):
            yield query_id, rank, n, scores[n]


@pytest.mark.parametrize("block_rows", [37, 4096])
def test_search_matches_brute_force_with_many_ties(spark, block_rows):
    rng = random.Random(0)
    rows = [(n - 50, [rng.randint(-3, 3) for _ in range(3)]) for n in range(250)]
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    result = search(
        build_pivot_table(vectors, pivots=6), vectors, 5, block_rows=block_rows
    )
    assert to_multiset(result) == to_multiset(brute_force_top_k(rows, 5))


@pytest.mark.parametrize("k", [2, 50])
def test_search_matches_brute_force_on_edge_case_vectors(spark, k):
    edge_cases = [
        [],
        [0, 0],
        [1],
        [1, 2, 3],
        [1] * 5000,
        None,
        [1, None],
        [2**31 + 1, 1],
        [2**31 + 1, 2],
    ]
    rows = [
        *enumerate([*edge_cases, [2**62, 2**62], [-(2**62), 5]]),
        (2, [1]),
        (None, [9, 9]),
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    result = search(build_pivot_table(vectors, sample_rows=3), vectors, k, block_rows=4)
    assert to_multiset(result) == to_multiset(brute_force_top_k(rows, k))


def test_bounds_prune_most_candidates_on_low_rank_data():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4000, 3)) @ rng.normal(0, 30, (3, 64))).astype(np.int64)
    distances = distances_to(vectors, vectors[-32:])
    block = CandidateBlock(np.arange(4000), vectors, distances)
    for query_id in range(40):
        ids, _ = block.best(vectors[query_id], distances[query_id], 5, None)
        assert (
            ids.tolist()
            == np.argsort(-vectors @ vectors[query_id], kind="stable")[:5].tolist()
        )
    assert block.scored < 0.05 * 40 * 4000


@pytest.mark.parametrize("bits", [9, 10, 11, 12, 13, 24, 25, 26, 27, 29, 30, 31])
def test_scores_keep_full_precision_at_every_magnitude(bits):
    rng = np.random.default_rng(bits)
    vectors = rng.choice([-1, 1], (200, 1)) * 2**bits + rng.integers(-2, 3, (200, 4))
    distances = distances_to(vectors, vectors[:8])
    block = CandidateBlock(np.arange(200), vectors, distances)
    result = [
        (query_id, rank, *hit)
        for query_id in range(200)
        for rank, hit in enumerate(
            zip(*block.best(vectors[query_id], distances[query_id], 5, query_id)), 1
        )
    ]
    assert result == list(brute_force_top_k(enumerate(vectors.tolist()), 5))


def test_empty_tables(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(0, [2])], VECTORS_SCHEMA)
    assert search(build_pivot_table(empty_df), single_row_df, 5).count() == 0
    index = build_pivot_table(single_row_df)
    assert (
        search(index, empty_df, 5).count()
        == search(index, single_row_df, 5).count()
        == 0
    )
    assert to_multiset(
        search(index, single_row_df, 5, skip_own_id=False)
    ) == to_multiset([(0, 1, 0, 4)])


def test_vectors_must_be_integers(spark):
    with pytest.raises(TypeError, match="quantize"):
        build_pivot_table(
            table(spark, [(0, [0.5])], EMBEDDINGS_SCHEMA), vector_col="embedding"
        )


def test_query_matches_sql_on_edge_case_embeddings(spark, tmp_path):
    edge_cases = [
        [0.5, -0.001],
        [math.nan, 1],
        [math.inf, 1],
        [1, -math.inf],
        None,
        [None, 1],
        [-0.0, 2],
    ]
    rows = [(25 * n, vector) for n, vector in enumerate(edge_cases * 2)]
    data_dir = write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    result = queries.top_inner_products(spark, data_dir)
    assert_matches_sql(result, queries.TOP_INNER_PRODUCTS_SQL, data_dir, "embeddings")


def test_query_matches_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = queries.top_inner_products(spark, data_dir)
    assert_matches_sql(result, queries.TOP_INNER_PRODUCTS_SQL, data_dir, "embeddings")
