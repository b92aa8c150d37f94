from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries, verification
from millrace.llm.minhash import MinHash, filter_candidate_pairs
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


def brute_force_dedup(texts):
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return to_multiset(
        (n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)
    )


def make_token_sequence(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_threshold_boundary_short_texts_and_edge_case_texts(spark):
    texts = [
        *(
            make_token_sequence("a", 0, stop) for stop in (34, 44)
        ),  # Jaccard 30/40: at the threshold
        *(
            make_token_sequence("b", 0, stop) for stop in (34, 45)
        ),  # Jaccard 30/41: just below it
        *["One two", "one\tTWO ", "one two three", "É", "é"],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        EDGE_CASE_TEXTS[-1][1000:],
    ]
    expected = brute_force_dedup(texts)
    assert {
        (1, 40, 0, False),
        (3, 41, 3, True),
        (5, 1, 4, False),
        (8, 1, 8, True),
    } <= set(expected)
    assert (
        to_multiset(find_near_duplicates(create_documents_df(spark, texts))) == expected
    )


@pytest.mark.parametrize(
    "session, block_shingles", [("spark", 1 << 18), ("crowded", 8_000)]
)
def test_chains_borderline_clusters_and_shared_passage_match_brute_force(
    request, session, block_shingles
):
    rng = random.Random(5)
    base = generate_text(1, 120)
    passage = generate_text(2, 60)
    texts = [
        *(
            make_token_sequence("chain", start, start + 64)
            for start in range(0, 160, 8)
        ),
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(300)),
        *(
            f"{passage} {generate_text(100 + n, rng.randint(4, 40), 'bb')}"
            for n in range(120)
        ),
        *[base] * 20,
    ]
    rng.shuffle(texts)
    docs = create_documents_df(request.getfixturevalue(session), texts)
    assert to_multiset(
        find_near_duplicates(docs, block_shingles=block_shingles)
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("session, crowd_size", [("spark", 0), ("crowded", 20)])
def test_pruning_oversized_buckets_preserves_all_matches(request, session, crowd_size):
    rng = random.Random(7)
    template = make_token_sequence("form", 0, 64)
    base = generate_text(1, 120)
    templated_texts = [
        f"{template} {make_token_sequence(f'own{n}w', 0, rng.randint(6, 24))}"
        for n in range(150)
    ]
    texts = [
        *templated_texts,
        *(f"{text} postscript" for text in templated_texts[:30]),
        # These share 60 of 70 shingles, so they just meet the threshold and narrowly avoid pruning.
        *(
            f"{make_token_sequence('even', 0, 64)} {make_token_sequence(f'even{n}w', 0, 10)}"
            for n in range(2)
        ),
        *(
            f"{make_token_sequence('even', 0, 64)} {make_token_sequence(f'odd{n}w', 0, 11)}"
            for n in range(60)
        ),
        *(apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(150)),
    ]
    rng.shuffle(texts)
    docs = create_documents_df(request.getfixturevalue(session), texts)
    assert to_multiset(
        find_near_duplicates(docs, crowd_size=crowd_size)
    ) == brute_force_dedup(texts)


@pytest.fixture
def seats(monkeypatch):
    """Record the input row count of each verification pass over the tiles."""
    row_counts = []
    original = verification._per_tile

    def per_tile_spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(verification, "_per_tile", per_tile_spy)
    return row_counts


def test_templated_texts_just_below_threshold_avoid_quadratic_verification(
    spark, seats
):
    templated_texts = [
        f"{make_token_sequence('form', 0, 84)} {make_token_sequence(f'own{n}w', 0, 20)}"
        for n in range(3000)
    ]
    texts = [
        *templated_texts,
        *(f"{text} postscript" for text in templated_texts[:100]),
    ]
    result = find_near_duplicates(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert to_multiset(result) == to_multiset((n, n % 3000) for n in range(len(texts)))
    assert sum(seats) < 30 * len(texts)


def test_large_near_duplicate_cluster_avoids_quadratic_verification(spark, seats):
    rng = random.Random(6)
    texts = [apply_random_edits(rng, generate_text(3, 150), 1) for _ in range(3000)]
    result = find_near_duplicates(create_documents_df(spark, texts))
    assert to_multiset(result.select("component_id")) == {(0,): 3000}
    assert sum(seats) < 12 * len(texts)


def test_variants_below_threshold_are_not_compared_in_every_shared_bucket(spark, seats):
    rng = random.Random(8)
    base = make_token_sequence("word", 0, 150)
    texts = [
        base,
        *(
            apply_random_edits(rng, base, num_edits)
            for num_edits in [1] * 800 + [5] * 200
        ),
    ]
    assert to_multiset(
        find_near_duplicates(create_documents_df(spark, texts))
    ) == brute_force_dedup(texts)
    counts_after_leader_passes = seats[2:]
    assert sum(counts_after_leader_passes) < 3 * len(texts)


def test_dedup_finds_non_leader_matches_in_oversized_buckets(spark, seats):
    template = make_token_sequence("form", 0, 84)
    texts = [
        *(
            f"{template} {make_token_sequence('usual', 0, 18)} own{n}"
            for n in range(800)
        ),
        *(f"{template} {make_token_sequence(f'own{n}w', 0, 30)}" for n in range(100)),
        *(
            f"{template} {make_token_sequence(f'own{n}w', 0, 30)} postscript"
            for n in range(20)
        ),
        # These share 96 and 95 of their 114 shingles with a 110-shingle document:
        # exactly at the threshold and just below it, respectively.
        f"{template} {make_token_sequence('own50w', 0, 16)} {make_token_sequence('near', 0, 18)}",
        f"{template} {make_token_sequence('own51w', 0, 15)} {make_token_sequence('far', 0, 19)}",
    ]
    deduplicated = drop_near_duplicates(create_documents_df(spark, texts))
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        (n,) for n in [0, *range(800, 900), 921]
    )
    counts_after_leader_passes = seats[2:]
    assert sum(counts_after_leader_passes) < 3 * len(texts)


def test_dedup_preserves_columns_and_keeps_one_copy_of_duplicate_rows(spark):
    text = generate_text(4, 80)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, "no id"),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(table(spark, rows, "n int, body string"))
    deduplicated = drop_near_duplicates(docs, id_col="n", text_col="body")
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("n")) == to_multiset([(5,), (7,), (8,)])


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATES_SQL, data_dir, "documents")


def test_posterior_crosses_miss_probability_at_pruning_bounds():
    minhash = MinHash(miss_probability=1e-3)
    similarity = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(matches, num_hashes):
        density = similarity**matches * (1 - similarity) ** (num_hashes - matches)
        return density[similarity >= minhash.threshold].sum() / density.sum()

    for batch, min_matches in minhash.pruning_bounds():
        assert (
            posterior_above_threshold(min_matches - 1, batch.stop)
            < 1e-3
            <= posterior_above_threshold(min_matches, batch.stop)
        )


@pytest.mark.parametrize("shared, survivors", [(60, 2000), (32, 0)])
def test_signature_matches_are_binomial_and_pruning_keeps_only_similar_pairs(
    shared, survivors
):
    minhash, similarity = MinHash(), shared / 80
    texts = [
        make_token_sequence(f"p{pair}w", 0, size + 4)
        for pair in range(2000)
        for size in (shared, 80)
    ]
    _, signatures = minhash.sketch(pa.array(texts))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(256 * similarity, rel=0.01)
    assert matches.var() == pytest.approx(256 * similarity * (1 - similarity), rel=0.12)
    left_indices = np.arange(0, len(texts), 2)
    retained_indices, _ = filter_candidate_pairs(
        signatures, left_indices, left_indices + 1, minhash.pruning_bounds()
    )
    assert len(retained_indices) == survivors


def test_rejects_config_that_exceeds_miss_probability():
    with pytest.raises(ValueError, match="too few bands"):
        MinHash(bands=8, band_rows=8)
