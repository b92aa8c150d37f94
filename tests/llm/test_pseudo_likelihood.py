from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries
from millrace.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from millrace.llm.window_network import WindowNetwork
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import table

NETWORK = WindowNetwork(side=5, embedding=8, hidden=24)


def generate_sentence(rng):
    """Generate a sentence whose second token can only be predicted from both adjacent tokens."""
    left, right = rng.choice("abc"), rng.choice("abc")
    rare_token = "".join(rng.choices("uvwxyz", k=rng.randint(2, 5)))
    return f"l{left} m{left}{right} r{right} {rare_token} ."


def text(seed, num_sentences=30):
    rng = random.Random(seed)
    return " ".join(generate_sentence(rng) for _ in range(num_sentences))


CORPUS = [text(seed) for seed in range(1500)]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(spark, CORPUS)
    config = TrainingConfig(epochs=2, learning_rate=0.03)
    return train_masked_model(docs, network=NETWORK, training=config)


def cell_log_probability(model, tokens, position, cell=None):
    cells = model.cell_map.cells_of(pa.array(tokens)).tolist()
    padding = [model.network.cells] * 2
    padded = padding + cells + padding
    window = np.array(
        [padded[position : position + 2] + padded[position + 3 : position + 5]]
    )
    target = np.array([cells[position] if cell is None else cell])
    return model.network.log_probabilities(model.weights, window, target)[0]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000, 1 << 20])
def test_scores_match_masking_one_token_at_a_time(spark, model, broadcast_bytes):
    token_counts = Counter(token for doc in CORPUS for token in doc.split())
    cell_counts = Counter(range(len(model.cell_map.owners), NETWORK.cells))
    for token, cell in zip(
        token_counts, model.cell_map.cells_of(pa.array(token_counts)).tolist()
    ):
        cell_counts[cell] += token_counts[token]

    texts = [CORPUS[0], "la", "never seen", text(-5, 4)]
    result = collect_by_id(
        score_documents(
            create_documents_df(spark, texts), model, broadcast_bytes=broadcast_bytes
        )
    )
    for doc_id, tokens in enumerate(map(str.split, texts)):
        cells = model.cell_map.cells_of(pa.array(tokens)).tolist()
        expected = sum(
            cell_log_probability(model, tokens, position)
            + math.log(max(token_counts[token], 1) / cell_counts[cell])
            for position, (token, cell) in enumerate(zip(tokens, cells))
        )
        perplexity = math.exp(-expected / len(tokens))
        assert result[doc_id][1:] == pytest.approx(
            (len(tokens), expected, perplexity), rel=1e-4
        )


def test_predictions_sum_to_one_and_use_bidirectional_context(model):
    tokens = ["la", "mab", "rb"]
    log_probs = [
        cell_log_probability(model, tokens, 1, cell) for cell in range(NETWORK.cells)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    for left in "abc":
        for right in "abc":
            tokens = [".", f"l{left}", f"m{left}{right}", f"r{right}", "uvw"]
            assert cell_log_probability(model, tokens, 1) > math.log(0.8)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    held_out = text(10_000)
    shuffled = " ".join(
        random.Random(0).sample(held_out.split(), len(held_out.split()))
    )
    result = collect_by_id(
        score_documents(create_documents_df(spark, [held_out, shuffled]), model)
    )
    assert 5 * result[0].pseudo_perplexity < result[1].pseudo_perplexity


def test_gradient_matches_finite_differences():
    network = WindowNetwork(side=3, embedding=2, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(np.ones(9), 0)))
    cells = rng.integers(0, 9, 30)
    windows = network.windows(cells, np.array([12, 0, 18]))

    def loss(params):
        return -network.log_probabilities(params, windows, cells).mean()

    numerical_gradient = [
        (loss(weights + d) - loss(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, windows, cells) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    docs = create_documents_df(spark, [*EDGE_CASE_TEXTS, "x"])
    null_id_df = table(spark, [(None, "no id")], "doc_id bigint, text string")
    docs = docs.union(docs.filter("doc_id = 4")).unionByName(
        null_id_df, allowMissingColumns=True
    )
    result = collect_by_id(score_documents(docs, train_masked_model(docs)))
    assert sorted(result) == list(range(9))
    assert [result[n][1:] for n in range(3)] == [(0, 0.0, None)] * 3
    assert result[4][1:] == pytest.approx(result[8][1:], rel=1e-5)
    assert result[7].n_tokens == 250_000
    assert all(-math.inf < result[n].pseudo_log_likelihood < 0 for n in range(3, 9))


def test_empty_table(spark):
    untrained = train_masked_model(create_documents_df(spark, []), network=NETWORK)
    assert score_documents(create_documents_df(spark, []), untrained).count() == 0
    scored = score_documents(
        create_documents_df(spark, ["two words"]), untrained
    ).first()
    assert scored.pseudo_perplexity == pytest.approx(NETWORK.cells, rel=1e-4)


def test_query_scores_every_document(spark, data_root):
    result = collect_by_id(
        queries.pseudo_likelihood_scores(spark, str(data_root / "sf0.001"))
    )
    assert (
        len(result)
        == spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).count()
    )
    assert all(row.pseudo_perplexity > 1 for row in result.values())
