from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.piece_model import PieceModel, load_piece_model
from millrace.llm.sentence_pieces import decode, encode, get_segmentation
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import to_multiset, table

# Synthetic vocabulary with many ties. IDs below 256 are byte fallbacks; "c" is out of vocabulary.
PIECE_LOG_PROBS = {
    " ": -2,
    "a": -1,
    "b": -2,
    "é": -3,
    "ab": -3,
    " a": -2,
    "ba": -2,
    "aba": -4,
    "ac": -5,
}
PIECE_LOG_PROBS |= {"aa": -2, "bé": -1, "  ": -3, "b a": -4}
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(PIECE_LOG_PROBS, 256)}
BYTE_LOG_PROB = -15
TOY_MODEL = PieceModel(
    [*(bytes([byte]) for byte in range(256)), *map(str.encode, PIECE_LOG_PROBS)],
    {PIECE_IDS[piece]: float(score) for piece, score in PIECE_LOG_PROBS.items()},
    range(256),
)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


def enumerate_segmentations(text):
    if not text:
        return {(): 0}
    prefixes = [
        ((PIECE_IDS[piece],), PIECE_LOG_PROBS[piece], len(piece))
        for piece in PIECE_LOG_PROBS
        if text.startswith(piece)
    ]
    if text[0] not in PIECE_LOG_PROBS:
        prefixes.append(
            (tuple(text[0].encode()), BYTE_LOG_PROB * len(text[0].encode()), 1)
        )
    return {
        ids + suffix_ids: score + suffix_score
        for ids, score, length in prefixes
        for suffix_ids, suffix_score in enumerate_segmentations(text[length:]).items()
    }


def collect_n_best(docs, model, n_best):
    encoded = F.col("encoded")
    ranked = F.transform(
        encoded["n_best"],
        lambda candidate, i: F.struct(
            candidate["log_prob"], get_segmentation(encoded, i + 1).alias("ids")
        ),
    )
    encoded_df = docs.withColumn("encoded", encode("text", model, n_best))
    return collect_by_id(
        encoded_df.select("doc_id", "encoded.ids", ranked.alias("ranked"))
    )


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_matches_brute_force(spark, n_best):
    rng = random.Random(n_best)
    texts = [
        "".join(rng.choices("aaabb  éc語", k=rng.randint(0, 14))) for _ in range(400)
    ]
    result = collect_n_best(create_documents_df(spark, texts), TOY_MODEL, n_best)
    for doc_id, text in enumerate(texts):
        segmentations, ranked = (
            enumerate_segmentations(text and f" {text}"),
            result[doc_id].ranked,
        )
        best_scores = sorted(segmentations.values(), reverse=True)[:n_best]
        assert [score for score, _ in ranked] == pytest.approx(best_scores)
        assert [segmentations[tuple(ids)] for _, ids in ranked] == best_scores
        assert len({tuple(ids) for _, ids in ranked}) == len(ranked)
        assert ranked[0].ids == result[doc_id].ids


def test_tie_breaking_is_independent_of_other_rows(spark):
    tied_text = "aaaa abab aaaa"
    unbatched = collect_n_best(create_documents_df(spark, [tied_text]), TOY_MODEL, 6)[0]
    batched = collect_n_best(
        create_documents_df(spark, ["abab", tied_text, "aaaa", tied_text]).coalesce(1),
        TOY_MODEL,
        6,
    )
    assert unbatched.ranked == batched[1].ranked == batched[3].ranked


def test_every_segmentation_of_edge_case_texts_round_trips(spark, model_file):
    model = load_piece_model(model_file)
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> <0x41> </s>",
        "\U00010000\ufffd",
        "a" * 20_000,
    ]
    encoded_df = create_documents_df(spark, texts).withColumn(
        "encoded", encode("text", model, 3)
    )
    ids = F.explode(
        F.array(*(get_segmentation(F.col("encoded"), rank) for rank in (1, 2, 3, 4)))
    )
    segmentations_df = encoded_df.select("doc_id", ids.alias("ids")).filter(
        "ids IS NOT NULL"
    )
    decoded = to_multiset(
        segmentations_df.select("doc_id", decode(F.col("ids"), model))
    )
    assert set(decoded) == {(doc_id, text or "") for doc_id, text in enumerate(texts)}
    assert [decoded[doc_id, texts[doc_id] or ""] for doc_id in (0, 1, 7)] == [1, 1, 3]


def test_decode_handles_edge_case_ids(spark, model_file):
    model = load_piece_model(model_file)
    ids = [None, [], [1, 2], [0], [None], [-1], [10**6], [258]]
    ids_df = table(spark, enumerate(ids), "n int, ids array<int>")
    decoded = collect_by_id(ids_df.select("n", decode(F.col("ids"), model)))
    assert [decoded[n][1] for n in range(8)] == [""] * 3 + ["\ufffd"] * 5


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = table(
        spark, [(1, "hello"), (1, "hello"), (None, None)], "doc_id bigint, text string"
    )
    result = queries.tokenize_documents(docs).select("doc_id", "n_pieces", "round_trip")
    assert to_multiset(result) == to_multiset(
        [(1, 2, True), (1, 2, True), (None, 0, True)]
    )
    assert queries.tokenize_documents(create_documents_df(spark, [])).collect() == []


def test_query_token_ids_decode_with_sentencepiece_library(
    spark, data_root, model_file
):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    result = collect_by_id(
        queries.piece_segmentations(spark, str(data_root / "sf0.001"))
    )
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).collect()
    for doc in docs:
        assert result[doc.doc_id].round_trip
        assert processor.decode(result[doc.doc_id].ids) == doc.text
    bpe_token_count = sum(len(processor.encode(doc.text)) for doc in docs)
    assert sum(row.n_pieces for row in result.values()) == pytest.approx(
        bpe_token_count, rel=0.05
    )
