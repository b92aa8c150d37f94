from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from millrace.llm import queries
from millrace.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_multiset, table

TRAINING_ROWS = [
    (generate_text(1, 300, "aa") + " both", "aa"),
    (generate_text(2, 200, "bb").title() + " both", "bb"),
    (generate_text(3, 200, "cc") + " both", "cc"),
    ("unlabelled words", None),
    (None, "dd"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        with_conflicting_columns(
            table(spark, TRAINING_ROWS, "text string, lang string")
        )
    )


def split(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def char_ngrams(word, n):
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def brute_force_classify(text):
    word_counts = defaultdict(Counter)
    ngram_counts = defaultdict(Counter)
    for sample, label in TRAINING_ROWS[:3]:
        word_counts[label].update(split(sample))
        for word in split(sample):
            ngram_counts[label].update(
                ngram for n in range(1, 5) for ngram in char_ngrams(word, n)
            )
    word_totals = {label: counter.total() for label, counter in word_counts.items()}
    ngram_totals = {
        label: len(" ".join(counter.elements())) + 1
        for label, counter in word_counts.items()
    }

    scores = dict.fromkeys(word_counts, 0.0)
    num_scored_words = 0
    for word in split(text):
        backoffs = [
            (char_ngrams(word, n), ngram_counts, ngram_totals) for n in (4, 3, 2, 1)
        ]
        for features, counts, totals in [([word], word_counts, word_totals), *backoffs]:
            if known_features := [
                feature
                for feature in features
                if any(feature in counter for counter in counts.values())
            ]:
                for label in scores:
                    probs = (
                        counts[label][feature] / totals[label]
                        for feature in known_features
                    )
                    min_prob = 0.1 / max(totals.values())
                    scores[label] += sum(
                        math.log(prob or min_prob) for prob in probs
                    ) / len(known_features)
                num_scored_words += 1
                break
    best_label = max(scores, key=scores.get)
    normalizer = sum(math.exp(score - scores[best_label]) for score in scores.values())
    return best_label, pytest.approx(
        num_scored_words / len(split(text)) / normalizer, abs=1e-4
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 600, 1 << 20])
def test_scores_match_brute_force_across_broadcast_thresholds(
    spark, profiles, broadcast_bytes
):
    texts = [
        *(
            generate_text(10 + size, size, lang)
            for lang in ("aa", "bb", "cc")
            for size in (1, 2, 40)
        ),
        *["both", "KAKAKALOLOLO!", "zzüz", "qqq ж qqq", "ka str", "漢字", "unlabelled"],
    ]
    docs_df = create_documents_df(spark, texts)
    rows_by_id = collect_by_id(
        identify_languages(docs_df, profiles, broadcast_bytes=broadcast_bytes)
    )
    for doc_id, text in enumerate(texts):
        assert (
            rows_by_id[doc_id].lang_pred,
            rows_by_id[doc_id].score,
        ) == brute_force_classify(text), text


def test_edge_case_texts_and_ties(spark, profiles):
    assert profiles.languages == ["aa", "bb", "cc"]
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "both",
        "漢字",
        f"{generate_text(5, 50)} {generate_text(6, 9000, 'cc')}",
    ]
    rows_by_id = collect_by_id(
        identify_languages(create_documents_df(spark, texts), profiles)
    )
    predictions = [
        (rows_by_id[n].lang_pred, round(rows_by_id[n].score, 2))
        for n in range(len(texts))
    ]
    assert predictions[:4] == [("und", 0)] * 4
    assert predictions[-5:] == [
        ("aa", 1),
        ("und", 0),
        ("bb", 0.37),
        ("aa", 0),
        ("cc", 1),
    ]
    assert all(0 <= score <= 1 for _, score in predictions)


def test_drop_unidentified_keeps_identified_documents_unchanged(spark, profiles):
    clean_text = generate_text(7, 30, "bb")
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        *enumerate(["both", "12 + 3", None, "漢字"], 2),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    assert to_multiset(drop_unidentified(docs_df, profiles)) == to_multiset(
        docs_df.limit(1)
    )


def test_empty_tables(spark, profiles):
    assert identify_languages(create_documents_df(spark, []), profiles).count() == 0
    empty_profiles = train_language_profiles(table(spark, [], DOCUMENTS_SCHEMA))
    docs_df = create_documents_df(spark, ["word", "1"])
    assert to_multiset(identify_languages(docs_df, empty_profiles)) == to_multiset(
        [(0, "und", 0.0, 1), (1, "und", 0.0, 0)]
    )
    assert to_multiset(
        drop_unidentified(docs_df, empty_profiles).select("doc_id")
    ) == to_multiset([(0,)])


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [(n, generate_text(n, 20), f"label{n}", None) for n in range(12)]
    data_dir = write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    rows_by_id = collect_by_id(queries.document_languages(spark, data_dir))
    held_out_labels = {f"label{n}" for n, row in rows_by_id.items() if row.held_out}
    assert held_out_labels
    assert held_out_labels.isdisjoint(row.lang_pred for row in rows_by_id.values())


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    labelled_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    held_out_df = queries.document_languages(spark, str(data_dir)).filter("held_out")
    match_counts = to_multiset(
        held_out_df.join(labelled_df, "doc_id").selectExpr("lang = lang_pred")
    )
    assert match_counts[(True,)] >= 0.98 * match_counts.total() > 100
