"""Word-based language identification with character n-gram backoff.

Implements HeLI (Jauhiainen et al., 2016). A word seen in any language is scored by its log
frequency in each. An out-of-vocabulary (OOV) word gets the mean score of its longest known n-grams.
Tokens unseen in a language get a shared floor score; scores are stored as gains above that floor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.llm.batches import list_array, slice_batches, segment_sum
from millrace.llm.layout import (
    select_id_and_text,
    join_lookup,
    deduplicate_by_id,
    materialize,
    text_or_empty,
    exclude_ids,
)
from millrace.llm.tokens import letter_words
from millrace.llm.vocabulary import (
    BROADCAST_BYTES,
    LOG_UNIT,
    count_tokens,
    collect_frequent_tokens,
)
from millrace.storage import pin

UNDETERMINED = "und"

# Pseudocount for unseen tokens. The floor is its frequency in the language with the most text.
_UNSEEN_COUNT = 0.1


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """Word and n-gram tables with ``token``, ``count`` and ``gains`` in ``languages`` order."""

    languages: Sequence[str]
    words: DataFrame
    ngrams: DataFrame
    longest_ngram: int


def train_language_profiles(
    docs: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    longest_ngram: int = 4,
) -> LanguageProfiles:
    """Train profiles from word and n-gram counts in labelled rows, without deduplicating them."""
    require_at_least(1, longest_ngram=longest_ngram)
    labelled = docs.select(
        F.col(label_col).alias("label"), text_or_empty(text_col).alias("text")
    )
    word_counts = materialize(
        count_tokens(labelled.filter(F.col("label").isNotNull()), letter_words)
    )
    ngram_counts = (
        word_counts.withColumn(
            "token", F.explode(_ngrams(F.col("token"), longest_ngram))
        )
        .groupBy("label", "token")
        .agg(F.sum("count").alias("count"))
    )
    # One row per language. With padding, a word has about len(word) + 1 n-grams of each length.
    totals = word_counts.groupBy("label").agg(
        F.sum("count").alias("words"),
        F.sum(F.col("count") * (F.length("token") + 1)).alias("ngrams"),
    )
    ranked = sorted(totals.collect(), key=lambda row: (-row.words, row.label))
    return LanguageProfiles(
        [row.label for row in ranked],
        materialize(
            _build_gain_table(word_counts, {row.label: row.words for row in ranked})
        ),
        materialize(
            _build_gain_table(ngram_counts, {row.label: row.ngrams for row in ranked})
        ),
        longest_ngram,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's id, ``lang_pred``, ``score`` and ``n_words``, using only its text.

    The score is the language's posterior probability times the fraction of words with a word or
    n-gram match; text in an unseen script scores 0. Ties go to the language with the most training
    words, then to the smallest label. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the profiles have no languages. ``broadcast_bytes`` affects only the plan.
    """
    n_languages = len(profiles.languages)
    texts = select_id_and_text(docs, id_col, text_col)
    masked_texts = texts.withColumn(
        "text", F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    )
    frequent_scores = materialize(
        _score_frequent_words(masked_texts, profiles, broadcast_bytes)
    )
    rare_scores = _score_rare_words(
        frequent_scores.select("doc_id", F.explode("rare").alias("token")), profiles
    )
    totals = (
        frequent_scores.drop("rare")
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sum("n_words").alias("n_words"),
            F.sum("n_known").alias("n_known"),
            _build_gains_array(
                F.sum(F.col("gains")[index]) for index in range(n_languages)
            ),
        )
        .withColumn("best", F.array_max("gains"))
    )
    max_gain = F.col("best")
    ratios = F.transform("gains", lambda gain: F.exp((gain - max_gain) * LOG_UNIT))
    normalizer = F.aggregate(ratios, F.lit(0.0), lambda acc, ratio: acc + ratio)
    labels = F.lit(list(profiles.languages)).cast("array<string>")
    prediction = F.get(labels, F.array_position("gains", max_gain).cast("int") - 1)
    has_prediction = (F.col("n_words") > 0) & max_gain.isNotNull()
    return totals.select(
        F.col("doc_id").alias(id_col),
        F.when(has_prediction, prediction).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_prediction, F.col("n_known") / F.col("n_words") / normalizer)
        .otherwise(0.0)
        .alias("score"),
        "n_words",
    )


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    min_score: float = 0.65,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that have no words or score below ``min_score``, leaving the rest unchanged.

    If the profiles have no languages, nothing can be scored, so all documents with words are kept.
    """
    docs = deduplicate_by_id(docs, id_col)
    predictions = identify_languages(docs, profiles, id_col=id_col, text_col=text_col)
    is_low_confidence = F.col("score") < (min_score if profiles.languages else 0.0)
    rejected_ids = predictions.filter(
        (F.col("n_words") == 0) | is_low_confidence
    ).select(id_col)
    return exclude_ids(docs, pin(rejected_ids), id_col)


def _build_gains_array(language_gains: Iterable[Column]) -> Column:
    return F.array(*language_gains).cast("array<long>").alias("gains")


def _ngrams(word: Column, max_length: int) -> Column:
    """Extract character n-grams, padding the word with a space on each side for n > 1."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    return F.concat(
        *(
            F.regexp_extract_all(
                padded if length > 1 else word, F.lit(f"(?=(.{{{length}}}))."), 1
            )
            for length in range(1, max_length + 1)
        )
    )


def _build_gain_table(counts: DataFrame, totals: dict[str, int]) -> DataFrame:
    floor = math.log(_UNSEEN_COUNT / max(totals.values(), default=1))

    def compute_gain(label: str) -> Column:
        frequency = (
            F.sum(F.when(F.col("label") == label, F.col("count"))) / totals[label]
        )
        return F.coalesce(F.rint((F.log(frequency) - floor) / LOG_UNIT), F.lit(0.0))

    return counts.groupBy("token").agg(
        _build_gains_array(map(compute_gain, totals)), F.sum("count").alias("count")
    )


def _score_frequent_words(
    texts: DataFrame, profiles: LanguageProfiles, broadcast_bytes: int
) -> DataFrame:
    """Sum the ``gains`` of each document's frequent words and list its other words in ``rare``."""
    n_languages = len(profiles.languages)
    frequent = collect_frequent_tokens(profiles.words, 8 * n_languages, broadcast_bytes)
    gain_matrix = (
        frequent["gains"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(frequent), n_languages)
    )
    # Words outside the frequent vocabulary get index -1, which selects the trailing zero padding.
    gains_by_language = np.pad(gain_matrix.T, ((0, 0), (0, 1)))
    sc = texts.sparkSession.sparkContext
    broadcast_lookup = sc.broadcast(
        (frequent["token"].combine_chunks(), gains_by_language)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, gains = broadcast_lookup.value
        for batch in slice_batches(batches, "text"):
            words = letter_words(batch["text"].fill_null(""))
            indices = words.places_in(vocabulary)
            sums = [
                segment_sum(row[indices][words.codes], words.offsets) for row in gains
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.sizes,
                    "n_known": segment_sum((indices >= 0)[words.codes], words.offsets),
                    "gains": list_array(
                        np.array(sums, np.int64).T.ravel(),
                        n_languages * np.arange(len(batch) + 1),
                    ),
                    "rare": words.occurrences(indices < 0),
                }
            )

    result_schema = "n_words long, n_known long, gains array<long>, rare array<string>"
    return texts.mapInArrow(
        score_batches, f"{texts.select('doc_id').schema.toDDL()}, {result_schema}"
    )


def _score_rare_words(occurrences: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Look up ``gains`` per word occurrence, backing off to n-grams. Drop unmatched words."""
    token_counts = materialize(occurrences.groupBy("token").count())
    word_gains = profiles.words.select("token", "gains")
    backoff_gains = _score_with_ngram_backoff(
        token_counts.join(word_gains, "token", "left_anti").select("token"), profiles
    )
    scored = join_lookup(
        occurrences,
        word_gains.unionByName(backoff_gains),
        "token",
        spread_by="doc_id",
        key_counts=token_counts,
    )
    return scored.select("doc_id", "gains", F.lit(1).alias("n_known"))


def _score_with_ngram_backoff(
    oov_words: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Score each out-of-vocabulary word by the mean gains of its longest known n-grams."""
    n_languages = len(profiles.languages)
    # Words can be long, so key the exploded n-gram rows by a digest instead.
    keyed_words = oov_words.withColumn("word_key", F.unhex(F.md5("token")))
    word_ngrams = keyed_words.select(
        "word_key",
        F.explode(_ngrams(F.col("token"), profiles.longest_ngram)).alias("token"),
    )
    ngram_gains = profiles.ngrams.select("token", "gains")
    lookup_size = ngram_gains.count() * n_languages
    matched = join_lookup(
        word_ngrams, ngram_gains, "token", spread_by="word_key", fact_count=lookup_size
    )
    backoff_gains = (
        matched.groupBy("word_key", F.length("token").alias("length"))
        .agg(
            _build_gains_array(
                F.avg(F.col("gains")[index]) for index in range(n_languages)
            )
        )
        .groupBy("word_key")
        .agg(
            _build_gains_array(
                F.max_by(F.col("gains")[index], "length")
                for index in range(n_languages)
            )
        )
    )
    return keyed_words.join(backoff_gains, "word_key").select("token", "gains")
