"""Predefined queries, each a function of ``(spark, data_dir)``, and their reference SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.exact_dedup import find_exact_duplicates, without_white_space
from millrace.llm.language_id import identify_languages, train_language_profiles
from millrace.llm.layout import deduplicate_by_id
from millrace.llm.license_scan import format_labels, scan_licenses
from millrace.llm.mixing import MixBudget, sample_copies, assign_round_robin_weights
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.piece_model import load_piece_model
from millrace.llm.pivot_search import build_pivot_table, quantize, search
from millrace.llm.pseudo_likelihood import score_corpus
from millrace.llm.sentence_pieces import segment_documents
from millrace.llm.style_tree import extract_main_text
from millrace.operators.partitioning import repartition_if_small

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = MixBudget(scale=1.5, max_repeats=2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 4


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    return score_corpus(repartition_if_small(_read_table(spark, data_dir, "documents")))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product matches for every 50th embedding, excluding self-matches."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return search(
        build_pivot_table(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
  SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS BIGINT)
           AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on an 80% split and predict the language of every document."""
    docs = repartition_if_small(_read_table(spark, data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    docs = deduplicate_by_id(_read_table(spark, data_dir, "documents"), "doc_id")
    digest = F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(docs.select("doc_id", digest), "doc_id")


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS code_points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(
        repartition_if_small(_read_table(spark, data_dir, "documents"))
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), places AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded
), shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                    lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
  FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_of AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT one, other
  FROM overlaps_of JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def standard_mix(docs: DataFrame) -> DataFrame:
    """Sample document copies to 150% of the word count, with round-robin source weights 3, 1, 2."""
    return sample_copies(
        docs, assign_round_robin_weights(docs, MIX_WEIGHTS), MIX_BUDGET
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to their target weights and report the number of words sampled per document."""
    copies = standard_mix(_read_table(spark, data_dir, "documents"))
    copy_no = F.zeroifnull("copy_no")
    last_copies = copies.filter(copy_no == F.col("copies"))
    sampled_words = (copy_no * F.col("size")).alias("taken")
    return last_copies.select(
        "document.doc_id", "size", "source_size", "target", sampled_words
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(
        repartition_if_small(_read_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a common license and which ones it quotes or grants."""
    scanned = scan_licenses(
        repartition_if_small(_read_table(spark, data_dir, "documents"))
    )
    mentions = F.filter("matches", lambda match: match["kind"] == "mention")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's piece ``ids``, its four best segmentations and a round-trip decoding flag.

    The model is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = load_piece_model(os.path.join(model_dir, PIECE_MODEL_FILE))
    segmented = segment_documents(docs, model, N_BEST)
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return segmented.select("doc_id", n_pieces, "ids", "n_best", "round_trip")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's n-best segmentations and check that its ids decode to the text."""
    return tokenize_documents(
        repartition_if_small(_read_table(spark, data_dir, "documents"))
    )
