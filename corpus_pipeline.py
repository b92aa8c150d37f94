"""Pipeline that turns raw documents into a tokenized training mix.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``. Its result is written as Parquet and read back as the
next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages but
the last preserve the input columns. See each operator for how it handles edge cases.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.language_id import drop_unidentified, train_language_profiles
from millrace.llm.layout import materialize
from millrace.llm.mixing import select_mixed_documents
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.queries import standard_mix, tokenize_documents
from millrace.operators.partitioning import repartition_if_small
from millrace.session import build_session
from millrace.storage import new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on labelled documents and drop documents that clearly match none."""
    docs = repartition_if_small(docs)
    return drop_unidentified(docs, train_language_profiles(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest (the first on ties)."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their ``doc_id``."""
    return select_mixed_documents(standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix and check that the tokens decode to the original text."""
    return tokenize_documents(repartition_if_small(docs))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, working in the shared scratch folder."""
    return write_stages(spark, sf_dir, new_scratch_path(spark, "corpus"))


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's result to a new ``<output>/<stage>`` directory and return the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder that gets one table per stage")
    args = parser.parse_args(argv)
    write_stages(build_session("corpus pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
