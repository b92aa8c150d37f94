"""Synthetic text and edge-case rows that every document operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_to_tuples, to_arrow_table, to_multiset, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ki"],
    "bb": ["str", "ön", "ach", "zü", "ber", "eit"],
    "cc": ["до", "ра", "ми", "жу", "ле", "ны"],
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"id row count size token label content length kept keep_id score group root node".split(),
    *"document weight rate lot vector layout nodes scan encoded unwanted_id _salt _word".split(),
    "a.b",
]


def words(seed: int, num_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(seed, num_words, lang))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 ... !!",
    "x",
    "\x00 nul \u00a0 \u3000 😀 e\u0301 ▁ İ ß",
    "y" * 30_000,
    generate_text(99, 250_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit("clash").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and the conflicting columns added."""
    return with_conflicting_columns(
        table(spark, enumerate(texts), "doc_id bigint, text string")
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[tuple], schema: str
) -> str:
    pq.write_table(to_arrow_table(rows, schema), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str | Path, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = pa.table(connection.sql(sql))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(arrow_to_tuples(actual)) == to_multiset(
        arrow_to_tuples(expected)
    )
