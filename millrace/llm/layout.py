"""Join and filter helpers that avoid shuffling document text and mitigate key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.partitioning import fits_broadcast, null_safe_join
from millrace.session import BROADCAST_ROWS_CONF, get_tuning_value
from millrace.storage import pin, new_scratch_path

# Keys with more rows than this are salted. Only the largest keys can cause significant skew.
_ROWS_PER_SALT = 256
_SALTED_KEYS = 16_384


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table in shared storage and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning downstream.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def deduplicate_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Conflicting rows are resolved by content hash, so the result is deterministic.
    """
    rows_with_id = rows.filter(F.col(id_col).isNotNull())
    id_counts = rows_with_id.groupBy(F.col(id_col).alias("id")).count()
    duplicate_ids = id_counts.filter(F.col("count") > 1).select(
        F.col("id").alias(id_col)
    )
    if duplicate_ids.count() == 0:
        return rows_with_id
    deduplicated = (
        rows_with_id.join(duplicate_ids, id_col, "left_semi")
        .select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
        .groupBy("id")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return exclude_ids(rows_with_id, duplicate_ids, id_col).unionByName(
        deduplicated.select("row.*")
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per document with its ``doc_id`` and non-null ``text``."""
    return deduplicate_by_id(docs, id_col).select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def exclude_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Drop rows whose id is in ``ids``. Shuffles only if ``ids`` is too large to broadcast."""
    excluded_ids = ids.select(F.col(id_col).alias("unwanted_id"))
    if fits_broadcast(rows.sparkSession, excluded_ids.count()):
        excluded_ids = F.broadcast(excluded_ids)
    return rows.join(
        excluded_ids, F.col(id_col) == excluded_ids["unwanted_id"], "left_anti"
    )


def maybe_among(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Return all rows whose id is in ``ids``, plus false positives, without shuffling ``rows``.

    The ids are hashed into a bitmap (a single-hash Bloom filter) whose word count is capped at the
    broadcast row limit. More ids only raise the false positive rate.
    """
    max_words = max(1, get_tuning_value(rows.sparkSession, BROADCAST_ROWS_CONF))
    id_hash = F.xxhash64(id_col)
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(max_words))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = ids.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def join_groups(
    members: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows with a ``doc_id`` to a pinned groups table whose ``count`` is the group size.

    The groups table grows with the corpus, so it is never broadcast; large groups are salted.
    """
    return join_lookup(
        members, groups, key, spread_by="doc_id", how=how, key_counts=groups
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    fact_count: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup``, which has one row per ``key``.

    The lookup is broadcast if ``fact_count``, its size in narrow rows, is given and small enough.
    Otherwise hot keys are salted by the ``spread_by`` column, replicating only their lookup rows.
    Pass ``key_counts`` (columns ``key`` and ``count``) to avoid scanning ``rows`` for hot keys.
    """
    spark = rows.sparkSession
    if fact_count is not None and fits_broadcast(spark, fact_count):
        return null_safe_join(rows, F.broadcast(lookup), [key], how)

    key_counts = rows.groupBy(key).count() if key_counts is None else key_counts
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_salts = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(4 * n_partitions)
    )
    hot_keys = pin(
        key_counts.filter(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(_SALTED_KEYS)
        .select(F.xxhash64(key).alias("_hot_key"), target_salts.alias("_salts"))
        .groupBy("_hot_key")
        .agg(F.max("_salts").alias("_salts"))
    )
    if hot_keys.isEmpty():
        return null_safe_join(rows, lookup.hint("merge"), [key], how)

    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.xxhash64(key) == F.col("_hot_key"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return null_safe_join(
        salted_rows, salted_lookup.hint("merge"), [key, "_salt"], how
    ).drop("_salt")
