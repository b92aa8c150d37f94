"""Full and incremental word counts over text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import Tokenizer, normalized_words
from millrace.operators.partitioning import Lookup
from millrace.operators.words import count_words, split_lines, explode_words
from millrace.sinks.keyed_table import DELETED_COL, KeyedTable
from millrace.sinks.text import format_as_lines, write_lines
from millrace.sources.files import read_lines
from millrace.sources.tables import SCHEMAS
from millrace.storage import HadoopFileSystem, pin

_FILE = ["folder", "file_name"]
_ACCEPTED_SCHEMA = (
    f"{SCHEMAS['text_files']}, replaces struct<file_id: bigint, load: int>, load int"
)


def count_words_in_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    tokenizer: Tokenizer = normalized_words,
) -> None:
    """Count the words in the text files under ``folder`` and write ``(word,total)`` lines."""
    write_lines(
        format_as_lines(count_words(read_lines(spark, folder), tokenizer)), output
    )


class WordCountStore:
    """Incrementally maintained word ``totals`` over the latest version of each file.

    ``files`` tracks which version of each file is counted and which load it came from. New versions
    are first persisted with their text, so their counts can be subtracted when they are replaced.
    Both tables are derived from that copy, which lets the next merge complete a failed one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.files = KeyedTable(spark, f"{folder}/files", _FILE)
        self.totals = KeyedTable(spark, f"{folder}/totals", ["word"])
        self._spark = spark
        self._storage = HadoopFileSystem(spark, folder)
        self._accepted = f"{folder}/accepted"

    def merge(self, load_df: DataFrame) -> None:
        """Merge file versions, keeping the latest by ``modified_at``, then highest ``file_id``.

        Only the versions that the load adds or replaces are tokenized.
        """
        load_id = self._storage.last_number(self._accepted, "load=") + 1
        if self.totals.next_version() < load_id:
            self._apply(load_id - 1)
        accepted = _load_file_contents(
            pin(self._newer_versions(load_df, is_first=load_id == 0)), load_df
        )
        self._storage.publish(
            f"{self._accepted}/load={load_id}", accepted.write.parquet
        )
        self._apply(load_id)

    def _newer_versions(self, load_df: DataFrame, is_first: bool) -> DataFrame:
        """Return each file's latest incoming version, if newer than the one it ``replaces``."""
        version_cols = ["modified_at", "file_id"]
        versions = load_df.groupBy(*_FILE, *version_cols).agg(
            F.count("*").alias("listings")
        )
        latest = F.max(F.struct(*version_cols, "listings")).alias("latest")
        incoming = versions.groupBy(*_FILE).agg(latest).select(*_FILE, "latest.*")
        if is_first:
            return incoming.select("file_id", "listings")
        existing = self.files.read().select(
            *_FILE,
            F.struct(*version_cols).alias("counted"),
            F.struct("file_id", "load").alias("replaces"),
        )
        return (
            incoming.join(existing, _FILE, "left")
            .filter(
                F.col("counted").isNull() | (F.struct(*version_cols) > F.col("counted"))
            )
            .select("file_id", "listings", "replaces")
        )

    def _apply(self, load_id: int) -> None:
        accepted = self._spark.read.schema(_ACCEPTED_SCHEMA).parquet(self._accepted)
        added = accepted.filter(F.col("load") == load_id)
        self.files.upsert(
            added.select(*_FILE, "modified_at", "file_id", "load"), load_id
        )

        deltas = _compute_word_deltas(added, accepted)
        if load_id == 0:
            totals = deltas.withColumnRenamed("change", "total")
        else:
            totals = deltas.join(self.totals.read(load_id - 1), "word", "left").select(
                "word", (F.zeroifnull("total") + F.col("change")).alias("total")
            )
        self.totals.upsert(totals.withColumn(DELETED_COL, F.col("total") == 0), load_id)


def _load_file_contents(versions: DataFrame, load_df: DataFrame) -> DataFrame:
    """Return the distinct rows for ``versions``. Deduplication shuffles only repeated versions."""
    rows = Lookup(versions, ["file_id"], versions.count()).join_to(
        load_df, "file_id", how="inner"
    )
    is_duplicate = F.col("listings") > 1
    return (
        rows.filter(~is_duplicate)
        .unionByName(rows.filter(is_duplicate).distinct())
        .drop("listings")
    )


def _compute_word_deltas(added: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each word's non-zero ``change``: its count in added versions minus replaced versions.

    The scan of ``accepted`` is pruned to the loads and id range that contain replaced versions.
    """
    texts = added.select("body", F.lit(1).alias("sign"))
    replaced_keys = added.select("replaces.*").dropna()
    num_replaced, load_ids, min_id, max_id = replaced_keys.agg(
        F.count("*"), F.collect_set("load"), F.min("file_id"), F.max("file_id")
    ).first()
    if num_replaced:
        candidates = accepted.filter(
            F.col("load").isin(load_ids) & F.col("file_id").between(min_id, max_id)
        )
        replaced = Lookup(replaced_keys, ["file_id", "load"], num_replaced).join_to(
            candidates, "file_id", "left_semi"
        )
        texts = texts.unionByName(replaced.select("body", F.lit(-1).alias("sign")))
    return (
        explode_words(split_lines(texts, "body", keep=["sign"]), keep=["sign"])
        .groupBy("word")
        .agg(F.sum("sign").alias("change"))
        .filter(F.col("change") != 0)
    )
