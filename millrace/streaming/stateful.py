"""Streaming jobs that keep keyed state in Spark's state store and update it with DataFrame logic.

A stateful operator receives all rows for a key in a single task, unordered, so input records
bypass it. The operator only looks up the batch's keys and emits their state alongside the records.
The update function can then handle skewed keys as in a batch job, and the updated state is fed
back for the next micro-batch to persist.

Keys are hashed into small *shards*, because one Python call costs as much as reading a few
thousand keys. A batch reads only the shards that contain its keys. The shard count is fixed on the
first run, so size ``STATE_SHARDS_CONF`` for the expected key cardinality: with too few shards,
every batch reads all of them. State is serialized as JSON to avoid pandas type coercion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from millrace.session import STATE_SHARDS_CONF, get_tuning_value
from millrace.streaming.checkpoint import BACKFILL_BATCH_ID, Checkpoint
from millrace.streaming.feedback import FeedbackChannel
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch

STATE_COL = "_held"
_REQUEST_SCHEMA = "key string, entry string"
# Sentinel entry values that request a lookup or a delete instead of an upsert.
_LOOK_UP, _CLEAR = "?", "-"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def stateful_job(
    records: DataFrame,
    key: str,
    state_schema: str,
    update_state: Callable[[MicroBatch, DataFrame, DataFrame], DataFrame],
    checkpoint: str,
    *,
    outputs: Sequence[str],
    settings: Mapping[str, Any] | None = None,
    saved: DataFrame | None = None,
    every_batch: bool = False,
) -> BatchwiseJob:
    """Build a job that calls ``update_state(batch, records, state_df)`` for each micro-batch.

    ``state_df`` holds the state of the batch's keys: the key plus the ``state_schema`` columns.
    ``update_state`` returns the new state for those keys; any key it omits is deleted. A new job
    uses ``saved`` as its initial state. After the first batch, batches without records are skipped
    unless ``every_batch`` is set, which is needed to carry other state from batch to batch.

    Both DataFrames are subsets of ``batch.rows``, where the ``STATE_COL`` struct is set for state
    rows and null for records. Reading ``batch.rows`` instead of unioning the two saves a scan.
    """
    spark = records.sparkSession
    schema = StructType(
        [records.schema[key], *StructType.fromDDL(state_schema)]
    ).toNullable()
    ckpt = Checkpoint(spark, checkpoint)
    feedback = FeedbackChannel(spark, checkpoint, _REQUEST_SCHEMA)
    key_json = _serialize_json(key).alias("key")
    entry_json = _serialize_json(*schema.names).alias("entry")
    if saved is not None and ckpt.is_new:
        feedback.send(saved.select(key_json, entry_json), BACKFILL_BATCH_ID)

    def process_batch(batch: MicroBatch) -> None:
        has_records = batch.tallies["records"] > 0
        if not (has_records or batch.is_first or every_batch):
            return
        state_df = batch.rows.where(~is_record).select(f"{STATE_COL}.*")
        new_state_df = update_state(
            batch, batch.rows.where(is_record).drop(STATE_COL), state_df
        )
        if has_records:
            deletes_df = state_df.select(key_json, F.lit(_CLEAR).alias("entry"))
            # JSON entries start with "{", which sorts after _CLEAR, so max() prefers the upsert.
            changes_df = (
                deletes_df.union(new_state_df.select(key_json, entry_json))
                .groupBy("key")
                .agg(F.max("entry"))
            )
            feedback.send(changes_df.toDF("key", "entry"), batch.number)

    is_record = F.col(STATE_COL).isNull()
    state_json_df = _process_state_requests(
        _build_lookup_requests(records.select(key_json)).union(feedback.follow()),
        _get_num_shards(spark, ckpt),
    )
    # Deserialize before the batch is cached so each entry is parsed once, not on every scan.
    parsed_state_df = _deserialize_json(state_json_df, STATE_COL, schema).select(
        F.struct(*schema.names).alias(STATE_COL)
    )
    return BatchwiseJob(
        records.unionByName(parsed_state_df, allowMissingColumns=True),
        checkpoint,
        process_batch,
        outputs=outputs,
        settings={"state": schema.toDDL(), **(settings or {})},
        order=F.col("seq"),
        tallies={"records": is_record},
        cached=True,
        feeds_itself=True,
    )


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the state that a stopped ``stateful_job`` would resume from."""
    ckpt = Checkpoint(spark, checkpoint)
    last_batch_id = ckpt.last_batch()
    shards_df = (
        spark.read.format("statestore")
        .option("batchId", last_batch_id)
        .load(checkpoint)
    )
    entries_df = shards_df.select(
        F.explode("value.groupState.entries").alias("key", "entry")
    )
    if (
        pending_df := FeedbackChannel(spark, checkpoint, _REQUEST_SCHEMA).sent_by(
            last_batch_id
        )
    ) is not None:
        upserts_df = pending_df.where(F.col("entry") != _CLEAR)
        entries_df = entries_df.join(pending_df, "key", "left_anti").union(upserts_df)
    return _deserialize_json(entries_df, "entry", ckpt.read_settings()["state"])


def _serialize_json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def _deserialize_json(
    df: DataFrame, column: str, schema: StructType | str
) -> DataFrame:
    return df.select(F.inline(F.array(F.from_json(column, schema, _JSON_OPTIONS))))


def _get_num_shards(spark: SparkSession, checkpoint: Checkpoint) -> int:
    """Return the shard count, which is fixed on the first run like the shuffle partition count."""
    configured_shards = int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) * get_tuning_value(spark, STATE_SHARDS_CONF)
    path = f"{checkpoint.folder}/carried/shards.json"
    checkpoint.files.publish_json(path, configured_shards)
    return checkpoint.files.read_json(path)


def _build_lookup_requests(keys_df: DataFrame) -> DataFrame:
    """Build lookup requests, deduplicated per Arrow batch so hot keys do not skew the shuffle."""

    def deduplicate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": batch["key"].unique()})

    return keys_df.mapInArrow(deduplicate_keys, "key string").withColumn(
        "entry", F.lit(_LOOK_UP)
    )


def _process_state_requests(requests_df: DataFrame, num_shards: int) -> DataFrame:
    """Apply the previous batch's upserts and deletes, then serve this batch's lookups."""

    def process_shard(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        entries = state.get[0] if state.exists else {}
        lookup_keys = set()
        changed = False
        for pdf in pdfs:
            keys = pdf["key"].to_numpy()
            values = pdf["entry"].to_numpy()
            is_lookup = values == _LOOK_UP
            lookup_keys.update(keys[is_lookup])
            entries.update(zip(keys[~is_lookup], values[~is_lookup]))
            for key in keys[values == _CLEAR]:
                del entries[key]
            changed |= not is_lookup.all()
        if not entries:
            state.remove()
        elif changed:
            state.update((entries,))
        if matched_entries := [entries[key] for key in lookup_keys & entries.keys()]:
            yield pd.DataFrame({STATE_COL: matched_entries})

    sharded_df = requests_df.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(num_shards))
    )
    return sharded_df.groupBy("shard").applyInPandasWithState(
        process_shard,
        f"{STATE_COL} string",
        "entries map<string, string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
