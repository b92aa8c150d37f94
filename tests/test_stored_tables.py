"""Tests for upserts and the jobs that incrementally update stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.jobs.late_repair import PublishedCounts
from millrace.jobs.word_count import WordCountStore
from millrace.operators.watermarks import bounded
from millrace.sinks.keyed_table import DELETED_COL, KeyedTable
from millrace.sources.tables import SCHEMAS
from millrace.streaming.latest_totals import word_totals_job
from tests.support import (
    EVENTS_SCHEMA,
    StreamInputDir,
    from_epoch_ms,
    to_multiset,
    delete_last_commit,
    numbered,
    table,
)


def test_upsert_inserts_updates_and_deletes_across_compactions(spark, output):
    keyed_table = KeyedTable(spark, output, ["key"], compact_every=2)
    change_batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", None), ("c", 2)],
        [("b", 0), (None, 3)],
        [("c", 0), ("b", 4)],
    ]
    for version, rows in enumerate(change_batches):
        changes_df = table(spark, rows, "key string, value int")
        keyed_table.upsert(
            changes_df.withColumn(DELETED_COL, F.col("value") == 0), version
        )
    keyed_table.upsert(table(spark, [("a", 99)], "key string, value int"), version=3)

    assert to_multiset(keyed_table.read()) == to_multiset(
        [("a", None), ("b", 4), (None, 3)]
    )
    assert to_multiset(keyed_table.read(version=1)) == to_multiset(
        [("a", None), ("b", 1), ("c", 2), (None, 1)]
    )
    scanned_dirs = {
        Path(file).parent.parts[-2:] for file in keyed_table.read().inputFiles()
    }
    assert scanned_dirs == {("snapshots", "2"), ("changes", "3")}


def test_stream_upserts_only_changed_words_exactly_once(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, "seq bigint, line string")
    totals = KeyedTable(spark, output, ["word"])
    job = word_totals_job(input_dir.stream, totals, checkpoint)
    input_dir.feed(job, [(1, "a b a")], [(2, "b")])
    delete_last_commit(checkpoint)
    input_dir.feed(job, [(3, "b c")])
    assert to_multiset(totals.changed_rows(1)) == to_multiset([("b", 2, 2)])
    assert to_multiset(totals.read()) == to_multiset(
        [("a", 2, 1), ("b", 3, 3), ("c", 1, 3)]
    )


def load(spark, *file_versions):
    rows = [
        (file_id, "f", name, from_epoch_ms(time_ms), body)
        for file_id, name, time_ms, body in file_versions
    ]
    return table(spark, rows, SCHEMAS["text_files"])


def test_word_count_store_counts_only_latest_file_versions(spark, output):
    store = WordCountStore(spark, output)
    store.merge(
        load(spark, (1, "x", 5, "a a b"), (1, "x", 5, "a a b"), (2, "y", 5, "b c"))
    )
    assert to_multiset(store.totals.read()) == to_multiset(
        [("a", 2), ("b", 2), ("c", 1)]
    )

    second_load_df = load(
        spark, (3, "x", 5, None), (9, "y", 4, "stale"), (4, "z", 6, "c")
    )
    store.merge(second_load_df)
    store.merge(second_load_df)
    assert to_multiset(store.totals.read()) == to_multiset([("b", 1), ("c", 2)])
    assert to_multiset(
        store.files.read().select("file_name", "file_id")
    ) == to_multiset(zip("xyz", (3, 2, 4)))
    assert to_multiset(store.files.changed_rows(1).select("file_name")) == to_multiset(
        [("x",), ("z",)]
    )
    assert store.files.changed_rows(2).isEmpty()


def test_next_merge_recovers_from_partial_failure(spark, output, monkeypatch):
    def failing_upsert(*_):
        raise OSError("storage is unavailable")

    failing_store = WordCountStore(spark, output)
    monkeypatch.setattr(failing_store.totals, "upsert", failing_upsert)
    with pytest.raises(OSError):
        failing_store.merge(load(spark, (1, "x", 1, "a b"), (2, "y", 1, "b")))

    store = WordCountStore(spark, output)
    store.merge(load(spark, (3, "x", 2, "c")))
    assert to_multiset(store.totals.read()) == to_multiset([("b", 1), ("c", 1)])


def test_late_event_upsert_is_idempotent(spark, output):
    events_df = table(
        spark,
        numbered([(1, "a"), (2, "c"), (13, "a"), (2, "a"), (3, "b")]),
        EVENTS_SCHEMA,
    )
    published = PublishedCounts(spark, output)
    published.publish(events_df, 10, bounded(3))
    assert to_multiset(published.counts.read()) == to_multiset(
        [(0, "a", 1, 1), (0, "c", 1, 1)]
    )

    published.merge_late_events()
    published.merge_late_events()
    assert to_multiset(published.counts.read()) == to_multiset(
        [(0, "a", 1, 2), (0, "b", 0, 1), (0, "c", 1, 1)]
    )
    assert published.counts.changed_rows(2).isEmpty()


def test_prune_retains_required_versions_and_versions_from_other_runs(spark, output):
    def list_version_dirs():
        return {"/".join(path.parts[-2:]) for path in Path(output).glob("*/*")}

    KeyedTable(spark, output, ["id"]).upsert(spark.range(1), version=0)
    keyed_table = KeyedTable(spark, output, ["id"])
    keyed_table.upsert(spark.range(2), version=1)
    keyed_table.replace(spark.range(5, 6), version=2)
    keyed_table.prune(oldest=1)
    assert list_version_dirs() == {"changes/0", "changes/1", "snapshots/2"}
    keyed_table.prune(oldest=2)
    assert list_version_dirs() == {"changes/0", "snapshots/2"}
    assert to_multiset(keyed_table.read()) == to_multiset([(5,)])
