"""Tests that jobs recover when executor loss drops all cached blocks and shuffle output."""

from __future__ import annotations

import pytest

from millrace.plans import event_streams, event_time, state, state_streams
from millrace.storage import HadoopFileSystem
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    tracker = spark_env.mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(event_time.late_events, event_time.LATE_EVENTS_SQL, id="firing"),
        pytest.param(
            state.keyed_state_flat_map, state.KEYED_STATE_FLAT_MAP_SQL, id="rule"
        ),
        pytest.param(
            state_streams.stream_running_sum, state.RUNNING_SUM_SQL, id="state store"
        ),
        pytest.param(
            event_streams.stream_window_sums,
            event_streams.STREAM_WINDOW_SUMS_SQL,
            id="carried",
        ),
    ],
)
def test_executor_loss_before_each_write_does_not_affect_results(
    crowded, tmp_path, monkeypatch, query, sql
):
    original_publish = HadoopFileSystem.publish

    def publish_after_executor_loss(*args):
        simulate_executor_loss(crowded)
        original_publish(*args)

    monkeypatch.setattr(HadoopFileSystem, "publish", publish_after_executor_loss)
    data_dir = write_tables(tmp_path, generate_edge_case_tables())
    result_df = query(crowded, str(data_dir))
    simulate_executor_loss(crowded)
    assert_matches_sql(result_df.toArrow(), sql, data_dir)
