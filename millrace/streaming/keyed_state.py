"""Apply a user-defined stateful rule to a keyed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.operators.keyed_state import (
    select_emitted_rows,
    select_remaining_states,
    run_rule,
)
from millrace.operators.rules import KeyedRule
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.stateful import stateful_job


def keyed_rule_job(
    records: DataFrame,
    key: str,
    rule: KeyedRule,
    output: str,
    checkpoint: str,
    initial_state: DataFrame | None = None,
) -> BatchwiseJob:
    """Append rows emitted by ``rule`` to ``output`` with ``seq`` and key, and evict cleared keys.

    A new job starts from ``initial_state``, in the format returned by ``stateful.read_state``.
    """

    def process_batch(
        batch: MicroBatch, batch_df: DataFrame, state_df: DataFrame
    ) -> DataFrame:
        results = batch.cache(run_rule(batch_df, key, rule, state_df))
        batch.meanwhile(batch.emit, select_emitted_rows(results, key), output)
        return select_remaining_states(results, key)

    return stateful_job(
        records,
        key,
        rule.state_schema,
        process_batch,
        checkpoint,
        outputs=[output],
        saved=initial_state,
    )
