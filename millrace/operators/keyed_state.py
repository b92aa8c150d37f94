"""Apply a user-defined stateful rule to each key's records in ``seq`` order.

Spark shuffles and sorts the records; tasks stream through them. Hot keys are split into blocks
that run in parallel, but each block needs the previous block's end state as its start state.

If the rule defines a ``shortcut``, start states are computed from per-block summaries. Other rules
are opaque, but most no longer depend on earlier records once they clear their state. Their blocks
run speculatively from predicted start states, and mispredicted blocks are retried. Both strategies
give exact results, including errors: if speculation does not converge, the key's remaining records
are processed sequentially from its last verified state, in constant memory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.nulls import require_non_null
from millrace.operators.aggregate import drop_null_rows
from millrace.operators.partitioning import BLOCK, LAST_BLOCK, split_hot_keys
from millrace.operators.rule_tasks import (
    OUTPUT_COL,
    STATE_COL,
    SUMMARY_COL,
    TRIAL_COL,
    find_starts,
    run_blocks,
    summarize_blocks,
    try_blocks,
)
from millrace.operators.rules import KeyedRule
from millrace.storage import pin

log = logging.getLogger(__name__)

# Keep retrying while each pass halves the number of mispredicted blocks or leaves at most this
# fraction of all blocks mispredicted.
_MISPREDICTION_THRESHOLD = 1 / 16
_MAX_SPECULATIVE_PASSES = 16


def keyed_flat_map(records: DataFrame, key: str, rule: KeyedRule) -> DataFrame:
    """Apply ``rule`` and return the ``seq``, key and output columns of every emitted row."""
    return select_emitted_rows(run_rule(records, key, rule), key)


def run_rule(
    records: DataFrame, key: str, rule: KeyedRule, states: DataFrame | None = None
) -> DataFrame:
    """Apply ``rule`` to each key's records, starting from ``states`` if provided.

    Records with a null key or input are skipped. Use ``select_emitted_rows`` and
    ``select_remaining_states`` to extract the output rows and final states from the result.
    """
    null_state = F.lit(None).cast(StructType.fromDDL(rule.state_schema))
    input_cols = [
        F.col(name).alias(f"_input_{index}") for index, name in enumerate(rule.inputs)
    ]
    input_df = drop_null_rows(records, key, *rule.inputs).select(
        key,
        require_non_null("seq").alias("seq"),
        null_state.alias(STATE_COL),
        *input_cols,
    )
    if states is not None:
        # State rows have a null seq, so they sort before the key's records.
        state_df = states.select(
            key, F.struct(*states.drop(key).columns).alias(STATE_COL)
        )
        input_df = input_df.unionByName(state_df, allowMissingColumns=True)

    single_block_cols = {BLOCK: F.lit(0), LAST_BLOCK: F.lit(0)}
    split_df = split_hot_keys(input_df, [key], F.col("seq"))
    if split_df is None:
        return _apply(
            run_blocks,
            _repartition_and_sort(input_df.withColumns(single_block_cols), key),
            key,
            rule,
        )
    is_hot = F.col(LAST_BLOCK) > 0
    cold_df = _repartition_and_sort(
        split_df.where(~is_hot).withColumns(single_block_cols), key
    )
    run_hot_keys = (
        _run_speculatively if rule.shortcut is None else _run_with_block_summaries
    )
    # Set the partition count explicitly, or AQE would coalesce blocks that compress well.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_results = run_hot_keys(
        split_df.where(is_hot).repartition(num_partitions, key, BLOCK), key, rule
    )
    return _apply(run_blocks, cold_df, key, rule).unionByName(hot_results)


def select_emitted_rows(results: DataFrame, key: str) -> DataFrame:
    return results.where(F.col(OUTPUT_COL).isNotNull()).select(
        "seq", key, f"{OUTPUT_COL}.*"
    )


def select_remaining_states(results: DataFrame, key: str) -> DataFrame:
    """Return the key and final state columns for each key whose state has not been cleared."""
    is_final = F.col(STATE_COL).isNotNull() & (F.col(BLOCK) == F.col(LAST_BLOCK))
    return results.where(is_final).select(key, f"{STATE_COL}.*")


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key, BLOCK).sortWithinPartitions(key, BLOCK, "seq")


def _apply(
    task: Callable, sorted_df: DataFrame, key: str, rule: KeyedRule
) -> DataFrame:
    id_cols = [key, BLOCK, LAST_BLOCK, "seq"]
    state_schema = StructType.fromDDL(rule.state_schema)
    schema = (
        sorted_df.select(*id_cols)
        .schema.toNullable()
        .add(OUTPUT_COL, StructType.fromDDL(rule.output_schema))
        .add(STATE_COL, state_schema)
        .add(
            TRIAL_COL, StructType().add("start", state_schema).add("failed", "boolean")
        )
        .add(SUMMARY_COL, "binary")
    )
    map_func = partial(task, rule=rule, schema=to_arrow_schema(schema))
    return sorted_df.select(*id_cols, *sorted_df.drop(*id_cols).columns).mapInArrow(
        map_func, schema
    )


def _run_with_block_summaries(dealt: DataFrame, key: str, rule: KeyedRule) -> DataFrame:
    """Compute start states from block summaries, then run each block from its start state.

    Both passes read the same shuffle output. There is one summary and one start state per block,
    so their count is bounded by ``MAX_BLOCKS``.
    """
    summaries = _apply(
        summarize_blocks, dealt.sortWithinPartitions(key, BLOCK, "seq"), key, rule
    )
    sorted_summaries = summaries.repartition(key).sortWithinPartitions(key, BLOCK)
    join_keys = [key, BLOCK, "seq"]
    start_state = F.col(STATE_COL).alias("_start")
    start_states = _apply(find_starts, sorted_summaries, key, rule).select(
        *join_keys, start_state
    )
    initialized_df = (
        dealt.join(F.broadcast(start_states), join_keys, "left")
        .withColumn(STATE_COL, F.coalesce(STATE_COL, "_start"))
        .drop("_start")
    )
    return _apply(
        run_blocks, initialized_df.sortWithinPartitions(key, BLOCK, "seq"), key, rule
    )


def _run_speculatively(dealt: DataFrame, key: str, rule: KeyedRule) -> DataFrame:
    """Run all blocks speculatively from a cleared state, then retry the mispredicted ones.

    Each retry starts from the previous block's end state. All passes read the same sorted copy.
    The broadcast tables have at most one row per block, so they are bounded by ``MAX_BLOCKS``.
    """
    sorted_df = pin(dealt.sortWithinPartitions(key, BLOCK, "seq"))
    results = pin(_apply(try_blocks, sorted_df, key, rule))
    prev_mispredicted = None
    for attempt in range(1, _MAX_SPECULATIVE_PASSES + 1):
        block_status = pin(_validate_block_states(results, key))
        num_blocks, num_mispredicted, num_failed = block_status.agg(
            F.count("*"), F.count_if("_wrong"), F.count_if("_failed")
        ).first()
        stalled = prev_mispredicted is not None and num_mispredicted > max(
            prev_mispredicted / 2, _MISPREDICTION_THRESHOLD * num_blocks
        )
        if not num_mispredicted or stalled or attempt == _MAX_SPECULATIVE_PASSES:
            break
        retry_blocks = F.broadcast(block_status.where("_wrong"))
        prev_mispredicted = num_mispredicted
        retry_results = pin(
            _apply(
                try_blocks,
                _reset_start_states(sorted_df.join(retry_blocks, [key, BLOCK])),
                key,
                rule,
            )
        )
        results = results.join(retry_blocks, [key, BLOCK], "left_anti").unionByName(
            retry_results
        )
    return (
        _finish_sequentially(sorted_df, results, block_status, key, rule)
        if num_mispredicted or num_failed
        else results
    )


def _validate_block_states(results: DataFrame, key: str) -> DataFrame:
    """Return each block's expected start state (``_start``) and validation flags.

    ``_wrong`` marks a mispredicted start state, and ``_failed`` marks a failed run.
    """
    trial = F.col(TRIAL_COL)
    key_window = Window.partitionBy(key).orderBy(BLOCK)
    block_states = (
        results.where(F.col(OUTPUT_COL).isNull())
        .repartition(key)
        .groupBy(key, BLOCK)
        .agg(
            F.max(F.when(trial.isNotNull(), F.col("seq"))).alias("_first_seq"),
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in (STATE_COL, TRIAL_COL)
            ),
        )
    )
    prev_succeeded = ~F.lag(trial["failed"]).over(key_window)
    expected_start = F.when(
        prev_succeeded, F.lag(STATE_COL).over(key_window)
    ).otherwise(trial["start"])
    return block_states.select(
        key,
        BLOCK,
        "_first_seq",
        expected_start.alias("_start"),
        (~expected_start.eqNullSafe(trial["start"])).alias("_wrong"),
        trial["failed"].alias("_failed"),
    )


def _reset_start_states(df: DataFrame) -> DataFrame:
    is_first = F.col("seq").eqNullSafe(F.col("_first_seq"))
    validation_cols = ["_first_seq", "_start", "_wrong", "_failed", "_unproven"]
    return df.withColumn(STATE_COL, F.when(is_first, F.col("_start"))).drop(
        *validation_cols
    )


def _finish_sequentially(
    sorted_df: DataFrame,
    results: DataFrame,
    block_status: DataFrame,
    key: str,
    rule: KeyedRule,
) -> DataFrame:
    """Keep each key's results before its first unverified block and rerun the rest as one block."""
    log.warning(
        "the rule's guessed states do not settle: finishing some hot keys sequentially"
    )
    first_unverified = F.min_by(
        F.struct(F.col(BLOCK).alias("_unproven"), "_first_seq", "_start"), BLOCK
    )
    restart_points = (
        block_status.where("_wrong OR _failed")
        .groupBy(key)
        .agg(first_unverified.alias("_doubt"))
    )
    restart_points = F.broadcast(restart_points.select(key, "_doubt.*"))
    is_verified = F.coalesce(F.col(BLOCK) < F.col("_unproven"), F.lit(True))
    verified_results = (
        results.join(restart_points, key, "left")
        .where(is_verified)
        .select(*results.columns)
    )
    remaining_df = _reset_start_states(
        sorted_df.join(restart_points, key).where(~is_verified)
    )
    merged_df = _repartition_and_sort(
        remaining_df.withColumn(BLOCK, F.col(LAST_BLOCK)), key
    )
    return verified_results.unionByName(_apply(run_blocks, merged_df, key, rule))
