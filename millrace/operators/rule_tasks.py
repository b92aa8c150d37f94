"""Executor-side functions that apply a rule to records sorted by block and ``seq``.

Input rows have three block identifier columns, ``seq``, ``STATE_COL`` and the rule's inputs. A
block starts from the state on its first row; a row with a null ``seq`` carries only that state.
Result rows have the same first four columns and populate one of ``OUTPUT_COL``, ``STATE_COL``,
``TRIAL_COL`` and ``SUMMARY_COL``.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from millrace.operators.rules import KeyedRule, State

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_COL = "_state"
OUTPUT_COL = "_output"
TRIAL_COL = "_trial"
SUMMARY_COL = "_summary"


def run_blocks(
    batches: Iterable[pa.RecordBatch], rule: KeyedRule, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply ``rule`` to each block, carrying only the last block's state between batches."""
    step_batch = rule.step_batch or rule.step_each
    last_row, last_state = None, None
    for batch in batches:
        bounds = _find_block_boundaries(batch)
        first_rows = batch.take(bounds[:-1])
        states = _extract_states(first_rows)
        if last_row is not None and _get_block_key(last_row) == _get_block_key(batch):
            states[0] = last_state
        elif last_row is not None:
            yield _build_state_batch(last_row, [last_state], schema)

        is_record = batch["seq"].is_valid().to_numpy(zero_copy_only=False)
        records = batch.filter(is_record)
        record_bounds = np.append(0, is_record.cumsum())[bounds]
        emit_indices, outputs, states = step_batch(
            states, record_bounds, *records.columns[5:]
        )
        if len(emit_indices):
            fields = list(schema.field(OUTPUT_COL).type)
            columns = [
                pa.array(values, field.type) for values, field in zip(outputs, fields)
            ]
            output_array = pa.StructArray.from_arrays(columns, fields=fields)
            yield _build_result_batch(
                records.take(emit_indices), OUTPUT_COL, output_array, schema
            )
        yield _build_state_batch(first_rows[:-1], states[:-1], schema)
        last_row, last_state = first_rows[-1:], states[-1]
    if last_row is not None:
        yield _build_state_batch(last_row, [last_state], schema)


def try_blocks(
    batches: Iterable[pa.RecordBatch], rule: KeyedRule, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Call ``run_blocks`` speculatively, reporting each block's start state and failure status."""
    for first_row, block in _iter_blocks(batches):
        failed = False
        try:
            yield from run_blocks(block, rule, schema)
        except Exception:
            # The predicted state may be unreachable for this key. A real error recurs on the rerun.
            failed = True
        report = pa.StructArray.from_arrays(
            [first_row[STATE_COL], pa.array([failed])],
            fields=list(schema.field(TRIAL_COL).type),
        )
        yield _build_result_batch(first_row, TRIAL_COL, report, schema)


def summarize_blocks(
    batches: Iterable[pa.RecordBatch], rule: KeyedRule, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Summarize each block with the rule's ``shortcut``.

    A key's first block has a known start state, so it yields its final state instead.
    """
    for first_row, block in _iter_blocks(batches):
        if _get_block_key(first_row)[1] == 0:
            for results in run_blocks(block, rule, schema):
                yield results.filter(results[STATE_COL].is_valid())
        else:
            summary = rule.shortcut.summarize(batch.columns[5:] for batch in block)
            yield _build_result_batch(
                first_row, SUMMARY_COL, pa.array([pickle.dumps(summary)]), schema
            )


def find_starts(
    batches: Iterable[pa.RecordBatch], rule: KeyedRule, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute each block's start state from the sorted results of ``summarize_blocks``."""
    rows = (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    )
    for _, blocks in groupby(rows, lambda row: _get_block_key(row)[0]):
        state = None
        for row in blocks:
            if (summary := row[SUMMARY_COL][0].as_py()) is None:
                (state,) = _extract_states(row)
            else:
                yield _build_state_batch(row, [state], schema)
                state = rule.shortcut.skip(state or rule.default, pickle.loads(summary))


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    """Yield each block's first row and an iterator over all of its batches."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(_find_block_boundaries(batch))
    )
    for _, block in groupby(slices, _get_block_key):
        first_batch = next(block)
        yield first_batch[:1], chain([first_batch], block)


def _extract_states(rows: pa.RecordBatch) -> list[State]:
    return [state and tuple(state.values()) for state in rows[STATE_COL].to_pylist()]


def _get_block_key(batch: pa.RecordBatch) -> list:
    return [column[0].as_py() for column in batch.columns[:2]]


def _find_block_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each block in the batch, followed by the batch length."""
    keys, blocks = batch.columns[:2]
    if pa.types.is_nested(keys.type):
        key_changed = np.array(
            [prev != curr for prev, curr in pairwise(keys.to_pylist())], bool
        )
    else:
        key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    boundaries = np.flatnonzero(key_changed | (np.diff(blocks.to_numpy()) != 0)) + 1
    return np.concatenate([[0], boundaries, [len(batch)]])


def _build_state_batch(
    first_rows: pa.RecordBatch, states: list[State], schema: pa.Schema
) -> pa.RecordBatch:
    state_array = pa.array(states, schema.field(STATE_COL).type)
    return _build_result_batch(first_rows, STATE_COL, state_array, schema).filter(
        state_array.is_valid()
    )


def _build_result_batch(
    rows: pa.RecordBatch, name: str, values: pa.Array, schema: pa.Schema
) -> pa.RecordBatch:
    fields = list(schema)[4:]
    columns = [
        values if field.name == name else pa.nulls(len(rows), field.type)
        for field in fields
    ]
    return pa.record_batch([*rows.columns[:4], *columns], schema=schema)
