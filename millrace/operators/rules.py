"""Stateful per-key rules written in Python."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from millrace.arguments import require_at_least
from millrace.operators import limit_sums

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

State = tuple | None

_COUNT_SUM_SCHEMA = "held_count bigint, held_sum bigint"


class StepResult(NamedTuple):
    """Each output's source record index, one column per output field, and each run's final state."""

    places: Sequence[int]
    outputs: Sequence[Sequence]
    states: list[State]


class StateSummarizer(NamedTuple):
    """Summarizes a block's effect on the state before the block's initial state is known.

    ``summarize`` reduces a block of records, given as batches of input arrays, to a small summary.
    ``skip(state, summary)`` then returns the same state as processing each record would. ``state``
    is either the default or a state that the rule has returned.
    """

    summarize: Callable[[Iterable[Sequence[pa.Array]]], Any]
    skip: Callable[[tuple, Any], State]


@dataclass(frozen=True)
class KeyedRule:
    """A state transition applied to each record of a key.

    ``step(state, *inputs)`` returns the new state, or ``None`` to clear it, and any number of
    output tuples. A key without state uses ``default``. A record may be processed more than once,
    so ``step`` must depend only on its arguments and must not mutate them. An error fails the job
    only if it arises from the key's actual state rather than a speculative one.

    ``step_batch`` is an optional vectorized equivalent of ``step_each``. Providing a ``shortcut``
    keeps a hot key distributed across tasks, however much history its state depends on.
    """

    step: Callable[..., tuple[State, Iterable[tuple]]]
    inputs: Sequence[str]
    default: tuple
    state_schema: str
    output_schema: str
    step_batch: Callable[..., StepResult] | None = None
    shortcut: StateSummarizer | None = None

    def step_each(
        self, states: list[State], bounds: np.ndarray, *inputs: pa.Array
    ) -> StepResult:
        """Apply ``step`` to each run ``bounds[i]:bounds[i + 1]``, starting from ``states[i]``."""
        step, default = self.step, self.default
        records = zip(range(bounds[-1]), *map(_to_pylist, inputs))
        indices, outputs, final_states = [], [], []
        for state, run_length in zip(states, np.diff(bounds).tolist()):
            for index, *values in islice(records, run_length):
                state, emitted = step(default if state is None else state, *values)
                for output in emitted:
                    indices.append(index)
                    outputs.append(output)
            final_states.append(state)
        return StepResult(indices, list(zip(*outputs)), final_states)


def emit_at_limit(limit: int) -> KeyedRule:
    """Sum ``amount``; when ``abs(sum)`` reaches ``limit``, emit the count and sum, then reset."""
    require_at_least(1, limit=limit)

    def step(state: tuple[int, int], amount: int) -> tuple[State, Iterable[tuple]]:
        new_state = (state[0] + 1, state[1] + amount)
        return (None, (new_state,)) if abs(new_state[1]) >= limit else (new_state, ())

    def step_batch(
        states: list[State], bounds: np.ndarray, amounts: pa.Array
    ) -> StepResult:
        counts, sums = np.array([state or (0, 0) for state in states], np.int64).T
        if sums.max() > limit_sums.LARGEST or sums.min() < -limit_sums.LARGEST:
            return rule.step_each(states, bounds, amounts)
        return StepResult(
            *limit_sums.process_runs(counts, sums, bounds, amounts, limit)
        )

    rule = KeyedRule(
        step,
        ["amount"],
        (0, 0),
        _COUNT_SUM_SCHEMA,
        "reading_count bigint, total bigint",
    )
    if limit > limit_sums.LARGEST:
        return rule
    summarize = partial(limit_sums.summarize, limit=limit)
    skip = partial(limit_sums.skip, limit=limit)
    return replace(
        rule, step_batch=step_batch, shortcut=StateSummarizer(summarize, skip)
    )


def mean_of_every(size: int) -> KeyedRule:
    """Emit the mean of every ``size`` values of ``amount``, truncated toward zero."""
    require_at_least(1, size=size)

    def step(state: tuple[int, int], amount: int) -> tuple[State, Iterable[tuple]]:
        count, total = state[0] + 1, state[1] + amount
        if count < size:
            return (count, total), ()
        return None, ((int(Fraction(total, count)),),)

    def summarize(batches: Iterable[Sequence[pa.Array]]) -> tuple[int, list[int]]:
        count, tail = 0, []
        for (amounts,) in batches:
            count = count + len(amounts)
            tail = (tail + amounts[-size:].to_pylist())[-size:]
        return count, tail

    def skip(state: tuple[int, int], summary: tuple[int, list[int]]) -> State:
        count, tail = summary
        pending = (state[0] + count) % size
        return (
            (pending, sum(tail[-pending:]) + state[1] * (pending > count))
            if pending
            else None
        )

    summarizer = StateSummarizer(summarize, skip)
    return KeyedRule(
        step,
        ["amount"],
        (0, 0),
        _COUNT_SUM_SCHEMA,
        "average bigint",
        shortcut=summarizer,
    )


def _to_pylist(column: pa.Array) -> list:
    return (
        column.to_numpy().tolist()
        if pa.types.is_integer(column.type)
        else column.to_pylist()
    )
