"""Vectorized running sums that reset at a limit, computed as differences of prefix sums."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For limits and carried sums up to this value, prefix sums over any Arrow batch fit in 64 bits.
LARGEST = 2**30

_LONG = np.iinfo(np.int64)


def process_runs(
    counts: np.ndarray,
    sums: np.ndarray,
    bounds: np.ndarray,
    amounts: pa.Array,
    limit: int,
) -> tuple[np.ndarray, list, list[tuple | None]]:
    """Return emit indices, outputs and final states, given each run's initial count and sum."""
    amounts, end = amounts.cast(pa.int64()), len(amounts)
    prefix = _prefix_sums(amounts, limit + max(limit, np.abs(sums).max()))

    # Find the next emission after a reset at each record, followed by each run's first emission.
    run_ids = np.repeat(np.arange(len(sums)), np.diff(bounds))
    starts = np.append(np.arange(1, end + 1), bounds[:-1])
    baselines = prefix[starts] - np.append(np.zeros(end, np.int64), sums)
    next_emit = _find_first_crossing(prefix[1:], starts, baselines, limit)
    next_emit[next_emit >= np.append(bounds[1:][run_ids], bounds[1:])] = end
    emit_indices = _find_reachable_indices(
        next_emit[end:], np.append(next_emit[:end], end)
    )

    def get_state_before(
        index: np.ndarray, run: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sum_start = np.maximum(
            np.append(0, emit_indices + 1)[np.searchsorted(emit_indices, index)],
            bounds[run],
        )
        inherits_state = sum_start == bounds[run]
        partial_sum = prefix[index] - prefix[sum_start]
        return (
            index - sum_start + inherits_state * counts[run],
            partial_sum + inherits_state * sums[run],
        )

    count, total = get_state_before(emit_indices, run_ids[emit_indices])
    final_states = zip(
        *(
            values.tolist()
            for values in get_state_before(bounds[1:], np.arange(len(sums)))
        )
    )
    outputs = [count + 1, pc.add_checked(total, amounts.take(emit_indices))]
    return (
        emit_indices,
        outputs,
        [state if any(state) else None for state in final_states],
    )


def summarize(batches: Iterable[Sequence[pa.Array]], limit: int) -> tuple:
    """Summarize a block of amounts for ``skip``. The summary size is bounded by the limit.

    For any initial sum, the first emission occurs at a new maximum or minimum of the block's own
    running sum. Later state is independent of the initial sum, so it is enough to track one count
    and sum per extremum.
    """
    length, total = 0, 0
    extrema = counts = sums = np.empty(0, np.int64)
    for (amounts,) in batches:
        end = len(amounts)
        prefix = _prefix_sums(amounts, 2 * limit)
        running_sums = total + prefix
        sum_range = np.maximum.accumulate(running_sums.clip(min=extrema.max(initial=0)))
        sum_range -= np.minimum.accumulate(
            running_sums.clip(max=extrema.min(initial=0))
        )
        new_indices = (
            np.flatnonzero((np.diff(sum_range) > 0) & (sum_range[:-1] < 2 * limit)) + 1
        )

        indices = np.arange(end + 1)
        starts = np.append(indices, np.zeros_like(sums))
        next_reset = (
            _find_first_crossing(prefix[1:], starts, np.append(prefix, -sums), limit)
            + 1
        )
        last_reset = np.where(next_reset[indices] <= end, next_reset[indices], indices)
        for _ in range(end.bit_length()):
            last_reset = last_reset[last_reset]
        # A sum that does not emit in this batch indexes the appended 0, so it spans the full batch.
        sum_start = np.append(last_reset, 0)[
            np.append(next_reset[end + 1 :], new_indices)
        ]
        counts = (
            end - sum_start + (sum_start == 0) * np.pad(counts, (0, len(new_indices)))
        )
        sums = (
            prefix[end]
            - prefix[sum_start]
            + (sum_start == 0) * np.pad(sums, (0, len(new_indices)))
        )
        extrema = np.append(extrema, running_sums[new_indices])
        length = length + end
        total = int(running_sums[end].clip(-4 * limit, 4 * limit))
    return length, total, extrema, counts, sums


def skip(state: tuple[int, int], summary: tuple, limit: int) -> tuple[int, int] | None:
    """Return the count and sum after a summarized block, or ``None`` if the state is cleared."""
    length, total, extrema, counts, sums = summary
    crossings = np.flatnonzero(np.abs(extrema + state[1]) >= limit)
    if len(crossings) == 0:
        return state[0] + length, state[1] + total
    return (
        (int(counts[crossings[0]]), int(sums[crossings[0]]))
        if counts[crossings[0]]
        else None
    )


def _prefix_sums(amounts: pa.Array, clip_bound: int) -> np.ndarray:
    """Return prefix sums of amounts clipped to ``clip_bound``, beyond which they always emit."""
    return np.append(
        0, amounts.cast(pa.int64()).to_numpy().clip(-clip_bound, clip_bound).cumsum()
    )


def _find_first_crossing(
    running_sums: np.ndarray, starts: np.ndarray, baselines: np.ndarray, limit: int
) -> np.ndarray:
    """Return the first index from each start where the sum is at least ``limit`` from its baseline.

    Returns the end index if there is none. All starts are searched at once, using a sparse table
    of minima and maxima over power-of-two ranges.
    """
    maxima = [np.append(running_sums, _LONG.max)]
    minima = [np.append(running_sums, _LONG.min)]
    for bit in range(len(running_sums).bit_length() - 1):
        maxima.append(np.maximum(maxima[-1], np.roll(maxima[-1], -(1 << bit))))
        minima.append(np.minimum(minima[-1], np.roll(minima[-1], -(1 << bit))))
    indices = starts.copy()
    upper = baselines + limit
    lower = baselines - limit
    for bit in reversed(range(len(maxima))):
        indices += (1 << bit) * (
            (maxima[bit][indices] < upper) & (minima[bit][indices] > lower)
        )
    return indices


def _find_reachable_indices(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the sorted indices reachable from ``starts``. The last index is the end sentinel."""
    end = len(successors) - 1
    indices = starts[starts < end]
    while (next_indices := successors[indices]).min(initial=end) < end:
        indices = np.append(indices, next_indices[next_indices < end])
        successors = successors[successors]
    return np.sort(indices)
