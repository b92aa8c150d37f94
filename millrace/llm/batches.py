"""Executor-side helpers for slicing Arrow batches to a bounded size and reading their buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are tens of times larger than the input text; this keeps them near 100 MB.
_SLICE_SIZE = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = _SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_size`` bytes of ``column``."""
    for batch in batches:
        for span in _compute_slice_ranges(batch[column], target_size):
            yield batch[span]


def map_slices(
    values: Column, func: Callable[[pa.Array], pa.Array], result_type: pa.DataType
) -> Column:
    """Apply ``func`` to a string or array column in slices of about one megabyte."""

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for span in _compute_slice_ranges(array):
                yield func(array[span])

    return F.arrow_udf(apply_to_slices, from_arrow_type(result_type))(values)


def group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. Input must be sorted by ``key``."""
    parts = (
        batch[span]
        for batch in batches
        for span in find_equal_runs(batch[key].to_numpy())
    )
    for _, group in groupby(parts, lambda part: part[key][0].as_py()):
        yield pa.concat_batches(list(group))


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(bounds) if start < stop]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes)])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _compute_slice_ranges(
    values: pa.Array, target_size: int = _SLICE_SIZE
) -> list[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    return find_equal_runs(sizes_to_offsets(sizes)[:-1] // target_size)
