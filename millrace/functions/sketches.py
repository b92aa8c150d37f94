"""Fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers take 8 KB and have a standard error of 0.8%; low cardinalities are nearly exact.
_HLL_LOG2_REGISTERS = 14


def hll_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because it would skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(value), _HLL_LOG2_REGISTERS)
