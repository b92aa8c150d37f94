"""Mergeable aggregates that support partial aggregation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Reducer:
    """An associative and commutative reduction of ``value`` that ignores nulls.

    ``aggregate`` reduces a column of values or partial results; ``merge`` combines two of them.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> Reducer:
    return Reducer(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def count() -> Reducer:
    return total(F.lit(1).cast("long"))


def max_reducer(value: Column) -> Reducer:
    return Reducer(value, F.max, F.greatest)


def min_reducer(value: Column) -> Reducer:
    return Reducer(value, F.min, F.least)
