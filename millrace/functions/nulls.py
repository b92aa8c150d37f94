"""Null checks for required columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_non_null(col_name: str) -> Column:
    """Return the column, failing the job on null. Used for positions, which cannot be inferred."""
    return F.coalesce(F.col(col_name), F.raise_error(f"{col_name} must not be null"))
