"""Argument validation that runs before any Spark work starts."""

from __future__ import annotations


def require_at_least(minimum: int, **values: int | None) -> None:
    """Raise ``ValueError`` unless every keyword argument is an integer of at least ``minimum``."""
    for name, value in values.items():
        if not isinstance(value, int) or value < minimum:
            raise ValueError(
                f"{name} must be a whole number of at least {minimum}, not {value!r}"
            )
