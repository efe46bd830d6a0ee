"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def double(value: float) -> str:
    """Format a double literal. Without the `D` suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_literals(values: Iterable[str]) -> str:
    """Format comma-separated string literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(map(string, values))
