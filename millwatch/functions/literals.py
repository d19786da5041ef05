"""Format Python values as Spark SQL literals."""

import math
from collections.abc import Iterable
from datetime import datetime


def number(value: float) -> str:
    """Return a bigint literal for an int, otherwise a full-precision double literal."""
    if isinstance(value, int):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def numbers(values: Iterable[float]) -> str:
    """Return an array of numeric literals."""
    return f"array({', '.join(map(number, values))})"


def text(value: str) -> str:
    """Return a string literal with single quotes and backslashes escaped."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_one_of(value: str, strings: Iterable[str]) -> str:
    """Build an IN predicate for the expression `value`, or `false` if `strings` is empty."""
    in_list = ", ".join(map(text, strings))
    return f"{value} IN ({in_list})" if in_list else "false"


def instant(value: datetime) -> str:
    """Return a timestamp literal."""
    return f"TIMESTAMP '{value.isoformat()}'"
