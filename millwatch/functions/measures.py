"""Arithmetic expressions for sensor measurements."""

ERROR_RATE = "(error_count / total_count) * 100"


def finite_or_null(value: str) -> str:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return f"CASE WHEN abs(double({value})) < double('inf') THEN double({value}) END"


def latest(value: str) -> str:
    """Aggregate to the latest non-null value, ordered by `ts` (nulls first), then `seq`."""
    return f"max_by({value}, CASE WHEN {value} IS NOT NULL THEN struct(ts, seq) END)"


def lowest_set_bit(bitmask: str) -> str:
    """Return the position of the lowest set bit, or null if no bit is set."""
    return f"CASE WHEN ({bitmask}) <> 0 THEN bit_count((({bitmask}) & -({bitmask})) - 1) END"
