"""Expressions for parsing device and poller timestamps and bucketing them into intervals.

Device timestamps are parsed in two ways. Ingest validation is lenient and accepts any ISO 8601 date
with an optional time and time zone. The classifier is strict and requires whole seconds and a zone.

A regex validates the format and a cast validates the calendar date: a cast alone accepts `2024` or
`03:04`, and parsing with a format string takes about twice as long.
"""

from millwatch.functions.literals import text

MICROS = 1_000_000
MINUTE, HOUR, DAY = 60, 3600, 86400

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_HOURS = r"(?:[01]\d|2[0-3])"
_MINUTES_OR_SECONDS = r"[0-5]\d"
_ZONE = rf"Z|[+-]{_HOURS}(?::?{_MINUTES_OR_SECONDS})?"
_LENIENT_TIME_PATTERN = rf"\A{_DATE}(?:[T ]{_HOURS}:{_MINUTES_OR_SECONDS}(?::{_MINUTES_OR_SECONDS}(?:\.\d+)?)?({_ZONE})?)?\z"
_STRICT_TIME_PATTERN = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?:\d\d)?)\z"
_COLLECTION_TIME_PATTERN = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?Z?\z"


def _cast_if_matches(value: str, pattern: str) -> str:
    return f"CASE WHEN {value} RLIKE {text(pattern)} THEN try_cast({value} AS timestamp) END"


def parse_strict_time(value: str) -> str:
    """Parse `yyyy-MM-ddTHH:mm:ss` followed by `Z`, `+HH` or `+HHmm`. Return null if invalid."""
    return _cast_if_matches(value, _STRICT_TIME_PATTERN)


def parse_collection_time(value: str) -> str:
    """Parse a poller timestamp, which is in UTC with optional fractional seconds and `Z`."""
    return _cast_if_matches(value, _COLLECTION_TIME_PATTERN)


def is_iso_time(value: str) -> str:
    """Check whether `value` is a valid date with an optional time and zone. Never returns null."""
    is_valid_date = f"try_cast(substr({value}, 1, 10) AS date) IS NOT NULL"
    return f"({value} IS NOT NULL AND {value} RLIKE {text(_LENIENT_TIME_PATTERN)} AND {is_valid_date})"


def extract_iso_parts(value: str) -> dict[str, str]:
    """Extract year through second from an ISO string, ignoring the zone. Missing parts are `00`."""
    return {
        "year": f"substr({value}, 1, 4)",
        "month": f"substr({value}, 6, 2)",
        "day": f"substr({value}, 9, 2)",
        "hour": f"lpad(substr({value}, 12, 2), 2, '0')",
        "minute": f"lpad(substr({value}, 15, 2), 2, '0')",
        "second": f"if(substr({value}, 17, 1) = ':', substr({value}, 18, 2), '00')",
    }


def parse_lenient_time(value: str) -> str:
    """Parse an ISO timestamp to whole seconds. The time is required; the zone defaults to UTC."""
    zone = f"regexp_extract({value}, {text(_LENIENT_TIME_PATTERN)}, 1)"
    normalized = f"concat(substr({value}, 1, 16), ':', {extract_iso_parts(value)['second']}, {zone})"
    has_time = f"length({value}) > 10 AND {value} RLIKE {text(_LENIENT_TIME_PATTERN)}"
    return f"CASE WHEN {has_time} THEN try_cast({normalized} AS timestamp) END"


def extract_calendar_parts(timestamp: str) -> dict[str, str]:
    """Extract the year and the zero-padded month, day, hour and minute from a timestamp."""
    padded_parts = {
        part: f"lpad(string({part}({timestamp})), 2, '0')"
        for part in ("month", "day", "hour", "minute")
    }
    return {"year": f"year({timestamp})", **padded_parts}


def interval_start(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to the start of its epoch-aligned interval of length `seconds`."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS}L))"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add a whole number of seconds to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the time from `start` to `end` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS})"


def hour_label(timestamp: str) -> str:
    """Format a timestamp as `yyyyMMddHH`, or return `unknown` if it is null."""
    return f"coalesce(date_format({timestamp}, 'yyyyMMddHH'), 'unknown')"
