"""Expressions for parsing JSON that may be truncated, have trailing data or have the wrong type.

Spark's parsers stop after the first value and ignore the rest. To detect trailing data, the input
is parsed twice: as the first of two array elements and as the only element. Input that closes the
array itself yields the same length both times, so only input with exactly one value is accepted.
"""

from millwatch.functions.literals import text
from millwatch.schemas import Columns, wire_name

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)([\d.eE+-]++)'
_TOKEN = rf'{_STRING}|[\[\]{{}}]|[^"\[\]{{}}]++'

# Valid numeric strings. A cast alone also accepts control characters, `inf`, `1.5f` and more.
_INTEGER_STRING_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DOUBLE_STRING_PATTERN = (
    r"\A *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *+\z"
)

_INTEGER = r"-?+(?:0|[1-9]\d{0,17}+)"
_PLAIN_VALUE_PATTERNS = {
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.\d{{1,18}}+)?+",
    "boolean": "(?:true|false)",
    "string": '"[0123456789TZ:.+-]*+"',
}


def matches_layout(document: str, columns: Columns) -> str:
    """Check for a JSON object with exactly these fields, in order, with plain numbers and times.

    This is a fast path that nearly every message matches. The regex is much cheaper than parsing,
    and a match guarantees valid JSON in which every field has the expected type.
    """
    field_patterns = (
        f'"{wire_name(name)}": ?+{_PLAIN_VALUE_PATTERNS[data_type]}'
        for name, data_type in columns.items()
    )
    pattern = rf"\A\{{{', ?+'.join(field_patterns)}\}}\z"
    return f"(({document} RLIKE {text(pattern)}) IS TRUE)"


def _wrap_in_array(document: str) -> str:
    return f"concat('[', {document}, ',null]')"


def _leaves_array_open(document: str) -> str:
    array_length = f"json_array_length(concat('[', {document}, ']'))"
    return f"(NOT contains({document}, ']') OR {array_length} = 1)"


def parse_document(document: str, data_type: str) -> str:
    """Parse the entire document as a single value of `data_type`, or return null.

    Within an object, fields of the wrong type become null and duplicate keys take the last value.
    """
    parsed_pair = f"from_json({_wrap_in_array(document)}, {text(f'array<{data_type}>')}, {_STANDARD_JSON})"
    is_single_value = f"size(pair) = 2 AND {_leaves_array_open(document)}"
    return f"transform(array({parsed_pair}), pair -> CASE WHEN {is_single_value} THEN pair[0] END)[0]"


def parse_strict_object(document: str) -> str:
    """Parse a single JSON object with unique keys as a variant. Return null for any other input."""
    is_single_object = f"""{document} RLIKE {text(_OBJECT_START_PATTERN)}
        AND json_array_length({_wrap_in_array(document)}) = 2 AND {_leaves_array_open(document)}"""
    return f"CASE WHEN {is_single_object} THEN try_parse_json({document}) END"


def parse_raw_values(document: str, data_type: str) -> str:
    """Parse valid JSON into string fields, preserving number formatting such as `7.0`."""
    quoted = f"""regexp_replace({document}, {text(_UP_TO_NEXT_NUMBER)}, '$1"$2"')"""
    return f"from_json({quoted}, {text(data_type)})"


def quote_nested(document: str) -> str:
    """Replace the nested arrays and objects in a valid JSON object with their quoted source text."""
    escaped = "substr(to_json(array(token)), 3, length(to_json(array(token))) - 4)"
    depth = "so_far.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"
    fragment = f"""if(greatest(so_far.depth, {depth}) < 2, token,
        concat(if(so_far.depth = 1, '"', ''), {escaped}, if({depth} = 1, '"', '')))"""
    return f"""aggregate(
        regexp_extract_all({document}, {text(_TOKEN)}, 0), named_struct('depth', 0, 'text', ''),
        (so_far, token) -> named_struct('depth', {depth}, 'text', concat(so_far.text, {fragment}))
    ).text"""


def json_type(variant: str) -> str:
    """Return the variant's JSON type: `string`, `number`, `boolean`, `array`, `object` or `null`.

    Missing values are reported as `null`.
    """
    return f"""map(
        'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', 'BOO', 'boolean',
        'ARR', 'array', 'OBJ', 'object', 'VOI', 'null'
    )[substr(coalesce(schema_of_variant({variant}), 'VOID'), 1, 3)]"""


def get_if_type(variant: str, data_type: str) -> str:
    """Return the variant's value if its type is `data_type` (`string` or `boolean`), else null."""
    type_matches = f"schema_of_variant({variant}) = '{data_type.upper()}'"
    return f"CASE WHEN {type_matches} THEN cast({variant} AS {data_type}) END"


def to_raw_text(variant: str, raw_text: str) -> str:
    """Return compact JSON for an array or object, and `raw_text` for any other value."""
    return f"if({json_type(variant)} IN ('array', 'object'), to_json({variant}), {raw_text})"


def member(variant: str, name: str) -> str:
    """Extract a field from a variant object, or return null if it is missing."""
    return f"try_variant_get({variant}, '$.{name}')"


def _convert_if_numeric(variant: str, pattern: str, cast_expr: str) -> str:
    is_numeric = (
        f"({get_if_type(variant, 'string')} RLIKE {text(pattern)}) IS NOT FALSE"
    )
    return f"CASE WHEN {is_numeric} THEN {cast_expr} END"


def to_integer(variant: str) -> str:
    """Cast a number (truncated toward zero), boolean or integer string to bigint."""
    # Guard against overflow: the cast would clamp the double 2^63 to the maximum bigint.
    cast_expr = f"try_cast({variant} AS bigint)"
    checked_cast = f"if(schema_of_variant({variant}) = 'DOUBLE', nullif({cast_expr}, {2**63 - 1}), {cast_expr})"
    return _convert_if_numeric(variant, _INTEGER_STRING_PATTERN, checked_cast)


def to_double(variant: str) -> str:
    """Cast a number, boolean or numeric string (decimal, NaN or Infinity) to double."""
    return _convert_if_numeric(
        variant, _DOUBLE_STRING_PATTERN, f"try_cast({variant} AS double)"
    )


def deduplicate_entries(json_map: str) -> str:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    keys = f"map_keys({json_map})"
    entries = f"map_entries({json_map})"
    is_last = f"array_position(reverse({keys}), entry.key) = size({json_map}) - place"
    return f"""if(size(array_distinct({keys})) = size({json_map}),
        {entries}, filter({entries}, (entry, place) -> {is_last}))"""
