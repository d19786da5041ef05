"""Format chat notifications for device alerts and feed outages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millwatch.functions.json_values import (
    matches_layout,
    json_type,
    parse_document,
    parse_raw_values,
    quote_nested,
)
from millwatch.functions.literals import text
from millwatch.functions.times import seconds_between
from millwatch.operators.frames import derive, derive_once
from millwatch.operators.wire import ALERT
from millwatch.rules import MOTORS, SENSORS
from millwatch.schemas import from_wire, wire_struct

ALERT_TEXTS = ("device_text", "sensors_text", "motors_text", "fail_text", "time_text")

_QUOTE = text("'")


@dataclass(frozen=True)
class AlertTemplate:
    """The title of an alert message and the labels of its five lines."""

    title: str = ":rotating_light: *Machine alert*"
    labels: Sequence[str] = (
        "Device",
        "Sensors",
        "Motors",
        "Failure flag",
        "Reading time",
    )


DEFAULT_ALERT_TEMPLATE = AlertTemplate()


def _add_tokens(messages: DataFrame) -> DataFrame:
    """Add `tokens`: the raw payload text of each alert field, with strings in single quotes.

    The column is null if the payload is not a JSON object.
    """
    layout_check = matches_layout("msg_value", {**ALERT, "event_time": "string"})
    typed_expr = parse_document(
        "msg_value", wire_struct(dict.fromkeys(ALERT, "variant"))
    )
    typed_fields, raw_fields = (
        ", ".join(from_wire(column, ALERT).values()) for column in ("typed", "spelled")
    )
    has_nested = f"exists(array({typed_fields}), value -> {json_type('value')} IN ('array', 'object'))"
    flat_json_expr = f"if({has_nested}, {quote_nested('msg_value')}, msg_value)"
    raw_expr = parse_raw_values(
        flat_json_expr, wire_struct(dict.fromkeys(ALERT, "string"))
    )
    flagged = derive_once(messages, regular=layout_check)
    with_typed_values = derive_once(flagged, typed=f"if(regular, NULL, {typed_expr})")
    with_raw_values = derive_once(
        with_typed_values, spelled=f"if(typed IS NULL, NULL, {raw_expr})"
    )
    tokens_expr = f"""CASE
        WHEN regular THEN regexp_extract_all(replace(msg_value, '"', {_QUOTE}), ': ?+([^,]*+)')
        WHEN typed IS NOT NULL THEN zip_with(array({typed_fields}), array({raw_fields}),
            (value, spelling) -> if(schema_of_variant(value) = 'STRING',
                concat({_QUOTE}, spelling, {_QUOTE}), spelling))
        END"""
    return derive_once(with_raw_values, tokens=tokens_expr).drop(
        "regular", "typed", "spelled"
    )


def _token_sql(column: str) -> str:
    return f"tokens[{list(ALERT).index(column)}]"


def _unquote_sql(token: str) -> str:
    return f"if(startswith({token}, {_QUOTE}), substr({token}, 2, length({token}) - 2), {token})"


def _format_measures_sql(measures: Sequence[str]) -> str:
    """Return a SQL expression that formats measures as `[61.5, 'N/A', 'NaN']`."""
    item_exprs = (
        f"""coalesce({_token_sql(name)}, {text("'N/A'")})""" for name in measures
    )
    return f"concat('[', concat_ws(', ', {', '.join(item_exprs)}), ']')"


def format_alerts(
    messages: DataFrame, template: AlertTemplate = DEFAULT_ALERT_TEMPLATE
) -> DataFrame:
    """Add the five alert text columns and the six-line `message` built from them.

    Values keep their raw payload text, and missing values get a placeholder. `message` is null
    if the payload is not a JSON object.
    """
    formatted = derive(
        _add_tokens(messages),
        device_text=f"coalesce({_unquote_sql(_token_sql('device_id'))}, 'Unknown')",
        sensors_text=_format_measures_sql(SENSORS),
        motors_text=_format_measures_sql(MOTORS),
        fail_text=f"if({_token_sql('is_fail')} = 'true', 'True', 'False')",
        time_text=f"coalesce({_unquote_sql(_token_sql('time_text'))}, 'unknown')",
    )
    line_exprs = [
        rf"'\n', {text(label)}, ': ', replace({column}, '\n', ' ')"
        for label, column in zip(template.labels, ALERT_TEXTS, strict=True)
    ]
    message_expr = f"concat({text(template.title)}, {', '.join(line_exprs)})"
    return derive(formatted, message=f"if(tokens IS NULL, NULL, {message_expr})").drop(
        "tokens"
    )


def format_silence_alarms(alarms: DataFrame) -> DataFrame:
    """Add a warning `message` to each alarm."""
    return derive(
        alarms,
        message=f"""format_string(
            ':warning: No message on the reading topic for %.0f seconds, since %s UTC (alarm %d)',
            {seconds_between("silent_since", "alarm_at")}, string(silent_since), alarm_number)""",
    )
