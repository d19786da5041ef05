"""Ingest validation: accept topic messages as readings or reject them with a reason.

Validation only checks that a message can be parsed; the classifier decides whether its values are
healthy. These steps never fail on invalid messages.
"""

from pyspark.sql import DataFrame

from millwatch.functions.json_values import (
    matches_layout,
    json_type,
    member,
    get_if_type,
    parse_strict_object,
    to_double,
    to_integer,
)
from millwatch.functions.literals import text
from millwatch.functions.times import (
    HOUR,
    interval_start,
    is_iso_time,
    extract_iso_parts,
)
from millwatch.operators.classify import classify
from millwatch.operators.frames import aggregate, derive, derive_once
from millwatch.rules import MOTORS, SENSORS, STANDARD_RULES, STATUSES, QualityRules
from millwatch.schemas import (
    MESSAGE_COLUMNS,
    MINUTE_PARTITION_COLUMNS,
    PAYLOAD_COLUMNS,
    from_wire,
    wire_name,
    wire_struct,
)

IS_ACCEPTED = "verdict = 'accepted'"

_JSON_TYPES = {
    "string": "string",
    "bigint": "number",
    "double": "number",
    "boolean": "boolean",
}
_EXPECTED_TYPES = "map({})".format(
    ", ".join(
        f"'{wire_name(name)}', '{_JSON_TYPES[data_type]}'"
        for name, data_type in PAYLOAD_COLUMNS.items()
    )
)

# An ingested reading's `seq` packs its offset in the high bits and its topic partition in this
# many low bits.
_PARTITION_BITS = 16


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add `is_object`, true if `msg_value` is a JSON object without duplicate keys.

    Messages matching the producer's layout are flagged `regular` and validated without parsing.
    All others are parsed into the variant column `loose`.
    """
    flagged = derive_once(
        messages, regular=matches_layout("msg_value", PAYLOAD_COLUMNS)
    )
    parsed = derive_once(
        flagged, loose=f"if(regular, NULL, {parse_strict_object('msg_value')})"
    )
    return derive(parsed, is_object="regular OR loose IS NOT NULL")


def check_required_fields(decoded: DataFrame) -> DataFrame:
    """Add `has_required`, true if the keys `time` and `DeviceId` exist, even with null values."""
    has_keys_expr = " AND ".join(
        f"{member('loose', key)} IS NOT NULL" for key in ("time", "DeviceId")
    )
    return derive(decoded, has_required=f"regular OR ({has_keys_expr})")


def _coerce_member_sql(name: str, fill_motors: bool) -> str:
    field_expr = member("loose", wire_name(name))
    data_type = PAYLOAD_COLUMNS[name]
    if fill_motors and name in MOTORS:
        return f"if({json_type(field_expr)} = 'null', 0L, {to_integer(field_expr)})"
    if data_type == "bigint":
        return to_integer(field_expr)
    return (
        to_double(field_expr)
        if data_type == "double"
        else get_if_type(field_expr, data_type)
    )


def coerce_members(decoded: DataFrame, fill_motors: bool = False) -> DataFrame:
    """Add `time_text` and, for messages that are not `regular`, a `coerced` struct of fields.

    Numeric fields also accept booleans and strings. Time fields and the failure flag are never
    coerced. Fields that cannot be read as their type are null, but `fill_motors` defaults missing
    motor values to 0.
    """
    struct_args = ", ".join(
        f"'{wire_name(name)}', {_coerce_member_sql(name, fill_motors)}"
        for name in PAYLOAD_COLUMNS
    )
    coerced = derive_once(
        decoded, coerced=f"if(regular, NULL, named_struct({struct_args}))"
    )
    first_value_expr = (
        """substring_index(substring_index(msg_value, '"', 4), '"', -1)"""
    )
    return derive(coerced, time_text=f"if(regular, {first_value_expr}, coerced.time)")


def check_iso_time(df: DataFrame) -> DataFrame:
    """Add `has_iso_time`, true if `time_text` is a valid ISO date with optional time and zone."""
    return derive(df, has_iso_time=is_iso_time("time_text"))


def ingest_gate(messages: DataFrame, fill_motors: bool = False) -> DataFrame:
    """Validate messages and add `verdict`: `accepted`, or the first failed check."""
    decoded = check_required_fields(decode_messages(messages))
    checked = check_iso_time(coerce_members(decoded, fill_motors))
    verdict_expr = f"""CASE
        WHEN NOT is_object THEN 'malformed_json'
        WHEN NOT has_required THEN 'missing_field'
        WHEN NOT has_iso_time THEN 'bad_time'
        WHEN regular THEN 'accepted'
        WHEN coerced.DeviceId IS NULL THEN 'bad_device'
        WHEN {" OR ".join(f"coerced.{name} IS NULL" for name in SENSORS)} THEN 'bad_sensor'
        WHEN {" OR ".join(f"coerced.{name} IS NULL" for name in MOTORS)} THEN 'bad_motor'
        ELSE 'accepted' END"""
    return derive_once(checked, verdict=verdict_expr)


def add_reading_columns(validated: DataFrame) -> DataFrame:
    """Add the ten reading columns, converting NaN sensor values to null."""
    parse_expr = f"from_json(msg_value, {text(wire_struct(PAYLOAD_COLUMNS))})"
    columns = from_wire("reading", PAYLOAD_COLUMNS)
    columns |= {name: f"nanvl({columns[name]}, NULL)" for name in SENSORS}
    return derive(
        derive_once(validated, reading=f"if(regular, {parse_expr}, coerced)"), **columns
    )


def get_accepted_readings(validated: DataFrame) -> DataFrame:
    """Return the accepted messages in the raw table's schema.

    Unknown fields are preserved as a JSON object in `extra_members`. Partition columns use the
    local time reported by the device, without time zone conversion.
    """
    extra_fields_expr = f"""map_filter(cast(loose AS map<string, variant>),
        (name, value) -> NOT map_contains_key({_EXPECTED_TYPES}, name))"""
    time_parts = extract_iso_parts("time_text")
    return add_reading_columns(validated.where(IS_ACCEPTED)).selectExpr(
        "topic_partition",
        "topic_offset",
        f"shiftleft(topic_offset, {_PARTITION_BITS}) | topic_partition AS seq",
        *PAYLOAD_COLUMNS,
        f"nullif(to_json({extra_fields_expr}), '{{}}') AS extra_members",
        *(
            f"cast({time_parts[part]} AS {data_type}) AS {part}"
            for part, data_type in MINUTE_PARTITION_COLUMNS.items()
        ),
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, along with their verdict."""
    return validated.where(f"NOT {IS_ACCEPTED}").selectExpr(*MESSAGE_COLUMNS, "verdict")


def bucket_by_second(validated: DataFrame) -> DataFrame:
    """Count accepted messages per second of device-reported local time."""
    second_key = (
        f"concat({', '.join(extract_iso_parts('time_text').values())}) AS second_key"
    )
    return aggregate(validated.where(IS_ACCEPTED), [second_key], row_count="count(*)")


def compute_arrival_funnel(
    validated: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return received, rejected and per-status message counts for each arrival hour."""
    status_count_exprs = {
        f"{status.lower()}_count": f"count_if({IS_ACCEPTED} AND status = '{status}')"
        for status in STATUSES
    }
    return aggregate(
        classify(add_reading_columns(validated), rules),
        [f"{interval_start('arrived_at', HOUR)} AS hour_start"],
        received_count="count(*)",
        rejected_count=f"count_if(NOT {IS_ACCEPTED})",
        **status_count_exprs,
    )


def count_rejects_by_key(validated: DataFrame) -> DataFrame:
    """Count rejections by message key and reason, with their share of that key's messages."""
    counts = aggregate(
        validated,
        ["msg_key", "verdict"],
        message_count="count(*)",
        first_seen="min(arrived_at)",
        last_seen="max(arrived_at)",
    )
    shares = derive(
        counts, share="message_count / sum(message_count) OVER (PARTITION BY msg_key)"
    )
    return shares.where(f"NOT {IS_ACCEPTED}")


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per top-level field and JSON type.

    Messages are aggregated by schema first, so fields are exploded per schema, not per message.
    """
    schema_expr = f"""transform(map_entries(cast(loose AS map<string, variant>)),
        entry -> struct(entry.key AS key, {json_type("entry.value")} AS value))"""
    objects = derive_once(
        decode_messages(messages).where("is_object"), shape=schema_expr
    )
    schema_counts = aggregate(
        objects,
        ["shape"],
        message_count="count(*)",
        first_seen="min(arrived_at)",
        last_seen="max(arrived_at)",
    )
    fields = schema_counts.selectExpr(
        "*",
        f"inline(coalesce(shape, map_entries({_EXPECTED_TYPES}))) AS (member_name, json_type)",
    )
    field_stats = aggregate(
        fields,
        ["member_name", "json_type"],
        message_count="sum(message_count)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )
    return derive(
        field_stats,
        expected=f"try_element_at({_EXPECTED_TYPES}, member_name) <=> json_type",
    )
