"""Encode and decode JSON messages for the reading and alert topics, both keyed by device."""

from datetime import datetime

from pyspark.sql import DataFrame

from millwatch.functions.literals import text
from millwatch.operators.classify import route_by_status, add_processing_time
from millwatch.operators.frames import derive, derive_once
from millwatch.schemas import (
    MEASURE_COLUMNS,
    PAYLOAD_COLUMNS,
    Columns,
    from_wire,
    to_wire,
    wire_struct,
)

ALERT = {
    "device_id": "bigint",
    **MEASURE_COLUMNS,
    "is_fail": "boolean",
    "time_text": "string",
}


def _encode_keyed_json(
    df: DataFrame, columns: list[str], omit_nulls: bool
) -> DataFrame:
    fields_sql = ", ".join(to_wire(columns))
    return df.selectExpr(
        "string(device_id) AS msg_key",
        f"to_json(struct({fields_sql}), map('ignoreNullFields', '{omit_nulls}')) AS msg_value",
    )


def encode_readings(readings_df: DataFrame) -> DataFrame:
    """Encode each reading as a message with all ten fields, including nulls."""
    return _encode_keyed_json(readings_df, list(PAYLOAD_COLUMNS), omit_nulls=False)


def encode_alerts(classified_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Encode each ALERT reading, omitting null fields. `event_time` holds the processing time."""
    alerts_df = add_processing_time(
        route_by_status(classified_df)["ALERT"], "event_time", now
    )
    return _encode_keyed_json(alerts_df, [*ALERT, "event_time"], omit_nulls=True)


def decode_published(messages_df: DataFrame, columns: Columns) -> DataFrame:
    """Decode messages encoded by this module, adding the given columns and `member_names`."""
    parsed_df = derive_once(
        messages_df, body=f"from_json(msg_value, {text(wire_struct(columns))})"
    )
    field_exprs = from_wire("body", columns)
    return derive(
        parsed_df, member_names="json_object_keys(msg_value)", **field_exprs
    ).drop("body")
