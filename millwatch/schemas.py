"""Schemas for the data exchanged between jobs. Every read specifies one explicitly."""

from collections.abc import Iterable, Mapping

Columns = Mapping[str, str]

MEASURE_COLUMNS = {
    "sensor1": "double",
    "sensor2": "double",
    "sensor3": "double",
    "motor1": "bigint",
    "motor2": "bigint",
    "motor3": "bigint",
}

PAYLOAD_COLUMNS = {
    "time_text": "string",
    "device_id": "bigint",
    **MEASURE_COLUMNS,
    "is_fail": "boolean",
    "collected_at": "string",
}

# `seq` is the ingestion order. Rows with the same `seq` are duplicates.
READING_COLUMNS = {"seq": "bigint", **PAYLOAD_COLUMNS}

DERIVED_METRIC_COLUMNS = {"sensor_avg": "double", "motor_total": "bigint"}

SNAPSHOT_COLUMNS = {
    "device_id": "bigint",
    **MEASURE_COLUMNS,
    **DERIVED_METRIC_COLUMNS,
    "is_fail": "boolean",
    "time_text": "string",
}

ERROR_METRIC_COLUMNS = {
    "total_count": "bigint",
    "error_count": "bigint",
    "error_rate": "double",
}

HOUR_PARTITION_COLUMNS = {
    "year": "int",
    "month": "string",
    "day": "string",
    "hour": "string",
}
MINUTE_PARTITION_COLUMNS = {**HOUR_PARTITION_COLUMNS, "minute": "string"}

MESSAGE_COLUMNS = {
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "arrived_at": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

DEVICE_COLUMNS = {"device_id": "bigint", "poller": "string", "url": "string"}

POLL_ATTEMPT_COLUMNS = {
    "request_id": "bigint",
    "cycle_id": "bigint",
    "device_id": "bigint",
    "attempt": "int",
    "requested_at": "timestamp",
    "elapsed_ms": "int",
    "http_status": "int",
    "body": "string",
}

# Maps column names to JSON field names where they differ.
_WIRE_NAMES = {"time_text": "time", "device_id": "DeviceId", "is_fail": "isFail"}


def wire_name(column: str) -> str:
    """Return a column's field name in JSON messages and documents."""
    return _WIRE_NAMES.get(column, column)


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def wire_struct(columns: Columns) -> str:
    """Return a struct type string for the columns, using their JSON field names."""
    fields = (
        f"`{wire_name(name)}`: {data_type}" for name, data_type in columns.items()
    )
    return f"struct<{', '.join(fields)}>"


def to_wire(columns: Iterable[str]) -> list[str]:
    """Return select expressions that alias the columns to their JSON field names."""
    return [f"{name} AS `{wire_name(name)}`" for name in columns]


def from_wire(struct_expr: str, columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to an expression that extracts its field from `struct_expr`."""
    return {name: f"{struct_expr}.`{wire_name(name)}`" for name in columns}
