"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millwatch.schemas import PAYLOAD_COLUMNS, wire_name
from millwatch.sources.captures import TABLES

NEW_YEAR = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    """Return the timestamp `seconds` after `NEW_YEAR`. All test timestamps are in UTC."""
    return NEW_YEAR + timedelta(seconds=seconds)


def reading(seq=1, second=0, **overrides):
    """Build a normal reading, with optional field overrides."""
    return {
        "seq": seq,
        "time_text": f"{at(second).isoformat()}Z",
        "device_id": 7,
        "sensor1": 50.0,
        "sensor2": 60.0,
        "sensor3": 70.0,
        "motor1": 1000,
        "motor2": 900,
        "motor3": 800,
        "is_fail": False,
        "collected_at": at(second + 0.25).isoformat(),
        **overrides,
    }


def payload(row=None, **members):
    """Serialize a reading to JSON. `members` overrides fields with raw JSON; None omits a field."""
    row = row or reading()
    fields = {
        wire_name(name): json.dumps(row[name]) for name in PAYLOAD_COLUMNS
    } | members
    return (
        "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None) + "}"
    )


def parse_json_object(text):
    """Parse the text into a dict, or return None if it is not a JSON object."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def message(offset, value=None, second=0, key="7", partition=0):
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "arrived_at": at(second),
        "msg_key": key,
        "msg_value": value,
    }


def arrow_table(table_name, records):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def frame(spark, table_name, records):
    return spark.createDataFrame(arrow_table(table_name, records))


def write_capture(directory, **tables):
    """Write a capture as Parquet files. Unspecified tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def add_file(directory, table_name, records):
    """Atomically add a Parquet file to a streaming source directory."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / ".incomplete"
    pq.write_table(arrow_table(table_name, records), temp_path)
    temp_path.rename(directory / f"file-{len(list(directory.iterdir())):04d}.parquet")


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_records(table):
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_capture_records(capture, table_name):
    return _to_records(pq.read_table(f"{capture}/{table_name}.parquet"))


def records(df):
    return _to_records(df.toArrow())


def rows(df, *columns):
    selected = df.select(*columns) if columns else df
    return [tuple(record.values()) for record in records(selected)]


def run_sql(capture, statement):
    """Run a DuckDB query against a capture and return the column names and rows."""
    with duckdb.connect() as connection:
        # Load tables: with views, DuckDB relies on Parquet min/max statistics, which exclude NaN.
        for table_name in TABLES:
            connection.execute(
                f"CREATE TABLE {table_name} AS FROM '{capture}/{table_name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, capture, statement):
    columns, expected = run_sql(capture, statement)
    assert_same_rows(rows(df, *columns), expected)


@contextmanager
def stopped_at(owner, step, calls_before=0):
    """Patch `step` on `owner` to crash after `calls_before` calls, and assert that the block raises."""
    original = getattr(owner, step)
    remaining_calls = iter(range(calls_before))

    def inject_failure(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise RuntimeError("power cut")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(owner, step, inject_failure)
        yield
