"""Queries that run individual pipeline stages on a capture to inspect their output."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millwatch.hours import Hour
from millwatch.operators import classify, gate, gauges, notifications, summary, wire
from millwatch.operators.documents import snapshot_rows
from millwatch.operators.frames import aggregate
from millwatch.operators.ordering import add_global_row_number
from millwatch.plans.gauges import STREAM_GAUGE_STATE_SQL
from millwatch.plans.replays import REPORT_HOUR, create_warehouse_with_status
from millwatch.plans.shared_sql import (
    CLASSIFIED_CTE,
    VALIDATED_CTE,
    LENIENT_TIME_PATTERN,
    MEASURE_LIST,
)
from millwatch.plans.words import restore_text_files
from millwatch.rules import MEASURES
from millwatch.schemas import (
    DERIVED_METRIC_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    MINUTE_PARTITION_COLUMNS,
    READING_COLUMNS,
    SNAPSHOT_COLUMNS,
)
from millwatch.sinks.files import SNAPSHOT_ORDER, write_snapshot
from millwatch.sources import files
from millwatch.sources.captures import read_table
from millwatch.storage.scratch import checkpoint_dataframe, new_scratch_path

_OFFSET_COLUMNS = ("topic_partition", "topic_offset")


def _load_readings(spark: SparkSession, capture: str) -> DataFrame:
    return read_table(spark, capture, "readings")


def _load_validated_messages(spark: SparkSession, capture: str) -> DataFrame:
    return gate.ingest_gate(read_table(spark, capture, "sensor_messages"))


def _load_readings_with_metrics(spark: SparkSession, capture: str) -> DataFrame:
    return classify.derive_metrics(
        classify.fill_defaults(_load_readings(spark, capture))
    )


def decode_messages(spark: SparkSession, capture: str) -> DataFrame:
    """Check whether each message on the reading topic decodes to a JSON object."""
    decoded_df = gate.decode_messages(read_table(spark, capture, "sensor_messages"))
    return decoded_df.selectExpr(*_OFFSET_COLUMNS, "is_object")


DECODE_MESSAGES_SQL = f"""
WITH {VALIDATED_CTE} SELECT topic_partition, topic_offset, doc IS NOT NULL AS is_object FROM decoded
"""


def check_required_fields(spark: SparkSession, capture: str) -> DataFrame:
    """Check whether each message has the required time and device ID fields."""
    decoded_df = gate.decode_messages(read_table(spark, capture, "sensor_messages"))
    return gate.check_required_fields(decoded_df).selectExpr(
        *_OFFSET_COLUMNS, "has_required"
    )


CHECK_REQUIRED_FIELDS_SQL = f"""
WITH {VALIDATED_CTE} SELECT topic_partition, topic_offset, has_required FROM gated
"""


def check_iso_time(spark: SparkSession, capture: str) -> DataFrame:
    """Check whether each reading's timestamp would pass ingest validation."""
    checked_df = gate.check_iso_time(_load_readings(spark, capture))
    return checked_df.selectExpr("seq", "time_text", "has_iso_time")


CHECK_ISO_TIME_SQL = f"""
SELECT seq, time_text, coalesce(regexp_full_match(time_text, '{LENIENT_TIME_PATTERN}')
    AND try_cast(left(time_text, 10) AS DATE) IS NOT NULL, false) AS has_iso_time
FROM readings
"""


def coerce_numeric(spark: SparkSession, capture: str) -> DataFrame:
    """Return the coerced numeric fields of every message, including rejected ones."""
    return gate.add_reading_columns(
        _load_validated_messages(spark, capture)
    ).selectExpr(*_OFFSET_COLUMNS, "device_id", *MEASURES)


COERCE_NUMERIC_SQL = f"""
WITH {VALIDATED_CTE}
SELECT topic_partition, topic_offset, device_id, nullif(COLUMNS('sensor'), 'NaN'::DOUBLE),
    motor1, motor2, motor3
FROM gated
"""


def fill_defaults(spark: SparkSession, capture: str) -> DataFrame:
    """Return the readings with null motor speeds and failure flags set to their defaults."""
    return classify.fill_defaults(_load_readings(spark, capture))


FILL_DEFAULTS_SQL = (
    f"WITH {CLASSIFIED_CTE} SELECT * EXCLUDE (ts, collected) FROM filled"
)


def derive_metrics(spark: SparkSession, capture: str) -> DataFrame:
    """Compute each reading's sensor mean and motor total."""
    return _load_readings_with_metrics(spark, capture).selectExpr(
        "seq", *DERIVED_METRIC_COLUMNS
    )


DERIVE_METRICS_SQL = (
    f"WITH {CLASSIFIED_CTE} SELECT seq, sensor_avg, motor_total FROM classified"
)


def parse_event_time(spark: SparkSession, capture: str) -> DataFrame:
    """Return each reading's raw time string and the event time parsed by the classifier."""
    return classify.parse_event_time(_load_readings(spark, capture)).selectExpr(
        "seq", "time_text", "ts"
    )


PARSE_EVENT_TIME_SQL = f"WITH {CLASSIFIED_CTE} SELECT seq, time_text, ts FROM timed"


def time_partitions(spark: SparkSession, capture: str) -> DataFrame:
    """Derive each reading's partition columns from its event time."""
    parsed_df = classify.parse_event_time(_load_readings(spark, capture))
    return classify.add_time_partitions(parsed_df).selectExpr(
        "seq", *MINUTE_PARTITION_COLUMNS
    )


TIME_PARTITIONS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT seq, year(ts)::INT AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
    strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute
FROM timed
"""


def classify_status(spark: SparkSession, capture: str) -> DataFrame:
    """Return the readings with defaults, event time and status, without writing them."""
    return classify.classify(_load_readings(spark, capture)).selectExpr(
        *READING_COLUMNS, "ts", "status"
    )


CLASSIFY_STATUS_SQL = f"""
WITH {CLASSIFIED_CTE} SELECT * EXCLUDE (collected, sensor_avg, motor_total) FROM classified
"""


def route_by_status(spark: SparkSession, capture: str) -> DataFrame:
    """Count readings per device for each of the three status routes."""
    classified_df = classify.classify(_load_readings(spark, capture))
    counts_df = checkpoint_dataframe(
        aggregate(classified_df, ["status", "device_id"], row_count="count(*)")
    )
    route_dfs = (
        status_df.selectExpr(f"'{status}' AS route", "device_id", "row_count")
        for status, status_df in classify.route_by_status(counts_df).items()
    )
    return reduce(DataFrame.union, route_dfs)


ROUTE_BY_STATUS_SQL = f"""
WITH {CLASSIFIED_CTE} SELECT status AS route, device_id, count(*) AS row_count
FROM classified GROUP BY 1, 2
"""


def filter_known_devices(spark: SparkSession, capture: str) -> DataFrame:
    """Return the device and status of readings with a non-null device ID, as summaries require."""
    filtered_df = classify.filter_known_devices(
        classify.classify(_load_readings(spark, capture))
    )
    return filtered_df.selectExpr("seq", "device_id", "status")


FILTER_KNOWN_DEVICES_SQL = f"""
WITH {CLASSIFIED_CTE} SELECT seq, device_id, status FROM classified WHERE device_id IS NOT NULL
"""


def filter_previous_hour(
    spark: SparkSession,
    capture: str,
    as_of: datetime = datetime(2025, 1, 1, 0, 10, tzinfo=UTC),
) -> DataFrame:
    """Return the classified readings from the last full clock hour before `as_of`."""
    return summary.filter_hour(classify_status(spark, capture), Hour.before(as_of))


FILTER_PREVIOUS_HOUR_SQL = (
    f"{CLASSIFY_STATUS_SQL} WHERE strftime(ts, '%Y%m%d%H') = '2024123123'"
)


def sink_status_by_hour(spark: SparkSession, capture: str) -> DataFrame:
    """Write the status tables and count the rows in each partition."""
    status_df = create_warehouse_with_status(spark, capture).status.read()
    return aggregate(
        status_df, ["status", *HOUR_PARTITION_COLUMNS], row_count="count(*)"
    )


SINK_STATUS_BY_HOUR_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT status, year(ts)::INT AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
    strftime(ts, '%H') AS hour, count(*) AS row_count
FROM classified GROUP BY ALL
"""


def scan_status_hour(
    spark: SparkSession, capture: str, hour: Hour = REPORT_HOUR
) -> DataFrame:
    """Read one hourly partition of the ALERT table."""
    alerts_df = create_warehouse_with_status(spark, capture).status.read_hour(
        hour, ["ALERT"]
    )
    return alerts_df.selectExpr(*READING_COLUMNS, "ts", "status")


SCAN_STATUS_HOUR_SQL = f"""{CLASSIFY_STATUS_SQL}
WHERE status = 'ALERT' AND strftime(ts, '%Y%m%d%H') = '2025010100'
"""


def order_snapshot(spark: SparkSession, capture: str) -> DataFrame:
    """Return all readings with the snapshot columns, numbered in snapshot sort order."""
    snapshot_df = _load_readings_with_metrics(spark, capture).selectExpr(
        "seq", *SNAPSHOT_COLUMNS
    )
    return add_global_row_number(snapshot_df, SNAPSHOT_ORDER).selectExpr(
        "position", *SNAPSHOT_COLUMNS
    )


ORDER_SNAPSHOT_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT row_number() OVER (ORDER BY time_text NULLS FIRST, seq) AS position, device_id,
    {MEASURE_LIST}, sensor_avg, motor_total, is_fail, time_text
FROM classified
"""


def scan_snapshot_json(spark: SparkSession, capture: str) -> DataFrame:
    """Write a snapshot of all readings and read it back as the gauge export does.

    NaN and infinity become null because JSON cannot represent them.
    """
    snapshot_dir = new_scratch_path(spark)
    write_snapshot(_load_readings_with_metrics(spark, capture), snapshot_dir)
    return snapshot_rows(
        files.read_documents(spark, snapshot_dir, "snapshot")
    ).selectExpr(*SNAPSHOT_COLUMNS)


SCAN_SNAPSHOT_JSON_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT device_id, if(isfinite(COLUMNS('sensor[123]')), COLUMNS('sensor[123]'), NULL),
    motor1, motor2, motor3, if(isfinite(sensor_avg), sensor_avg, NULL) AS sensor_avg, motor_total,
    is_fail, time_text
FROM classified
"""


def latest_gauges(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the latest gauges in batch mode, as a reference for the streaming state."""
    return gauges.get_latest_gauges(_load_readings(spark, capture))


LATEST_GAUGES_SQL = STREAM_GAUGE_STATE_SQL


def render_gauges(spark: SparkSession, capture: str) -> DataFrame:
    """Render the latest gauges as the lines of a metrics scrape response."""
    return gauges.render_gauges(latest_gauges(spark, capture))


def encode_readings(spark: SparkSession, capture: str) -> DataFrame:
    """Serialize readings as messages for the reading topic, without publishing them."""
    return wire.encode_readings(_load_readings(spark, capture))


def encode_alerts(spark: SparkSession, capture: str) -> DataFrame:
    """Serialize ALERT readings as messages for the alert topic, without publishing them."""
    return wire.encode_alerts(classify.classify(_load_readings(spark, capture)))


def format_alerts(spark: SparkSession, capture: str) -> DataFrame:
    """Format each alert as a chat message without posting it. Skipped alerts yield null."""
    formatted_df = notifications.format_alerts(
        read_table(spark, capture, "alert_messages")
    )
    return formatted_df.selectExpr(*_OFFSET_COLUMNS, "message")


def scan_text_lines(spark: SparkSession, capture: str) -> DataFrame:
    """Read the text file lines used as input by the word count queries."""
    return files.read_text_lines(spark, restore_text_files(spark, capture))


SCAN_TEXT_LINES_SQL = r"""
SELECT unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) AS line FROM text_lines
"""
