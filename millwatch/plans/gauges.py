"""Queries for monitoring gauges and their source documents."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.hours import Hour
from millwatch.jobs.gauges import export_gauges, read_scrape, write_scrape
from millwatch.operators.classify import classify, build_fleet_timeline
from millwatch.operators.documents import (
    compute_gauge_changes,
    snapshot_rows,
    summary_rows,
)
from millwatch.operators.frames import ensure_parallelism
from millwatch.operators.gauges import (
    build_gauge_samples,
    build_gauge_table,
    get_latest_gauges,
)
from millwatch.operators.scrapes import SCRAPE_SECONDS, build_scrape_series
from millwatch.operators.summary import compute_error_summary, filter_hour
from millwatch.plans.replays import REPORT_HOUR
from millwatch.plans.shared_sql import (
    CLASSIFIED_CTE,
    HOURLY_CTE,
    MEASURE_LIST,
    TIMELINE_CTE,
    json_sql,
)
from millwatch.sources.captures import read_table, stream_table
from millwatch.sources.files import scan_or_empty
from millwatch.storage.warehouse import GAUGE_COLUMNS, Warehouse
from millwatch.streaming.live_tables import start_live_gauges
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams

_DOCUMENTS_CTE = f"""
elements AS (
    SELECT file_id, written_at, element.key::INT + 1 AS position, element.value AS doc
    FROM exporter_files, json_each({json_sql("content", "ARRAY")}) AS element
    WHERE kind = 'snapshot' QUALIFY bool_and(element.type = 'OBJECT') OVER (PARTITION BY file_id)
),
entries AS (
    SELECT file_id, written_at, entry.key AS device, entry.value AS doc
    FROM exporter_files, json_each({json_sql("content")}) AS entry
    WHERE kind = 'summary'
    QUALIFY bool_and(entry.type = 'OBJECT') OVER (PARTITION BY file_id)
        AND entry.id = max(entry.id) OVER (PARTITION BY file_id, entry.key)
)"""

_SAMPLES_CTE = f"""{CLASSIFIED_CTE},
samples AS (
    UNPIVOT (
        SELECT seq, ts, device_id::VARCHAR AS device,
            COLUMNS('sensor|motor|is_fail')::DOUBLE
        FROM classified WHERE device_id IS NOT NULL
    ) ON {MEASURE_LIST}, is_fail, sensor_avg, motor_total INTO NAME metric VALUE value
)"""


def _cast_member_sql(member: str, data_type: str) -> str:
    type_pattern = {"BIGINT": "U?BIGINT", "DOUBLE": "U?BIGINT|DOUBLE"}.get(
        data_type, data_type
    )
    return f"""CASE WHEN regexp_full_match(json_type(doc, '{member}'), '{type_pattern}')
        THEN try_cast(doc ->> '{member}' AS {data_type}) END"""


def _members_sql(data_type: str, *members: str) -> str:
    return ", ".join(
        f"{_cast_member_sql(member, data_type)} AS {member}" for member in members
    )


def gauge_export(spark: SparkSession, capture: str) -> DataFrame:
    """Export gauges from all captured documents and read them back from the scrape output."""
    warehouse = Warehouse.scratch(spark)
    export_gauges(
        warehouse, ensure_parallelism(read_table(spark, capture, "exporter_files"))
    )
    return read_scrape(warehouse)


GAUGE_EXPORT_SQL = f"""
WITH {_DOCUMENTS_CTE},
writes AS (
    SELECT written_at, file_id, position, doc ->> 'DeviceId' AS device,
        replace(member.key, 'isFail', 'is_fail') AS metric, member.type, member.value
    FROM elements, json_each(doc) AS member
    WHERE regexp_full_match(member.key, '(sensor|motor)[123]|sensor_avg|motor_total|isFail')
    UNION ALL
    SELECT written_at, file_id, 0, device, member.key || '_summary', member.type, member.value
    FROM entries, json_each(doc) AS member
    WHERE member.key IN ('total_count', 'error_count', 'error_rate')
)
SELECT metric, device, last(value::DOUBLE ORDER BY written_at, file_id, position) AS value
FROM writes WHERE device IS NOT NULL AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
GROUP BY 1, 2
"""


def snapshot_file_rows(spark: SparkSession, capture: str) -> DataFrame:
    """Parse each snapshot document into typed rows."""
    return snapshot_rows(
        ensure_parallelism(read_table(spark, capture, "exporter_files"))
    )


SNAPSHOT_FILE_ROWS_SQL = f"""
WITH {_DOCUMENTS_CTE}
SELECT file_id, position, {_cast_member_sql("DeviceId", "BIGINT")} AS device_id,
    {_members_sql("DOUBLE", "sensor1", "sensor2", "sensor3")},
    {_members_sql("BIGINT", "motor1", "motor2", "motor3")},
    {_members_sql("DOUBLE", "sensor_avg")}, {_members_sql("BIGINT", "motor_total")},
    {_cast_member_sql("isFail", "BOOLEAN")} AS is_fail, {_cast_member_sql("time", "VARCHAR")} AS time_text
FROM elements
"""


def summary_file_rows(spark: SparkSession, capture: str) -> DataFrame:
    """Parse each summary document into one row per device."""
    return summary_rows(read_table(spark, capture, "exporter_files"))


SUMMARY_FILE_ROWS_SQL = f"""
WITH {_DOCUMENTS_CTE}
SELECT file_id, device, make_timestamp(epoch_us(written_at)) AS written_at,
    {_members_sql("BIGINT", "total_count", "error_count")}, {_members_sql("DOUBLE", "error_rate")}
FROM entries
"""


def gauge_sample_history(spark: SparkSession, capture: str) -> DataFrame:
    """Unpivot all readings into long-format gauge samples for backfilling a monitoring store."""
    return build_gauge_samples(read_table(spark, capture, "readings"))


GAUGE_SAMPLE_HISTORY_SQL = f"WITH {_SAMPLES_CTE} FROM samples"


def stream_gauge_state(spark: SparkSession, capture: str) -> DataFrame:
    """Stream all readings and return the resulting live gauge table."""
    warehouse = Warehouse.scratch(spark)
    await_streams(
        start_live_gauges(
            stream_table(spark, capture, "readings"), warehouse, AVAILABLE_NOW
        )
    )
    return scan_or_empty(spark, warehouse.gauges.current, GAUGE_COLUMNS)


STREAM_GAUGE_STATE_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT DISTINCT ON (metric, device) metric, device, value, ts, seq
FROM samples ORDER BY ts DESC NULLS LAST, seq DESC
"""


def device_gauge_table(
    spark: SparkSession, capture: str, hour: Hour = REPORT_HOUR
) -> DataFrame:
    """Build the scrape output's twelve gauges per device directly from the readings."""
    warehouse = Warehouse.scratch(spark)
    readings = read_table(spark, capture, "readings")
    summary = compute_error_summary(filter_hour(classify(readings), hour))
    write_scrape(warehouse, build_gauge_table(get_latest_gauges(readings), summary))
    return read_scrape(warehouse)


DEVICE_GAUGE_TABLE_SQL = f"""
WITH {CLASSIFIED_CTE}, {HOURLY_CTE}
SELECT metric, device, value FROM ({STREAM_GAUGE_STATE_SQL})
UNION ALL
SELECT unnest(['total_count_summary', 'error_count_summary', 'error_rate_summary']),
    device_id::VARCHAR, unnest([total_count, error_count, round_even(error_rate, 2)])
FROM hourly WHERE hour_start = '2025-01-01 00:00:00'
"""


def gauge_scrape_series(spark: SparkSession, capture: str) -> DataFrame:
    """Simulate scraping each device's sensor gauges every 10 seconds."""
    return build_scrape_series(
        build_fleet_timeline(read_table(spark, capture, "readings"))
    )


GAUGE_SCRAPE_SERIES_SQL = f"""
WITH {TIMELINE_CTE},
states AS (
    SELECT device_id, ts, last_value(COLUMNS('sensor') IGNORE NULLS) OVER (
        PARTITION BY device_id ORDER BY ts, seq)
    FROM timeline QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
),
scrapes AS (
    SELECT interval_start + INTERVAL 10 SECOND AS scrape_at,
        unnest((SELECT list(DISTINCT device_id) FROM timeline)) AS device_id
    FROM (SELECT DISTINCT time_bucket(INTERVAL 10 SECOND, ts) AS interval_start FROM timeline)
)
SELECT scrape_at, scrapes.device_id, sensor1, sensor2, sensor3,
    epoch(scrape_at - ts)::BIGINT AS age_seconds
FROM scrapes ASOF JOIN states ON scrapes.device_id = states.device_id AND scrape_at > ts
"""


def periodic_gauge_refresh(spark: SparkSession, capture: str) -> DataFrame:
    """Return every gauge change when the captured documents are reloaded every 10 seconds."""
    return compute_gauge_changes(
        read_table(spark, capture, "exporter_files"), SCRAPE_SECONDS
    )
