"""Queries for ingestion from the reading topic into the raw table."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.backfill import backfill
from millwatch.jobs.readmission import MESSAGE_KEY, read_quarantined_messages, readmit
from millwatch.jobs.screening import validate_messages
from millwatch.operators.gate import (
    compute_arrival_funnel,
    bucket_by_second,
    ingest_gate,
    count_rejects_by_key,
    profile_schema_drift,
)
from millwatch.plans.shared_sql import (
    VALIDATED_CTE,
    HOURLY_CTE,
    MEASURE_LIST,
    classified_sql,
)
from millwatch.schemas import MINUTE_PARTITION_COLUMNS, PAYLOAD_COLUMNS
from millwatch.sources.captures import captured_topic, read_table
from millwatch.sources.topics import FileTopic
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.landing import start_landing, start_message_dedup
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams


def raw_landing_stream(spark: SparkSession, capture: str) -> DataFrame:
    """Run the landing stream over the reading topic and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    topic = captured_topic(spark, capture, "sensor_messages")
    await_streams(start_landing(topic, warehouse, AVAILABLE_NOW))
    raw_df = warehouse.raw.read()
    return raw_df.selectExpr(
        "topic_partition", "topic_offset", *PAYLOAD_COLUMNS, *MINUTE_PARTITION_COLUMNS
    )


RAW_LANDING_STREAM_SQL = f"""
WITH {VALIDATED_CTE}
SELECT topic_partition, topic_offset, time_text, device_id, {MEASURE_LIST}, is_fail, collected_at,
    year(written)::INT AS year, strftime(written, '%m') AS month, strftime(written, '%d') AS day,
    strftime(written, '%H') AS hour, strftime(written, '%M') AS minute
FROM landed
"""


def ingest_gate_verdicts(spark: SparkSession, capture: str) -> DataFrame:
    """Return `accepted` or the first failed check for each message, and quarantine rejects."""
    messages = read_table(spark, capture, "sensor_messages")
    return validate_messages(messages, Warehouse.scratch(spark).quarantine)


INGEST_GATE_VERDICTS_SQL = (
    f"WITH {VALIDATED_CTE} SELECT topic_partition, topic_offset, verdict FROM gated"
)


def quarantine_by_device(spark: SparkSession, capture: str) -> DataFrame:
    """Count rejected messages by device and reason to help identify faulty firmware."""
    return count_rejects_by_key(
        ingest_gate(read_table(spark, capture, "sensor_messages"))
    )


QUARANTINE_BY_DEVICE_SQL = f"""
WITH {VALIDATED_CTE}
SELECT msg_key, verdict, count(*) AS message_count, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen, count(*) / sent AS share
FROM (SELECT *, count(*) OVER (PARTITION BY msg_key) AS sent FROM gated)
WHERE verdict <> 'accepted' GROUP BY msg_key, verdict, sent
"""


def ingest_second_buckets(spark: SparkSession, capture: str) -> DataFrame:
    """Count accepted readings per second of event time."""
    return bucket_by_second(ingest_gate(read_table(spark, capture, "sensor_messages")))


INGEST_SECOND_BUCKETS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT strftime(written, '%Y%m%d%H%M%S') AS second_key, count(*) AS row_count FROM landed GROUP BY 1
"""


def ingest_funnel(spark: SparkSession, capture: str) -> DataFrame:
    """Count messages per arrival hour by outcome: rejected, NORMAL, ALERT or CHECK."""
    return compute_arrival_funnel(
        ingest_gate(read_table(spark, capture, "sensor_messages"))
    )


INGEST_FUNNEL_SQL = f"""
WITH {VALIDATED_CTE}, {classified_sql("landed")}
SELECT date_trunc('hour', gated.arrived_at) AS hour_start, count(*) AS received_count,
    count(*) FILTER (status IS NULL) AS rejected_count,
    count(*) FILTER (status = 'NORMAL') AS normal_count,
    count(*) FILTER (status = 'ALERT') AS alert_count,
    count(*) FILTER (status = 'CHECK') AS check_count
FROM gated LEFT JOIN classified USING (topic_partition, topic_offset) GROUP BY 1
"""


def messages_to_error_summary(spark: SparkSession, capture: str) -> DataFrame:
    """Backfill the raw, status and summary tables from the topic and return the summary."""
    warehouse = Warehouse.scratch(spark)
    backfill(captured_topic(spark, capture, "sensor_messages"), warehouse)
    return warehouse.summary.read().selectExpr(*warehouse.summary.columns)


MESSAGES_TO_ERROR_SUMMARY_SQL = (
    f"WITH {VALIDATED_CTE}, {classified_sql('landed')}, {HOURLY_CTE} FROM hourly"
)


def payload_schema_drift(spark: SparkSession, capture: str) -> DataFrame:
    """Profile the JSON members and types in device payloads to detect schema drift."""
    return profile_schema_drift(read_table(spark, capture, "sensor_messages"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {VALIDATED_CTE},
members AS (
    SELECT arrived_at, member.key AS member_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type
    FROM decoded, json_each(doc) AS member
)
SELECT member_name, json_type, count(*) AS message_count, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen,
    regexp_full_match(member_name || ' ' || json_type,
        '(time|collected_at) string|(DeviceId|(sensor|motor)[123]) number|isFail boolean')
        AS expected
FROM members GROUP BY 1, 2
"""


def stream_message_dedup(spark: SparkSession, capture: str) -> DataFrame:
    """Deduplicate resent messages on the reading topic with a streaming query."""
    warehouse = Warehouse.scratch(spark)
    topic = captured_topic(spark, capture, "sensor_messages")
    await_streams(start_message_dedup(topic, warehouse, AVAILABLE_NOW))
    deduplicated = FileTopic(spark, warehouse.unique_messages).read()
    return deduplicated.selectExpr(
        "msg_key", "msg_value", "topic_partition", "topic_offset"
    )


def quarantine_readmission(spark: SparkSession, capture: str) -> DataFrame:
    """Reprocess quarantined messages and report whether each was readmitted to the raw table."""
    warehouse = Warehouse.scratch(spark)
    topic = captured_topic(spark, capture, "sensor_messages")
    await_streams(start_landing(topic, warehouse, AVAILABLE_NOW))
    readmit(warehouse)
    last_commit = warehouse.raw.journal.last()
    readmitted = warehouse.raw.read(last_commit["folders"]).where(
        f"load = '{last_commit['load']}'"
    )
    readings = readmitted.selectExpr(
        *MESSAGE_KEY, "true AS readmitted", *PAYLOAD_COLUMNS
    ).drop("collected_at")
    quarantined = read_quarantined_messages(warehouse).selectExpr(
        *MESSAGE_KEY, "false AS readmitted"
    )
    return readings.unionByName(quarantined, allowMissingColumns=True)
