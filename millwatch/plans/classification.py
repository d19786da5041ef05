"""Queries for classifying readings by status."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.repair import repair_check_rows
from millwatch.operators.audits import compare_rule_sets
from millwatch.operators.classify import FLAGS, classify, classify_status
from millwatch.operators.ordering import add_global_row_number
from millwatch.plans.replays import create_alert_topic, create_warehouse_with_status
from millwatch.plans.shared_sql import (
    ALL_IN_RANGE,
    CLASSIFIED_CTE,
    UNPIVOT_MEASURES,
    LENIENT_TIME_PATTERN,
    MEASURE_LIST,
)
from millwatch.schemas import (
    DERIVED_METRIC_COLUMNS,
    MINUTE_PARTITION_COLUMNS,
    READING_COLUMNS,
    SNAPSHOT_COLUMNS,
)
from millwatch.sinks.files import SNAPSHOT_ORDER
from millwatch.sources.captures import read_table, stream_table
from millwatch.sources.files import read_snapshot
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.classification import (
    INTERVAL_SNAPSHOT_COLUMNS,
    start_classification,
    start_interval_snapshot,
)
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams


def status_classification_stream(spark: SparkSession, capture: str) -> DataFrame:
    """Stream all readings through the classifier to every sink and return the status tables."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_table(spark, capture, "readings")
    alert_topic = create_alert_topic(warehouse)
    await_streams(
        start_classification(
            readings, warehouse, alert_topic, every_seconds=AVAILABLE_NOW
        )
    )
    return warehouse.status.read().selectExpr(
        *READING_COLUMNS,
        "ts",
        *DERIVED_METRIC_COLUMNS,
        "processed_at",
        *MINUTE_PARTITION_COLUMNS,
        "status",
    )


def reading_validity_flags(spark: SparkSession, capture: str) -> DataFrame:
    """Return each reading's nine validity flags, showing which rule determined its status."""
    return classify(read_table(spark, capture, "readings")).selectExpr(
        "seq", *FLAGS, "status"
    )


READING_VALIDITY_FLAGS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT seq, device_id BETWEEN 1 AND 100 AS valid_device, ts IS NOT NULL AS valid_time,
    true AS valid_is_fail, sensor1 BETWEEN 0 AND 100 AS valid_s1,
    sensor2 BETWEEN 0 AND 100 AS valid_s2, sensor3 BETWEEN 0 AND 150 AS valid_s3,
    motor1 BETWEEN 0 AND 2000 AS valid_m1, motor2 BETWEEN 0 AND 1500 AS valid_m2,
    motor3 BETWEEN 0 AND 1800 AS valid_m3, status
FROM classified
"""


def strict_status_classification(spark: SparkSession, capture: str) -> DataFrame:
    """Return each reading's default and strict status (device ID and sensor values required)."""
    classified = classify(read_table(spark, capture, "readings"))
    with_strict_status = classify_status(
        classified, strict=True, column="strict_status"
    )
    return with_strict_status.selectExpr("seq", "device_id", "status", "strict_status")


STRICT_STATUS_CLASSIFICATION_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT seq, device_id, status,
    if(device_id IS NULL OR sensor_avg IS NULL, 'CHECK', status) AS strict_status
FROM classified
"""


def rule_set_what_if(spark: SparkSession, capture: str) -> DataFrame:
    """Count the readings that would change status under each candidate rule set."""
    readings = read_table(spark, capture, "readings")
    return compare_rule_sets(readings, read_table(spark, capture, "quality_rules"))


RULE_SET_WHAT_IF_SQL = f"""
WITH {CLASSIFIED_CTE},
broken AS (
    SELECT DISTINCT seq, rule_set, true AS is_broken
    FROM (SELECT seq, {UNPIVOT_MEASURES} FROM classified) JOIN quality_rules USING (measure_name)
    WHERE isnan(value) OR value < low_limit OR value > high_limit
),
trials AS (
    SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM quality_rules)) AS rule_set
    FROM classified
)
SELECT rule_set, status AS current_status,
    CASE WHEN status = 'CHECK' THEN 'CHECK' WHEN is_fail OR is_broken THEN 'ALERT'
        ELSE 'NORMAL' END AS new_status,
    count(*) AS row_count
FROM trials LEFT JOIN broken USING (seq, rule_set) GROUP BY 1, 2, 3
"""


def check_row_repair(spark: SparkSession, capture: str) -> DataFrame:
    """Repair CHECK rows and return the reclassified readings with their new time and status."""
    repaired = repair_check_rows(create_warehouse_with_status(spark, capture))
    return repaired.selectExpr("seq", "device_id", "time_text", "ts", "status")


CHECK_ROW_REPAIR_SQL = rf"""
WITH {CLASSIFIED_CTE},
repairable AS (
    SELECT *, try_cast(regexp_extract(time_text, '^.{{11}}[0-9:]+') AS TIMESTAMP) AS written,
        coalesce(nullif(regexp_extract(time_text[12:], '[+-].*'), ''), 'Z') AS zone
    FROM classified
    WHERE ts IS NULL AND device_id BETWEEN 1 AND 100 AND length(time_text) > 10
        AND regexp_full_match(time_text, '{LENIENT_TIME_PATTERN}')
)
SELECT seq, device_id, time_text, make_timestamp(epoch_us((written || zone)::TIMESTAMPTZ)) AS ts,
    if(is_fail OR NOT ({ALL_IN_RANGE}), 'ALERT', 'NORMAL') AS status
FROM repairable WHERE written IS NOT NULL
"""


def stream_batch_snapshot(spark: SparkSession, capture: str) -> DataFrame:
    """Stream all readings and return the snapshot of the latest 10-second collection window."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_table(spark, capture, "readings")
    await_streams(start_interval_snapshot(readings, warehouse, AVAILABLE_NOW))
    snapshot = read_snapshot(
        spark, warehouse.interval_snapshot.current, INTERVAL_SNAPSHOT_COLUMNS
    )
    return add_global_row_number(snapshot, SNAPSHOT_ORDER).selectExpr(
        "position", *SNAPSHOT_COLUMNS
    )


STREAM_BATCH_SNAPSHOT_SQL = f"""
WITH {CLASSIFIED_CTE},
batched AS (SELECT *, time_bucket(INTERVAL 10 SECOND, collected) AS batch FROM classified)
SELECT row_number() OVER (ORDER BY time_text NULLS FIRST, seq) AS position, device_id,
    {MEASURE_LIST}, sensor_avg, motor_total, is_fail, time_text
FROM batched WHERE batch = (SELECT max(batch) FROM batched)
"""
