"""Queries for polling devices and publishing to the reading topic."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.polling import poll_once
from millwatch.operators.polling import (
    find_cycle_overruns,
    schedule_cycles,
    compute_poll_health,
)
from millwatch.operators.wire import decode_published, encode_readings
from millwatch.plans.replays import create_reading_topic
from millwatch.plans.shared_sql import json_sql
from millwatch.schemas import PAYLOAD_COLUMNS
from millwatch.sources.captures import read_table
from millwatch.sources.devices import ReplayDeviceClient
from millwatch.storage.warehouse import Warehouse


def device_poll_publish(spark: SparkSession, capture: str) -> DataFrame:
    """Run the poller against captured device responses and return the published messages."""
    warehouse = Warehouse.scratch(spark)
    client = ReplayDeviceClient(read_table(spark, capture, "poll_attempts"))
    return poll_once(client, create_reading_topic(warehouse), warehouse)


def reading_topic_replay(spark: SparkSession, capture: str) -> DataFrame:
    """Republish the stored readings to the topic and return the decoded messages."""
    topic = create_reading_topic(Warehouse.scratch(spark))
    topic.publish(encode_readings(read_table(spark, capture, "readings")), "replay")
    return decode_published(topic.read(), PAYLOAD_COLUMNS).selectExpr(
        "msg_key", "msg_value", "size(member_names) AS member_count", *PAYLOAD_COLUMNS
    )


def poll_health_report(spark: SparkSession, capture: str) -> DataFrame:
    """Count successful, retried and failed polls for each registered device."""
    attempts = read_table(spark, capture, "poll_attempts")
    return compute_poll_health(attempts, read_table(spark, capture, "devices"))


POLL_HEALTH_REPORT_SQL = f"""
WITH attempts AS (
    SELECT *, coalesce(http_status = 200 AND {json_sql("body")} IS NOT NULL, false) AS good
    FROM poll_attempts
)
SELECT device_id, poller, count(DISTINCT cycle_id) AS poll_count,
    count(DISTINCT cycle_id) FILTER (good AND attempt = 1) AS first_try_count,
    count(DISTINCT cycle_id) FILTER (good) - first_try_count AS retried_count,
    poll_count - first_try_count - retried_count AS failed_count,
    count(request_id) FILTER (http_status IS NULL) AS no_response_count,
    avg(elapsed_ms) FILTER (good) AS mean_good_ms
FROM devices LEFT JOIN attempts USING (device_id) GROUP BY 1, 2
"""


def poll_cycle_overruns(spark: SparkSession, capture: str) -> DataFrame:
    """Find cycles that exceeded the polling interval and the last device to finish in each."""
    return find_cycle_overruns(read_table(spark, capture, "poll_attempts"))


POLL_CYCLE_OVERRUNS_SQL = """
WITH attempts AS (
    SELECT *, epoch_us(requested_at) AS started, started + elapsed_ms::BIGINT * 1000 AS ended
    FROM poll_attempts
)
SELECT cycle_id, make_timestamp(min(started)) AS started_at,
    (max(ended) - min(started)) / 1e6 AS duration_seconds,
    count(DISTINCT device_id) AS device_count, count(*) AS attempt_count,
    first(device_id ORDER BY ended DESC, device_id) AS slowest_device_id
FROM attempts GROUP BY 1 HAVING duration_seconds > 10
"""


def paced_poll_loop(spark: SparkSession, capture: str) -> DataFrame:
    """Simulate each poller's schedule for the captured cycles, including overrun warnings."""
    attempts = read_table(spark, capture, "poll_attempts")
    return schedule_cycles(attempts, read_table(spark, capture, "devices"))
