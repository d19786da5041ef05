"""Queries for feed liveness, device activity and consumer lag."""

import math
from collections import defaultdict
from dataclasses import replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.literals import text
from millwatch.jobs.silence import raise_silence_alarms
from millwatch.operators.liveness import (
    detect_silence,
    detect_device_silences,
    compute_poll_coverage,
    compute_consumer_lag,
)
from millwatch.plans.shared_sql import CLASSIFIED_CTE, TIMELINE_CTE
from millwatch.rules import SILENCE_SECONDS
from millwatch.sinks.webhook import Sender, dry_run
from millwatch.sources.captures import captured_topic, read_table, stream_table
from millwatch.sources.files import empty_table
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.consumers import CONSUMED_MESSAGE_COLUMNS, ConsumerGroup
from millwatch.streaming.live_tables import read_sessions, start_sessions
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams
from millwatch.streaming.watchdog import start_watchdog


def feed_outages(spark: SparkSession, capture: str) -> DataFrame:
    """Find periods of more than 30 seconds with no messages on the reading topic."""
    return detect_silence(read_table(spark, capture, "sensor_messages"))


FEED_OUTAGES_SQL = """
SELECT silent_from, lead(silent_from) OVER (ORDER BY silent_from) AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT make_timestamp(epoch_us(arrived_at)) AS silent_from FROM sensor_messages)
QUALIFY silent_seconds > 30
"""


def feed_silence_alarms(
    spark: SparkSession, capture: str, sender: Sender | None = dry_run
) -> DataFrame:
    """Raise and return one alarm for every 30 seconds of each feed outage."""
    messages = read_table(spark, capture, "sensor_messages")
    alarms = raise_silence_alarms(Warehouse.scratch(spark), messages, sender, "capture")
    return alarms.selectExpr("alarm_at", "silent_since", "alarm_number")


FEED_SILENCE_ALARMS_SQL = f"""
SELECT silent_from + to_seconds(30 * alarm_number) AS alarm_at, silent_from AS silent_since,
    alarm_number
FROM (
    SELECT *, unnest(range(1, ceil(silent_seconds / 30)::BIGINT)) AS alarm_number
    FROM ({FEED_OUTAGES_SQL})
)
"""


def live_silence_watchdog(
    spark: SparkSession,
    capture: str,
    sender: Sender | None = dry_run,
    silence_seconds: float = SILENCE_SECONDS,
) -> DataFrame:
    """Run the watchdog on the reading topic and return its first alarm once the topic is idle.

    This uses wall-clock time, so it takes slightly longer than `silence_seconds`.
    """
    warehouse = Warehouse.scratch(spark)
    alarm_raised = Event()
    topic = captured_topic(spark, capture, "sensor_messages")
    watchdog = start_watchdog(
        topic, warehouse, sender, silence_seconds, on_alarm=alarm_raised.set
    )
    await_streams(watchdog, until=alarm_raised.is_set)
    return warehouse.silence_alarms.read().drop("load", "error")


def device_silence_gaps(spark: SparkSession, capture: str) -> DataFrame:
    """Find gaps in each device's messages, including ongoing gaps."""
    return detect_device_silences(read_table(spark, capture, "sensor_messages"))


DEVICE_SILENCE_GAPS_SQL = """
WITH arrivals AS (SELECT DISTINCT msg_key, epoch_us(arrived_at) AS micros FROM sensor_messages),
linked AS (
    SELECT *, lead(micros) OVER (PARTITION BY msg_key ORDER BY micros) AS next,
        max(micros) OVER () AS topic_end
    FROM arrivals
)
SELECT msg_key, make_timestamp(micros) AS silent_from, make_timestamp(next) AS resumed_at,
    (coalesce(next, topic_end) - micros) / 1e6 AS silent_seconds
FROM linked WHERE msg_key IS NOT NULL AND silent_seconds > 30
"""


def stream_device_sessions(spark: SparkSession, capture: str) -> DataFrame:
    """Sessionize each device's readings with a streaming query."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_table(spark, capture, "readings")
    await_streams(start_sessions(readings, warehouse, every_seconds=AVAILABLE_NOW))
    return read_sessions(warehouse)


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH {TIMELINE_CTE},
linked AS (
    SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts)) AS gap FROM timeline
),
numbered AS (
    SELECT *, sum(if(gap > 30, 1, 0)) OVER (PARTITION BY device_id ORDER BY ts) AS session
    FROM linked
)
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS reading_count,
    count(*) FILTER (is_fail) AS fail_count
FROM numbered GROUP BY device_id, session
"""


def hourly_poll_coverage(spark: SparkSession, capture: str) -> DataFrame:
    """Count how many of the 360 expected polls have a reading, per registered device and hour."""
    readings = read_table(spark, capture, "readings")
    return compute_poll_coverage(readings, read_table(spark, capture, "devices"))


HOURLY_POLL_COVERAGE_SQL = f"""
WITH {CLASSIFIED_CTE},
used AS (
    SELECT device_id, ts, date_trunc('hour', ts) AS hour_start
    FROM timed JOIN devices USING (device_id) WHERE ts IS NOT NULL
),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT hour_start) FROM used)) AS hour_start FROM devices
)
SELECT device_id, hour_start, poller, count(ts) AS reading_count,
    count(DISTINCT time_bucket(INTERVAL 10 SECOND, ts))::INT AS covered_slots,
    covered_slots / 360 AS coverage
FROM expected LEFT JOIN used USING (device_id, hour_start) GROUP BY 1, 2, 3
"""


def topic_resume_backlog(spark: SparkSession, capture: str) -> DataFrame:
    """Compute each consumer group's resume offsets and lag on the reading topic."""
    messages = read_table(spark, capture, "sensor_messages")
    return compute_consumer_lag(
        messages, read_table(spark, capture, "consumer_offsets")
    )


TOPIC_RESUME_BACKLOG_SQL = """
WITH ends AS (
    SELECT topic_partition, max(topic_offset) + 1 AS end_offset,
        unnest((SELECT list(DISTINCT consumer_group) FROM consumer_offsets)) AS consumer_group
    FROM sensor_messages GROUP BY 1
),
starts AS (
    SELECT *, coalesce(next_offset > end_offset, true) AS was_reset,
        if(was_reset, end_offset, next_offset) AS start_offset
    FROM ends LEFT JOIN consumer_offsets USING (consumer_group, topic_partition)
)
SELECT consumer_group, topic_partition, start_offset, end_offset, was_reset,
    count(*) FILTER (topic_offset >= start_offset) AS pending_count,
    make_timestamp(min(epoch_us(arrived_at)) FILTER (topic_offset >= start_offset))
        AS oldest_pending_at
FROM starts JOIN sensor_messages USING (topic_partition) GROUP BY 1, 2, 3, 4, 5
"""


def backlog_catch_up(
    spark: SparkSession, capture: str, batch_limit: int | None = None
) -> DataFrame:
    """Consume each consumer group's backlog and return every delivered message with its batch.

    `batch_limit` defaults to a quarter of the topic's message count, with a minimum of 100.
    """
    warehouse = Warehouse.scratch(spark)
    # Capture files may not be in offset order, so read them all in one trigger.
    topic = replace(captured_topic(spark, capture, "sensor_messages"), max_files=None)
    batch_limit = batch_limit or max(100, math.ceil(topic.read().count() / 4))
    start_offsets = defaultdict(dict)
    for row in topic_resume_backlog(spark, capture).collect():
        start_offsets[row.consumer_group][row.topic_partition] = row.start_offset
    groups = {name: ConsumerGroup(warehouse, name) for name in start_offsets}
    await_streams(
        *(
            groups[name].start(topic, start_offsets[name], batch_limit, AVAILABLE_NOW)
            for name in groups
        )
    )

    deliveries = empty_table(
        spark, {"consumer_group": "string", **CONSUMED_MESSAGE_COLUMNS}
    )
    for name, group in groups.items():
        deliveries = deliveries.union(
            group.deliveries.read().selectExpr(text(name), *CONSUMED_MESSAGE_COLUMNS)
        )
    return deliveries.drop("arrived_at")
