"""Queries for analysing device alerts and failures."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.device_state import apply_load
from millwatch.operators.classify import (
    build_classified_timeline,
    classify,
    build_fleet_timeline,
)
from millwatch.operators.co_failure import find_co_failing_groups
from millwatch.operators.incidents import (
    alert_causes,
    alert_latencies,
    fold_episodes,
    lead_ups,
    reliability,
)
from millwatch.plans.replays import split_into_loads
from millwatch.plans.shared_sql import (
    CLASSIFIED_CTE,
    TIMELINE_CTE,
    json_sql,
    strict_time_sql,
)
from millwatch.sources.captures import read_table, stream_table
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.live_tables import start_recoveries
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams


def alert_cause_breakdown(spark: SparkSession, capture: str) -> DataFrame:
    """Count each device's alerts by the combination of rules that fired."""
    return alert_causes(classify(read_table(spark, capture, "readings")))


ALERT_CAUSE_BREAKDOWN_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT device_id, concat_ws(',', if(is_fail, 'is_fail', NULL),
        if(sensor1 NOT BETWEEN 0 AND 100, 'sensor1', NULL),
        if(sensor2 NOT BETWEEN 0 AND 100, 'sensor2', NULL),
        if(sensor3 NOT BETWEEN 0 AND 150, 'sensor3', NULL),
        if(motor1 NOT BETWEEN 0 AND 2000, 'motor1', NULL),
        if(motor2 NOT BETWEEN 0 AND 1500, 'motor2', NULL),
        if(motor3 NOT BETWEEN 0 AND 1800, 'motor3', NULL)) AS causes,
    count(*) AS alert_count, count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS share
FROM classified WHERE status = 'ALERT' AND device_id IS NOT NULL GROUP BY 1, 2
"""


def alert_episodes(spark: SparkSession, capture: str) -> DataFrame:
    """Group consecutive alert readings into episodes with start, end and recovery times."""
    return fold_episodes(
        build_classified_timeline(read_table(spark, capture, "readings"))
    )


ALERT_EPISODES_SQL = f"""
WITH {TIMELINE_CTE},
seconds AS (
    SELECT device_id, ts, count(*) FILTER (status = 'ALERT') AS alerts,
        count(*) FILTER (is_fail) AS fails
    FROM fleet_rows GROUP BY 1, 2
),
linked AS (
    SELECT *, lag(alerts) OVER device > 0 AND epoch(ts - lag(ts) OVER device) <= 30 AS continues,
        if(epoch(lead(ts) OVER device - ts) <= 30 AND lead(alerts) OVER device = 0,
            lead(ts) OVER device, NULL) AS recovery
    FROM seconds WINDOW device AS (PARTITION BY device_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY ts) AS episode
    FROM linked WHERE alerts > 0
)
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, sum(alerts)::BIGINT AS alert_count,
    sum(fails)::BIGINT AS fail_count, max(recovery) AS recovered_at
FROM numbered GROUP BY device_id, episode
"""


def alert_lead_up(spark: SparkSession, capture: str) -> DataFrame:
    """For each published alert, aggregate its device's readings over the preceding two minutes."""
    alerts = read_table(spark, capture, "alert_messages")
    return lead_ups(alerts, read_table(spark, capture, "readings"))


ALERT_LEAD_UP_SQL = f"""
WITH {CLASSIFIED_CTE},
alerts AS (
    SELECT topic_partition, topic_offset, try_cast(doc ->> 'DeviceId' AS BIGINT) AS device_id,
        {strict_time_sql("(doc ->> 'time')")} AS alert_ts
    FROM (SELECT *, {json_sql("msg_value")} AS doc FROM alert_messages)
    WHERE json_type(doc, 'DeviceId') IN ('BIGINT', 'UBIGINT')
        AND device_id IS NOT NULL AND alert_ts IS NOT NULL
)
SELECT alerts.*, count(seq) AS reading_count, count(*) FILTER (is_fail) AS fail_count,
    max(sensor1) FILTER (isfinite(sensor1)) AS max_sensor1,
    max(sensor2) FILTER (isfinite(sensor2)) AS max_sensor2,
    max(sensor3) FILTER (isfinite(sensor3)) AS max_sensor3
FROM alerts LEFT JOIN (SELECT DISTINCT * FROM timed) AS reading
    ON reading.device_id = alerts.device_id
    AND ts >= alert_ts - INTERVAL 120 SECOND AND ts < alert_ts
GROUP BY ALL
"""


def alert_delivery_latency(spark: SparkSession, capture: str) -> DataFrame:
    """Break down the latency from a faulty reading to its alert's arrival on the topic."""
    return alert_latencies(read_table(spark, capture, "alert_messages"))


ALERT_DELIVERY_LATENCY_SQL = f"""
WITH legs AS (
    SELECT epoch_us(arrived_at) AS arrived,
        epoch_us(try_cast(doc ->> 'event_time' AS TIMESTAMPTZ)) AS made,
        (made - epoch_us({strict_time_sql("(doc ->> 'time')")})) / 1e6 AS classify,
        (arrived - made) / 1e6 AS publish
    FROM (SELECT *, {json_sql("msg_value")} AS doc FROM alert_messages)
)
SELECT date_trunc('hour', make_timestamp(arrived)) AS hour_start, count(*) AS alert_count,
    avg(classify) AS mean_classify_seconds, avg(publish) AS mean_publish_seconds,
    max(classify) AS max_classify_seconds, max(publish) AS max_publish_seconds
FROM legs WHERE classify IS NOT NULL GROUP BY 1
"""


def stream_alert_recovery(spark: SparkSession, capture: str) -> DataFrame:
    """Match each streamed alert to its device's first NORMAL reading in the next two minutes."""
    warehouse = Warehouse.scratch(spark)
    readings = stream_table(spark, capture, "readings")
    await_streams(start_recoveries(readings, warehouse, every_seconds=AVAILABLE_NOW))
    return warehouse.recoveries.read().selectExpr(*warehouse.recoveries.columns)


STREAM_ALERT_RECOVERY_SQL = f"""
WITH {TIMELINE_CTE}
SELECT alert.seq, alert.device_id, alert.ts AS alert_ts, min(normal.ts) AS recovered_at,
    recovered_at IS NULL AS escalated
FROM fleet_rows AS alert LEFT JOIN fleet_rows AS normal
    ON normal.status = 'NORMAL' AND normal.device_id = alert.device_id
    AND normal.ts > alert.ts AND normal.ts <= alert.ts + INTERVAL 120 SECOND
WHERE alert.status = 'ALERT' GROUP BY 1, 2, 3
"""


def device_reliability(spark: SparkSession, capture: str) -> DataFrame:
    """Compute each device's availability, mean time between failures and mean time to recover."""
    return reliability(build_fleet_timeline(read_table(spark, capture, "readings")))


DEVICE_RELIABILITY_SQL = f"""
WITH {TIMELINE_CTE},
observations AS (
    SELECT *, least(coalesce(epoch(lead(ts) OVER device - ts), 0), 30) AS seconds,
        lag(failed, 1, false) OVER device AS was_failed
    FROM (SELECT device_id, ts, bool_or(is_fail) AS failed FROM fleet_rows GROUP BY 1, 2)
    WINDOW device AS (PARTITION BY device_id ORDER BY ts)
)
SELECT device_id, sum(if(failed, 0, seconds))::BIGINT AS up_seconds,
    sum(if(failed, seconds, 0))::BIGINT AS failed_seconds,
    count(*) FILTER (failed AND NOT was_failed) AS failure_count,
    up_seconds / nullif(failure_count, 0) AS mtbf_seconds,
    failed_seconds / nullif(failure_count, 0) AS mttr_seconds,
    up_seconds / nullif(up_seconds + failed_seconds, 0) AS availability
FROM observations GROUP BY 1
"""


def co_failing_device_groups(spark: SparkSession, capture: str) -> DataFrame:
    """Group devices that fail in the same minutes."""
    return find_co_failing_groups(
        build_fleet_timeline(read_table(spark, capture, "readings"))
    )


CO_FAILING_DEVICE_GROUPS_SQL = f"""
WITH RECURSIVE {TIMELINE_CTE},
failures AS (
    SELECT device_id, date_trunc('minute', ts) AS minute,
        count(*) OVER (PARTITION BY device_id) AS total
    FROM timeline WHERE is_fail GROUP BY 1, 2
),
links AS (
    SELECT a.device_id AS here, b.device_id AS there
    FROM failures AS a JOIN failures AS b USING (minute)
    GROUP BY 1, 2, a.total, b.total
    HAVING count(*) >= 2 AND 5 * count(*) >= a.total + b.total - count(*)
),
reached AS (
    SELECT device_id, total, device_id AS here FROM failures
    UNION SELECT device_id, total, there FROM reached JOIN links USING (here)
)
SELECT device_id, total AS failure_minutes, min(here) AS group_id, count(*) AS group_size
FROM reached GROUP BY 1, 2
"""


def device_state_upsert(
    spark: SparkSession, capture: str, num_loads: int = 2
) -> DataFrame:
    """Upsert readings into the device state table in incremental loads and return the table."""
    warehouse = Warehouse.scratch(spark)
    for index, batch in enumerate(
        split_into_loads(read_table(spark, capture, "readings"), num_loads)
    ):
        apply_load(warehouse, batch, f"load-{index}")
    return warehouse.device_state.read()


DEVICE_STATE_UPSERT_SQL = f"""
WITH {TIMELINE_CTE}
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, last(seq ORDER BY ts, seq) AS last_seq,
    last(status ORDER BY ts, seq) AS last_status,
    max(ts) FILTER (status = 'ALERT') AS last_alert_ts,
    count(*) AS reading_count, count(*) FILTER (status = 'ALERT') AS alert_count
FROM fleet_rows GROUP BY 1
"""
