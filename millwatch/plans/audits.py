"""Data quality and maintenance queries for the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.compaction import TARGET_FILE_BYTES, compact_raw
from millwatch.operators.audits import (
    compute_clock_offsets,
    deduplicate_readings,
    profile_fields,
    find_out_of_order_readings,
)
from millwatch.operators.classify import (
    build_fleet_timeline,
    parse_event_time,
    add_time_partitions,
)
from millwatch.operators.statistics import estimate_collection_delays, distinct_readings
from millwatch.plans.replays import split_into_loads
from millwatch.plans.shared_sql import (
    CLASSIFIED_CTE,
    UNPIVOT_MEASURES,
    MEASURE_LIST,
    TIMELINE_CTE,
)
from millwatch.sources.captures import read_table
from millwatch.storage.warehouse import Warehouse


def field_quality_profile(spark: SparkSession, capture: str) -> DataFrame:
    """Profile the completeness and accuracy of each validated field per hour."""
    return profile_fields(read_table(spark, capture, "readings"))


FIELD_QUALITY_PROFILE_SQL = f"""
WITH {CLASSIFIED_CTE},
fields AS (
    SELECT ts, {UNPIVOT_MEASURES}, 0 AS low FROM timed
    UNION ALL SELECT ts, 'device_id', device_id, 100, 1 FROM timed
    UNION ALL SELECT ts, 'is_fail', is_fail::INT, 1, 0 FROM timed
    UNION ALL SELECT ts, 'time_text',
        CASE WHEN ts IS NOT NULL THEN 0 WHEN time_text IS NOT NULL THEN 'NaN'::DOUBLE END, 0, 0
    FROM timed
)
SELECT coalesce(strftime(ts, '%Y%m%d%H'), 'unknown') AS hour_label, measure_name AS field_name,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS unreadable_count,
    count(*) FILTER (value < low) AS low_count,
    count(*) FILTER (value > high AND NOT isnan(value)) AS high_count,
    count(*) FILTER (value BETWEEN low AND high) AS valid_count
FROM fields GROUP BY 1, 2
"""


def reading_deduplication(spark: SparkSession, capture: str) -> DataFrame:
    """Deduplicate readings by device and second, flag conflicts and return the stored table."""
    table = Warehouse.scratch(spark).distinct_readings
    table.commit(
        deduplicate_readings(read_table(spark, capture, "readings")), "capture"
    )
    return table.read().selectExpr(
        "seq", "device_id", "ts", "copy_count", "conflicting"
    )


READING_DEDUPLICATION_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT min(seq) AS seq, device_id, ts, count(*) AS copy_count,
    count(DISTINCT ({MEASURE_LIST}, is_fail)) > 1 AS conflicting
FROM timed GROUP BY device_id, ts, if(device_id IS NULL OR ts IS NULL, timed.seq, NULL)
"""


def time_reversal_audit(spark: SparkSession, capture: str) -> DataFrame:
    """Find readings that arrived out of event-time order for their device."""
    return find_out_of_order_readings(
        build_fleet_timeline(read_table(spark, capture, "readings"))
    )


TIME_REVERSAL_AUDIT_SQL = f"""
WITH {TIMELINE_CTE}
SELECT *, max(ts) OVER (PARTITION BY device_id ORDER BY seq) AS high_ts,
    epoch(high_ts - ts)::BIGINT AS seconds_behind
FROM (SELECT DISTINCT seq, device_id, ts FROM timeline) QUALIFY ts < high_ts
"""


def device_clock_drift(spark: SparkSession, capture: str) -> DataFrame:
    """Compare device and poller clocks to distinguish clock drift from late delivery."""
    return compute_clock_offsets(
        build_fleet_timeline(read_table(spark, capture, "readings"))
    )


DEVICE_CLOCK_DRIFT_SQL = f"""
WITH {TIMELINE_CTE}
SELECT device_id, date_trunc('hour', collected) AS hour_start, count(*) AS reading_count,
    count(*) FILTER (abs(behind) > 30) AS off_count, min(behind) AS least_behind_seconds,
    max(behind) AS most_behind_seconds, bool_or(behind < -30) OR bool_and(behind > 30) AS slipped
FROM (SELECT *, (epoch_us(collected) - epoch_us(ts)) / 1e6 AS behind FROM timeline)
WHERE collected IS NOT NULL GROUP BY 1, 2
"""


def approx_collection_delay(spark: SparkSession, capture: str) -> DataFrame:
    """Estimate hourly collection delay and count readings that miss the summary run at HH:10."""
    return estimate_collection_delays(read_table(spark, capture, "readings"))


def approx_distinct_readings(spark: SparkSession, capture: str) -> DataFrame:
    """Return approximate distinct reading counts and row counts per hour, per day and overall."""
    return distinct_readings(read_table(spark, capture, "readings"))


def raw_file_compaction(
    spark: SparkSession,
    capture: str,
    num_flushes: int = 4,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write readings to the raw table in several flushes, compact it and report on each hour."""
    warehouse = Warehouse.scratch(spark)
    readings = read_table(spark, capture, "readings")
    for index, batch in enumerate(split_into_loads(readings, num_flushes)):
        warehouse.raw.append(
            add_time_partitions(parse_event_time(batch)).drop("ts"), f"flush-{index}"
        )
    return compact_raw(warehouse, target_bytes)
