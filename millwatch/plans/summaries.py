"""Queries for the hourly error summary and for inspecting hourly partitions."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.literals import instant, numbers, text
from millwatch.functions.times import parse_collection_time
from millwatch.hours import Hour
from millwatch.jobs.summaries import (
    DEVICE_CLOCK_SHIFT_HOURS,
    inspect_status_hour,
    inspect_summary_hour,
    refresh_summary,
    run_scheduled_summary,
    summarise_hour,
)
from millwatch.jobs.upkeep import RETENTION, expire_status, build_retention_report
from millwatch.operators.classify import (
    classify,
    build_status_rows,
    add_time_partitions,
)
from millwatch.operators.documents import summary_rows
from millwatch.operators.summary import (
    roll_up_errors,
    compute_error_summary,
    filter_hour,
    preview_hour,
    rank_devices_by_error_rate,
)
from millwatch.plans.replays import REPORT_HOUR, create_warehouse_with_status
from millwatch.plans.shared_sql import (
    CLASSIFIED_CTE,
    ERROR_AGGREGATES,
    HOURLY_CTE,
    TIMELINE_CTE,
)
from millwatch.sources.captures import read_table, stream_table
from millwatch.sources.files import read_documents
from millwatch.storage.scratch import checkpoint_dataframe
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.live_tables import start_live_summary, start_window_rates
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams


def _create_warehouse_with_summary(spark: SparkSession, capture: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.summary.replace_hours(
        compute_error_summary(classify(read_table(spark, capture, "readings")))
    )
    return warehouse


def _union_hourly_reports(
    hour_labels: Sequence[str], inspect_hour: Callable[[Hour], DataFrame]
) -> DataFrame:
    report_dfs = (
        inspect_hour(Hour.parse(label)).selectExpr(f"{text(label)} AS hour_label", "*")
        for label in hour_labels
    )
    return reduce(DataFrame.union, report_dfs)


def device_error_summary(spark: SparkSession, capture: str) -> DataFrame:
    """Backfill the summary table for every device and hour, and return its rows."""
    summary_table = _create_warehouse_with_summary(spark, capture).summary
    return summary_table.read().selectExpr(*summary_table.columns)


DEVICE_ERROR_SUMMARY_SQL = f"WITH {CLASSIFIED_CTE}, {HOURLY_CTE} FROM hourly"


def stream_error_summary(spark: SparkSession, capture: str) -> DataFrame:
    """Build the same table as `device_error_summary` with a streaming query."""
    warehouse = Warehouse.scratch(spark)
    readings_df = stream_table(spark, capture, "readings")
    await_streams(
        start_live_summary(readings_df, warehouse, every_seconds=AVAILABLE_NOW)
    )
    return warehouse.summary.read().selectExpr(*warehouse.summary.columns)


STREAM_ERROR_SUMMARY_SQL = DEVICE_ERROR_SUMMARY_SQL


def stream_sliding_alert_rate(spark: SparkSession, capture: str) -> DataFrame:
    """Compute per-device error rates over five-minute sliding windows with a streaming query."""
    warehouse = Warehouse.scratch(spark)
    readings_df = stream_table(spark, capture, "readings")
    await_streams(
        start_window_rates(readings_df, warehouse, every_seconds=AVAILABLE_NOW)
    )
    return warehouse.window_rates.read().selectExpr(*warehouse.window_rates.columns)


STREAM_SLIDING_ALERT_RATE_SQL = f"""
WITH {TIMELINE_CTE}
SELECT device_id, date_trunc('minute', ts) - to_minutes(ago) AS window_start, {ERROR_AGGREGATES}
FROM (SELECT *, unnest(range(5)) AS ago FROM fleet_rows) GROUP BY 1, 2
"""


def hourly_summary_job(
    spark: SparkSession, capture: str, hour: Hour = REPORT_HOUR
) -> DataFrame:
    """Run the summary job for one hour and return that hour's summary rows."""
    return summarise_hour(create_warehouse_with_status(spark, capture), hour).drop(
        "hour_start"
    )


HOURLY_SUMMARY_JOB_SQL = f"""
WITH {CLASSIFIED_CTE}, {HOURLY_CTE}
SELECT * EXCLUDE (hour_start), 2025 AS year, '01' AS month, '01' AS day, '00' AS hour
FROM hourly WHERE hour_start = '2025-01-01 00:00:00'
"""


def scheduled_summary_export(
    spark: SparkSession,
    capture: str,
    scheduled_at: datetime = datetime(2024, 12, 31, 15, 10, tzinfo=UTC),
    shift_hours: float = DEVICE_CLOCK_SHIFT_HOURS,
) -> DataFrame:
    """Run the scheduled summary once and return the entries of its JSON export."""
    warehouse = Warehouse.scratch(spark)
    readings_df = read_table(spark, capture, "readings")
    hour = run_scheduled_summary(
        warehouse, scheduled_at, shift_hours, classify(readings_df)
    )
    entries_df = summary_rows(
        read_documents(spark, warehouse.summary_export.current, "summary")
    )
    return entries_df.drop("file_id", "written_at").selectExpr(
        f"'{hour.label}' AS hour_label", "*"
    )


SCHEDULED_SUMMARY_EXPORT_SQL = f"""
WITH {CLASSIFIED_CTE}, {HOURLY_CTE}
SELECT '2024123123' AS hour_label, device_id::VARCHAR AS device, total_count, error_count,
    round_even(error_rate, 2) AS error_rate
FROM hourly WHERE hour_start = '2024-12-31 23:00:00'
"""


def status_hour_inspection(
    spark: SparkSession,
    capture: str,
    hours: Sequence[str] = ("2025-01-01-00", "2025-06-01-12"),
) -> DataFrame:
    """Check whether each of the three status tables has rows for each given hour."""
    warehouse = create_warehouse_with_status(spark, capture)
    return _union_hourly_reports(
        hours, lambda hour: inspect_status_hour(warehouse, hour)
    )


STATUS_HOUR_INSPECTION_SQL = f"""
WITH {CLASSIFIED_CTE},
asked AS (
    SELECT hour_label, unnest(['NORMAL', 'ALERT', 'CHECK']) AS status
    FROM (VALUES ('2025-01-01-00'), ('2025-06-01-12')) AS hours (hour_label)
),
stored AS (SELECT *, strftime(ts, '%Y-%m-%d-%H') AS hour_label FROM classified)
SELECT hour_label, status, count(seq) AS row_count, if(row_count > 0, 'SUCCESS', 'FAIL') AS outcome
FROM asked LEFT JOIN stored USING (hour_label, status) GROUP BY 1, 2
"""


def summary_hour_inspection(
    spark: SparkSession,
    capture: str,
    hours: Sequence[str] = ("2024123123", "2025060112"),
) -> DataFrame:
    """Return the rows for the given hours from a fully backfilled summary table."""
    warehouse = _create_warehouse_with_summary(spark, capture)
    return _union_hourly_reports(
        hours, lambda hour: inspect_summary_hour(warehouse, hour)
    )


SUMMARY_HOUR_INSPECTION_SQL = f"""
WITH {CLASSIFIED_CTE}, {HOURLY_CTE}
SELECT strftime(hour_start, '%Y%m%d%H') AS hour_label, * EXCLUDE (hour_start)
FROM hourly WHERE hour_label IN ('2024123123', '2025060112')
"""


def status_hour_preview(
    spark: SparkSession, capture: str, hour: Hour = REPORT_HOUR
) -> DataFrame:
    """Return the first 20 rows per status for the given hour."""
    hour_df = filter_hour(classify(read_table(spark, capture, "readings")), hour)
    return preview_hour(add_time_partitions(hour_df, parts=["minute"])).selectExpr(
        "status", "position", "minute", "seq", "device_id", "time_text"
    )


STATUS_HOUR_PREVIEW_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT status, row_number() OVER (PARTITION BY status ORDER BY minute(ts), seq)::INT AS position,
    strftime(ts, '%M') AS minute, seq, device_id, time_text
FROM classified WHERE date_trunc('hour', ts) = '2025-01-01 00:00:00' QUALIFY position <= 20
"""


def late_hours_resummary(
    spark: SparkSession,
    capture: str,
    cutoff: datetime = datetime(2025, 1, 1, 0, 10, tzinfo=UTC),
) -> DataFrame:
    """Return the summary after incrementally loading readings collected at or after `cutoff`.

    `earlier_count` is the total before that load, and `rewritten` flags the refreshed hours.
    """
    warehouse = Warehouse.scratch(spark)
    readings_df = read_table(spark, capture, "readings")
    is_new = f"({parse_collection_time('collected_at')} >= {instant(cutoff)})"
    warehouse.status.append(
        build_status_rows(readings_df.where(f"{is_new} IS NOT TRUE")), "earlier"
    )
    refresh_summary(warehouse)
    join_keys = ["device_id", "hour_start"]
    previous_df = checkpoint_dataframe(
        warehouse.summary.read().selectExpr(*join_keys, "total_count AS earlier")
    )

    warehouse.status.append(build_status_rows(readings_df.where(is_new)), "new")
    refreshed_hours_sql = numbers(
        hour.epoch_second for hour in refresh_summary(warehouse)
    )
    joined_df = warehouse.summary.read().join(previous_df, join_keys, "left")
    return joined_df.selectExpr(
        *warehouse.summary.columns,
        "coalesce(earlier, 0) AS earlier_count",
        f"array_contains({refreshed_hours_sql}, unix_seconds(hour_start)) AS rewritten",
    )


LATE_HOURS_RESUMMARY_SQL = f"""
WITH {CLASSIFIED_CTE},
counted AS (
    SELECT device_id, date_trunc('hour', ts) AS hour_start, {ERROR_AGGREGATES},
        total_count - count(*) FILTER (collected >= '2025-01-01 00:10:00') AS earlier_count
    FROM classified WHERE device_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT *, bool_or(earlier_count < total_count) OVER (PARTITION BY hour_start) AS rewritten
FROM counted
"""


def error_rate_rollup(spark: SparkSession, capture: str) -> DataFrame:
    """Roll up error metrics by device, poller and fleet, per day and for the whole period."""
    classified_df = classify(read_table(spark, capture, "readings"))
    return roll_up_errors(classified_df, read_table(spark, capture, "devices"))


ERROR_RATE_ROLLUP_SQL = f"""
WITH {CLASSIFIED_CTE},
assigned AS (
    SELECT strftime(ts, '%Y-%m-%d') AS day, device_id::VARCHAR AS device,
        coalesce(poller, 'unlisted') AS owner, status
    FROM classified LEFT JOIN devices USING (device_id)
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
)
SELECT coalesce(day, 'all') AS period,
    CASE WHEN device IS NOT NULL THEN 'device' WHEN owner IS NOT NULL THEN 'poller'
        ELSE 'fleet' END AS scope,
    coalesce(device, owner, 'all') AS member, {ERROR_AGGREGATES}
FROM assigned GROUP BY ROLLUP (day), ROLLUP (owner, device) HAVING total_count > 0
"""


def worst_devices_per_hour(spark: SparkSession, capture: str) -> DataFrame:
    """Return the five devices with the highest error rate in each hour."""
    return rank_devices_by_error_rate(
        compute_error_summary(classify(read_table(spark, capture, "readings")))
    )


WORST_DEVICES_PER_HOUR_SQL = f"""
WITH {CLASSIFIED_CTE}, {HOURLY_CTE}
SELECT hour_start, row_number() OVER (
        PARTITION BY hour_start ORDER BY error_rate DESC, total_count DESC, device_id
    )::INT AS position, * EXCLUDE (hour_start)
FROM hourly WHERE error_count > 0 QUALIFY position <= 5
"""


def status_table_retention(
    spark: SparkSession,
    capture: str,
    now: datetime = datetime(2025, 1, 8, 0, 30, tzinfo=UTC),
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Expire old status partitions and report removed and retained row counts per hour."""
    warehouse = create_warehouse_with_status(spark, capture)
    expire_status(warehouse, now, retention)
    return build_retention_report(warehouse)


STATUS_TABLE_RETENTION_SQL = f"""
WITH {CLASSIFIED_CTE}, aged AS (SELECT *, (ts < '2025-01-01') IS true AS expired FROM classified)
SELECT coalesce(strftime(ts, '%Y%m%d%H'), 'unknown') AS hour_label,
    count(*) FILTER (expired) AS removed_count, count(*) FILTER (NOT expired) AS kept_count,
    if(bool_or(expired), count(device_id), NULL) AS summary_total,
    if(bool_or(expired), count(device_id) FILTER (status = 'ALERT'), NULL) AS summary_errors
FROM aged GROUP BY 1
"""
