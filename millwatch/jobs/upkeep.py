"""Maintain the status tables: compact closed hour partitions and expire old ones."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millwatch.functions.times import HOUR, hour_label, interval_start
from millwatch.hours import Hour
from millwatch.jobs.summaries import refresh_summary
from millwatch.operators.classify import filter_known_devices
from millwatch.operators.frames import aggregate
from millwatch.operators.summary import combine_error_metrics
from millwatch.storage.journal import Journal
from millwatch.storage.tables import get_partition_hours
from millwatch.storage.warehouse import Warehouse

RETENTION = timedelta(days=7)

_HOUR_START = f"{interval_start('ts', HOUR)} AS hour_start"


def compact_status(warehouse: Warehouse, now: datetime) -> list[Hour]:
    """Compact each closed hour that has new loads, and return the compacted hours.

    The summary is refreshed first because it uses the per-load directories to find changed hours.
    """
    status = warehouse.status
    compaction_journal = Journal(warehouse.spark, f"{warehouse.status.path}/_merges")
    last_run = {"loads": 0, "waiting": []} | compaction_journal.last()
    entries = status.journal.read(last_run["loads"])
    refresh_summary(warehouse)
    affected_hours = {
        *get_partition_hours(status.read_loads(entries)),
        *map(Hour, last_run["waiting"]),
    }
    open_hours = {hour for hour in affected_hours if hour > Hour.before(now)}
    closed_partitions = map(status.look_at, sorted(affected_hours - open_hours))
    if to_compact := [
        partition for partition in closed_partitions if partition.folders
    ]:
        status.merge(to_compact, f"merged-{uuid.uuid4().hex}")
    open_hour_epochs = sorted(hour.epoch_second for hour in open_hours)
    compaction_journal.append(
        {"loads": last_run["loads"] + len(entries), "waiting": open_hour_epochs}
    )
    return [partition.hour for partition in to_compact]


def expire_status(
    warehouse: Warehouse, now: datetime, retention: timedelta = RETENTION
) -> list[Hour]:
    """Delete hour partitions that ended at least `retention` before `now`, and return their hours.

    Each hour's summary is written first. Its metrics are also stored separately, so late-arriving
    readings add to the summary instead of overwriting it. Undated rows never expire.
    """
    status = warehouse.status
    cutoff_hour = Hour.before(now - retention)
    old_partitions = (
        status.look_at(hour) for hour in status.hours() if hour <= cutoff_hour
    )
    to_expire = [
        partition
        for partition in old_partitions
        if partition.folders or partition.merged
    ]
    hours = [partition.hour for partition in to_expire]
    if to_expire:
        per_row_counts = status.read_stored(to_expire).selectExpr(
            "device_id",
            _HOUR_START,
            "1L AS total_count",
            "bigint(status = 'ALERT') AS error_count",
        )
        all_counts = per_row_counts.union(
            status.read_expired(hours).select(per_row_counts.columns)
        )
        load_id = f"expiry-{uuid.uuid4().hex}"
        metrics = combine_error_metrics(all_counts, ["device_id", "hour_start"])
        stored_metrics = status.expired_figures.add(metrics, load_id)
        warehouse.summary.replace_hours(filter_known_devices(stored_metrics))
        status.expire(to_expire, load_id)
    return hours


def build_retention_report(warehouse: Warehouse) -> DataFrame:
    """Return deleted and retained row counts per hour, plus summary totals for expired hours."""
    status = warehouse.status
    expired = status.read_expired(status.hours()).selectExpr(
        "hour_start", "total_count AS removed"
    )
    retained = status.read().selectExpr(_HOUR_START, "1L AS kept")
    combined = expired.unionByName(retained, True).unionByName(
        warehouse.summary.read(), True
    )
    hourly_counts = aggregate(
        combined,
        ["hour_start"],
        removed_count="coalesce(sum(removed), 0)",
        kept_count="count(kept)",
        summary_total="if(count(removed) > 0, coalesce(sum(total_count), 0), NULL)",
        summary_errors="if(count(removed) > 0, coalesce(sum(error_count), 0), NULL)",
    )
    return hourly_counts.selectExpr(
        f"{hour_label('hour_start')} AS hour_label", *hourly_counts.columns[1:]
    )
