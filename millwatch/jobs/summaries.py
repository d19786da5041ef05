"""Maintain the hourly error summary and inspect individual hour partitions."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from millwatch.hours import Hour
from millwatch.operators.classify import filter_known_devices
from millwatch.operators.documents import render_summary_lines
from millwatch.operators.summary import (
    combine_error_metrics,
    compute_error_summary,
    filter_hour,
    count_by_status,
)
from millwatch.schemas import ERROR_METRIC_COLUMNS
from millwatch.session import run_concurrently
from millwatch.storage.journal import Journal
from millwatch.storage.scratch import checkpoint_dataframe
from millwatch.storage.tables import get_partition_hours
from millwatch.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The plant's devices report local time (UTC+9) as if it were UTC.
DEVICE_CLOCK_SHIFT_HOURS = 9


def _summarise_stored_hours(warehouse: Warehouse, hours: list[Hour]) -> DataFrame:
    """Summarise the given hours of the status tables, including the counts of expired rows."""
    current_metrics = compute_error_summary(warehouse.status.read_hours(hours))
    expired_metrics = filter_known_devices(warehouse.status.read_expired(hours))
    return combine_error_metrics(
        current_metrics.unionByName(expired_metrics), ["device_id", "hour_start"]
    )


def summarise_hour(
    warehouse: Warehouse,
    hour: Hour,
    classified: DataFrame | None = None,
    documents: int = 1,
) -> DataFrame:
    """Overwrite one hour of the summary table, replace the export, and return the hour's summary.

    Reads from `classified` if provided, otherwise from the hour's partitions of the status tables.
    Nothing is written for an hour with no data. For very large fleets, `documents` sets the number
    of documents to shard the export into, by device.
    """
    if classified is None:
        summary = checkpoint_dataframe(_summarise_stored_hours(warehouse, [hour]))
    else:
        summary = checkpoint_dataframe(
            compute_error_summary(filter_hour(classified, hour))
        )
    if summary.isEmpty():
        logger.info("Hour %s has no readings to summarise", hour.label)
    else:
        write_tasks = [
            lambda: warehouse.summary.replace_hours(summary, keep_tasks=True),
            lambda: warehouse.summary_export.replace(
                render_summary_lines(summary, documents).write.text
            ),
        ]
        run_concurrently(warehouse.spark, write_tasks)
    return warehouse.summary.read_hours([hour])


def run_scheduled_summary(
    warehouse: Warehouse,
    scheduled_at: datetime,
    shift_hours: float = DEVICE_CLOCK_SHIFT_HOURS,
    classified: DataFrame | None = None,
    documents: int = 1,
) -> Hour:
    """Summarise the last complete hour in device time and return that hour."""
    hour = Hour.before(scheduled_at, shift_hours)
    summarise_hour(warehouse, hour, classified, documents)
    return hour


def refresh_summary(warehouse: Warehouse) -> list[Hour]:
    """Recompute the hours affected by loads since the last refresh, and return those hours.

    This propagates late-arriving and repaired readings to the summary. Readings without a device
    are ignored. Files in other hour partitions are neither rewritten nor listed.
    """
    refresh_journal = Journal(warehouse.spark, f"{warehouse.status.path}/_refreshes")
    processed_count = refresh_journal.last().get("loads", 0)
    if not (pending_loads := warehouse.status.journal.read(processed_count)):
        return []
    if hours := get_partition_hours(
        filter_known_devices(warehouse.status.read_loads(pending_loads))
    ):
        warehouse.summary.replace_hours(_summarise_stored_hours(warehouse, hours))
    refresh_journal.append({"loads": processed_count + len(pending_loads)})
    return hours


def inspect_status_hour(warehouse: Warehouse, hour: Hour | None = None) -> DataFrame:
    """Report whether each status table has rows for `hour` (default: the previous clock hour)."""
    return count_by_status(
        warehouse.status.read_hour(hour or Hour.before(datetime.now(UTC)))
    )


def inspect_summary_hour(warehouse: Warehouse, hour: Hour) -> DataFrame:
    """Return the stored summary for `hour`, or an empty DataFrame if there is none."""
    return warehouse.summary.read_hours([hour]).selectExpr(
        "device_id", *ERROR_METRIC_COLUMNS
    )
