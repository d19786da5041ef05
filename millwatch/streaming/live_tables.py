"""Tables updated incrementally from a stream of readings.

None of these queries uses a watermark, because device clocks can be off by hours or years and such
readings must still be included. The summary and gauges keep a few rows per device in Spark's state
store. The other tables would need unbounded state, so they use the target table as their state, and
each micro-batch reads and writes only the affected hourly partitions.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.times import HOUR, MINUTE, interval_start, add_seconds
from millwatch.hours import Hour
from millwatch.operators.classify import (
    build_classified_timeline,
    classify,
    build_fleet_timeline,
)
from millwatch.operators.frames import aggregate, derive, explode_cases
from millwatch.operators.gauges import get_latest_gauges
from millwatch.operators.incidents import (
    RECOVERY_SECONDS,
    alert_recoveries,
    second_marks,
)
from millwatch.operators.liveness import SESSIONS, session_pieces
from millwatch.operators.summary import (
    combine_error_metrics,
    compute_error_summary,
    compute_window_partials,
)
from millwatch.rules import STANDARD_RULES, QualityRules
from millwatch.storage.merging import rewrite_hours, upsert
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.classification import BATCH_SECONDS
from millwatch.streaming.runner import cached, start_foreach_batch

_SESSION_HOUR = interval_start("first_ts", HOUR)


def start_live_summary(
    readings: DataFrame,
    warehouse: Warehouse,
    rules: QualityRules = STANDARD_RULES,
    every_seconds: float | None = BATCH_SECONDS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Continuously upsert the hourly summary, so late readings are included without a backfill."""

    def process_batch(updates: DataFrame, load_id: str) -> None:
        with cached(updates):
            # count() evaluates the batch, which commits its state even if the upsert was already applied.
            if updates.count():
                upsert(warehouse.summary, updates, ["device_id", "hour_start"], load_id)

    summary = compute_error_summary(classify(readings, rules))
    checkpoint = warehouse.checkpoint("summary")
    return start_foreach_batch(
        summary, process_batch, checkpoint, every_seconds, "update", state_partitions
    )


def start_window_rates(
    readings: DataFrame,
    warehouse: Warehouse,
    rules: QualityRules = STANDARD_RULES,
    every_seconds: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Maintain each fleet device's error rate over five-minute windows that slide every minute."""
    table = warehouse.window_rates

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        partials = compute_window_partials(batch_df)

        def merge(existing: DataFrame) -> DataFrame:
            return combine_error_metrics(
                existing.unionByName(partials), ["device_id", "window_start"]
            )

        rewrite_hours(table, load_id, lambda: table.hours_of(partials), merge)

    timeline = build_classified_timeline(readings, rules).select(
        "device_id", "ts", "status"
    )
    return start_foreach_batch(
        timeline, process_batch, warehouse.checkpoint("window_rates"), every_seconds
    )


def start_live_gauges(
    readings: DataFrame,
    warehouse: Warehouse,
    every_seconds: float | None = BATCH_SECONDS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a table of the nine live gauges. Inactive devices retain their last values."""

    def write_gauges(batch_df: DataFrame, load_id: str) -> None:
        warehouse.gauges.replace(batch_df.write.parquet)

    gauges = get_latest_gauges(readings)
    checkpoint = warehouse.checkpoint("gauges")
    return start_foreach_batch(
        gauges, write_gauges, checkpoint, every_seconds, "complete", state_partitions
    )


def start_sessions(
    readings: DataFrame,
    warehouse: Warehouse,
    rules: QualityRules = STANDARD_RULES,
    every_seconds: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Sessionize each device's readings. Read the result with `read_sessions`.

    Stored sessions are split at hour boundaries, so extending one that lasts for months costs no
    more than extending a short one.
    """
    table = warehouse.session_pieces

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        partial_sessions = session_pieces(batch_df)

        def merge(existing: DataFrame) -> DataFrame:
            return SESSIONS.within_blocks(
                existing.unionByName(partial_sessions), _SESSION_HOUR
            )

        rewrite_hours(table, load_id, lambda: table.hours_of(partial_sessions), merge)

    timeline = build_fleet_timeline(readings, rules).select(
        "device_id", "ts", "is_fail"
    )
    return start_foreach_batch(
        timeline, process_batch, warehouse.checkpoint("sessions"), every_seconds
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including those that are still open."""
    table = warehouse.session_pieces
    return SESSIONS.find(table.read(), _SESSION_HOUR).selectExpr(*table.columns)


def start_recoveries(
    readings: DataFrame,
    warehouse: Warehouse,
    rules: QualityRules = STANDARD_RULES,
    every_seconds: float | None = BATCH_SECONDS,
    within_seconds: int = RECOVERY_SECONDS,
) -> StreamingQuery:
    """Match each alert with its device's next NORMAL reading, regardless of arrival order.

    An alert remains escalated until a NORMAL reading within `within_seconds` resolves it. Each
    micro-batch matches its own alerts, re-evaluates stored alerts that shortly precede its NORMAL
    readings, and appends only the changed rows.
    """
    normal_seconds = warehouse.normal_seconds
    recoveries = warehouse.recoveries
    hour_offsets = range(math.ceil(within_seconds / HOUR) + 1)

    def expand_hours(hours: set[Hour], direction: int) -> set[Hour]:
        return {
            hour.shifted(direction * offset)
            for hour in hours
            for offset in hour_offsets
        }

    def filter_candidates(alerts: DataFrame, bitmaps: DataFrame) -> DataFrame:
        """Return the alerts that readings in `bitmaps` could resolve, matched by device and minute."""
        minute_offsets = range(math.ceil(within_seconds / MINUTE) + 1)
        starts = [
            {"start": add_seconds("minute_start", -offset * MINUTE)}
            for offset in minute_offsets
        ]
        binned = derive(alerts, start=interval_start("alert_ts", MINUTE))
        return binned.join(
            explode_cases(bitmaps, ["device_id"], starts),
            ["device_id", "start"],
            "semi",
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_bitmaps = second_marks(batch_df.where("NOT is_alert"))
        alerts = batch_df.where("is_alert").selectExpr(
            "seq", "device_id", "ts AS alert_ts"
        )

        def merge_bitmaps(existing: DataFrame) -> DataFrame:
            bitmaps = existing.unionByName(new_bitmaps)
            return aggregate(
                bitmaps, ["device_id", "minute_start"], marks="bit_or(marks)"
            )

        with cached(batch_df):
            batch_hours = set(
                normal_seconds.hours_of(batch_df.selectExpr("ts AS minute_start"))
            )
            rewrite_hours(normal_seconds, load_id, lambda: batch_hours, merge_bitmaps)
            alert_hours = expand_hours(batch_hours, -1)
            existing = filter_candidates(
                recoveries.changes(alert_hours), new_bitmaps
            ).selectExpr(*recoveries.columns)
            bitmaps = normal_seconds.read_hours(expand_hours(alert_hours, 1))
            candidate_alerts = alerts.union(existing.select(alerts.columns))
            matched = alert_recoveries(candidate_alerts, bitmaps, within_seconds)
            recoveries.append(matched.subtract(existing), load_id)

    timeline = build_classified_timeline(readings, rules).selectExpr(
        "seq", "device_id", "ts", "status = 'ALERT' AS is_alert"
    )
    return start_foreach_batch(
        timeline, process_batch, warehouse.checkpoint("recoveries"), every_seconds
    )
