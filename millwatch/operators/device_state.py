"""Aggregated history with one row per device. Updates can be merged in any order."""

from pyspark.sql import DataFrame

from millwatch.operators.frames import aggregate

DEVICE_STATE = {
    "device_id": "bigint",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
    "last_seq": "bigint",
    "last_status": "string",
    "last_alert_ts": "timestamp",
    "reading_count": "bigint",
    "alert_count": "bigint",
}


def merge_device_state(state: DataFrame, timeline: DataFrame) -> DataFrame:
    """Merge a classified timeline into the state. Late rows never overwrite newer values."""
    updates = timeline.selectExpr(
        "device_id",
        "ts AS first_ts",
        "ts AS last_ts",
        "seq AS last_seq",
        "status AS last_status",
        "CASE WHEN status = 'ALERT' THEN ts END AS last_alert_ts",
        "1L AS reading_count",
        "bigint(status = 'ALERT') AS alert_count",
    )
    merged = aggregate(
        state.unionByName(updates),
        ["device_id"],
        first_ts="min(first_ts)",
        newest="max(struct(last_ts, last_seq, last_status))",
        last_alert_ts="max(last_alert_ts)",
        reading_count="sum(reading_count)",
        alert_count="sum(alert_count)",
    )
    return merged.selectExpr("*", "newest.*").selectExpr(*DEVICE_STATE)
