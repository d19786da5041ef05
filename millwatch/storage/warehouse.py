"""Layout of a plant's tables, exports and streaming checkpoints under one root directory."""

from typing import Self

from pyspark.sql import SparkSession

from millwatch.operators.device_state import DEVICE_STATE
from millwatch.operators.notifications import ALERT_TEXTS
from millwatch.operators.polling import POLL_OUTCOME
from millwatch.schemas import (
    ERROR_METRIC_COLUMNS,
    MESSAGE_COLUMNS,
    MINUTE_PARTITION_COLUMNS,
    POLL_ATTEMPT_COLUMNS,
    READING_COLUMNS,
    Columns,
)
from millwatch.session import use_utc
from millwatch.storage.exports import VersionedExport
from millwatch.storage.loads import RAW_COLUMNS, RawTable, RecoveryTable
from millwatch.storage.scratch import new_scratch_path
from millwatch.storage.status import SUMMARY_COLUMNS, StatusTables
from millwatch.storage.tables import HourlyTable, LoadTable, VersionedTable

GAUGE_COLUMNS = {
    "metric": "string",
    "device": "string",
    "value": "double",
    "ts": "timestamp",
    "seq": "bigint",
}

_DISTINCT_READING_COLUMNS = {
    **READING_COLUMNS,
    "ts": "timestamp",
    "copy_count": "bigint",
    "conflicting": "boolean",
}
_WINDOW_RATE_COLUMNS = {
    "device_id": "bigint",
    "window_start": "timestamp",
    **ERROR_METRIC_COLUMNS,
}
_SECOND_BITMAP_COLUMNS = {
    "device_id": "bigint",
    "minute_start": "timestamp",
    "marks": "bigint",
}
_SESSION_COLUMNS = {
    "device_id": "bigint",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
    "reading_count": "bigint",
    "fail_count": "bigint",
}
_REPROCESSED_COLUMNS = {
    name: data_type
    for name, data_type in (RAW_COLUMNS | MINUTE_PARTITION_COLUMNS).items()
    if name != "load"
}
_DELIVERY_COLUMNS = {"message": "string", "outcome": "string", "error": "string"}
_ALERT_DELIVERY_COLUMNS = {
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    **dict.fromkeys(ALERT_TEXTS, "string"),
    **_DELIVERY_COLUMNS,
}
_ALARM_DELIVERY_COLUMNS = {
    "alarm_at": "timestamp",
    "silent_since": "timestamp",
    "alarm_number": "bigint",
    **_DELIVERY_COLUMNS,
}


class Warehouse:
    """Catalog of storage locations. Jobs write only to these directories, never to the root."""

    def __init__(
        self, spark: SparkSession, root: str, raw_by_minute: bool = True
    ) -> None:
        self.spark = use_utc(spark)
        self.root = str(root).rstrip("/")

        self.poll_attempts = self._log("poll_attempts", POLL_ATTEMPT_COLUMNS)
        self.poll_outcomes = self._log("poll_outcomes", POLL_OUTCOME)
        self.unique_messages = self.folder("unique_messages")
        self.quarantine = self.folder("quarantine")
        self.rejects = LoadTable(
            spark, self.quarantine, {**MESSAGE_COLUMNS, "verdict": "string"}
        )
        self.readmissions = self._log("readmissions", _REPROCESSED_COLUMNS)
        self.unusable_files = self._log(
            "unusable_files", {"file": "string", "row_count": "bigint"}
        )
        self.raw = RawTable(spark, self.folder("raw"), raw_by_minute)
        self.compacted_raw = self._hourly(
            "compacted_raw", {**RAW_COLUMNS, "ts": "timestamp"}, "ts"
        )
        self.distinct_readings = VersionedTable(
            spark, self.folder("distinct_readings"), _DISTINCT_READING_COLUMNS
        )

        self.status = StatusTables(spark, self.folder("status"))
        self.summary = self._hourly("summary", SUMMARY_COLUMNS, "hour_start")
        self.device_state = VersionedTable(
            spark, self.folder("device_state"), DEVICE_STATE
        )
        self.window_rates = self._hourly(
            "window_rates", _WINDOW_RATE_COLUMNS, "window_start"
        )
        self.session_pieces = self._hourly(
            "session_pieces", _SESSION_COLUMNS, "first_ts"
        )
        self.normal_seconds = self._hourly(
            "normal_seconds", _SECOND_BITMAP_COLUMNS, "minute_start"
        )
        self.recoveries = RecoveryTable(spark, self.folder("recoveries"))
        self.gauges = VersionedExport(spark, self.folder("gauges"))

        self.alert_deliveries = self._log("alert_deliveries", _ALERT_DELIVERY_COLUMNS)
        self.silence_alarms = self._log("silence_alarms", _ALARM_DELIVERY_COLUMNS)

        self.snapshot_export = self._export("snapshot")
        self.interval_snapshot = self._export("interval_snapshot")
        self.summary_export = self._export("summary")
        self.gauge_values = self._export("gauge_values")
        self.scrape_export = self._export(
            "scrape", file=self.folder("exports/scrape.prom")
        )
        self.skipped_files = self._export("skipped_files")

    @classmethod
    def scratch(cls, spark: SparkSession, raw_by_minute: bool = True) -> Self:
        """Create an empty warehouse under the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark), raw_by_minute)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        return self.folder(f"checkpoints/{stream_name}")

    def _log(self, name: str, columns: Columns) -> LoadTable:
        return LoadTable(self.spark, self.folder(name), columns)

    def _export(self, name: str, file: str | None = None) -> VersionedExport:
        return VersionedExport(self.spark, self.folder(f"exports/{name}"), file)

    def _hourly(self, name: str, columns: Columns, time_column: str) -> HourlyTable:
        return HourlyTable(self.spark, self.folder(name), columns, time_column)
