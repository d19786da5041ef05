"""Append-only tables, written one load at a time."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.literals import text
from millwatch.hours import Hour
from millwatch.operators.classify import add_time_partitions
from millwatch.operators.frames import aggregate, rebalance_partitions, derive
from millwatch.schemas import (
    HOUR_PARTITION_COLUMNS,
    MINUTE_PARTITION_COLUMNS,
    READING_COLUMNS,
    Columns,
)
from millwatch.session import LISTING_SETTINGS, default_settings, write_settings
from millwatch.sources.files import FILES_PER_BATCH, scan_or_empty, stream_parquet
from millwatch.storage import filesystem
from millwatch.storage.journal import Journal
from millwatch.storage.tables import CommitLog, load_name

RAW_COLUMNS = {
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    **READING_COLUMNS,
    "extra_members": "string",
    "load": "string",
}

# Loads with this prefix import historical data whose status rows are already stored.
IMPORT_PREFIX = "import-"

_FILE_PREFIX = "part-load"
_WRITE_OPTIONS = {"compression": "snappy", "mapreduce.output.basename": _FILE_PREFIX}


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table whose loads are written to a staging directory and moved in once complete.

    Readers never see files from a failed write, and retrying an already staged load only
    completes the move. The `journal` records each `load` and its hourly partitions (`folders`).
    """

    spark: SparkSession
    path: str

    @property
    def loads(self) -> CommitLog:
        """The log of fully committed loads."""
        return CommitLog(self.spark, f"{self.path}/_loads")

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_journal")

    def _append(
        self, df: DataFrame, load: str, partition_columns: Iterable[str]
    ) -> None:
        if load in self.loads:
            return
        spark = self.spark
        partition_columns = list(partition_columns)
        staging_dir = f"{self.path}_incoming/{load_name(load)}"
        is_first_attempt = not filesystem.exists(spark, staging_dir)
        manifest_path = f"{staging_dir}/written"
        if is_first_attempt or not (
            manifest := filesystem.read_text(spark, manifest_path)
        ):
            attempt_dir = f"{staging_dir}/{uuid.uuid4().hex}"
            writer = derive(df, load=text(load)).write.partitionBy(partition_columns)
            with default_settings(df.sparkSession, write_settings(spark)):
                writer.options(**_WRITE_OPTIONS).parquet(attempt_dir)
            partitions = filesystem.partition_folders(
                spark, attempt_dir, partition_columns.index("hour") + 1
            )
            filesystem.write_text(
                spark, manifest_path, manifest := json.dumps([attempt_dir, partitions])
            )
        attempt_dir, partitions = json.loads(manifest)
        filesystem.move_into(spark, attempt_dir, self.path)
        self.journal.append({"load": load, "folders": partitions})
        self.loads.add(load)
        if is_first_attempt:
            fs, hadoop_path = filesystem.get_fs_and_path(spark, staging_dir)
            fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class RawTable(AppendOnlyTable):
    """Accepted readings as ingested, partitioned by minute or, for large backfills, by hour.

    Once a load has been committed, files that were not written by a load are ignored.
    """

    by_minute: bool = True

    @property
    def partition_columns(self) -> Columns:
        return MINUTE_PARTITION_COLUMNS if self.by_minute else HOUR_PARTITION_COLUMNS

    @property
    def _files(self) -> str:
        return (
            f"{_FILE_PREFIX}-*"
            if filesystem.exists(self.spark, self.loads.path)
            else "*"
        )

    def append(self, df: DataFrame, load: str) -> None:
        """Append readings, which must already have the minute-level partition columns."""
        partitioned_df = df.drop(
            *(MINUTE_PARTITION_COLUMNS.keys() - self.partition_columns)
        )
        self._append(
            rebalance_partitions(partitioned_df, self.partition_columns),
            load,
            self.partition_columns,
        )

    def read(self, partitions: Iterable[str] = ("",)) -> DataFrame:
        columns = {**RAW_COLUMNS, **self.partition_columns}
        with default_settings(self.spark, LISTING_SETTINGS):
            return scan_or_empty(
                self.spark, self.path, columns, partitions, self._files
            )

    def stream(self, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
        """Stream readings, excluding imported ones. The stream can start before the first load."""
        filesystem.make_folder(self.spark, self.path)
        columns = {**READING_COLUMNS, "load": "string"}
        stream_df = stream_parquet(
            self.spark, self.path, columns, max_files, self._files
        )
        return stream_df.where(f"startswith(load, '{IMPORT_PREFIX}') IS NOT TRUE").drop(
            "load"
        )


class RecoveryTable(AppendOnlyTable):
    """Change log of alerts and recoveries, partitioned by hour. `read` keeps the earliest recovery."""

    columns: Columns = {
        "seq": "bigint",
        "device_id": "bigint",
        "alert_ts": "timestamp",
        "recovered_at": "timestamp",
        "escalated": "boolean",
    }

    def append(self, changes_df: DataFrame, load: str) -> None:
        partitioned_df = add_time_partitions(
            changes_df.selectExpr(*self.columns), "alert_ts", HOUR_PARTITION_COLUMNS
        )
        self._append(
            rebalance_partitions(partitioned_df, HOUR_PARTITION_COLUMNS),
            load,
            HOUR_PARTITION_COLUMNS,
        )

    def changes(self, hours: Iterable[Hour] | None = None) -> DataFrame:
        """Read the change records for the given hours, or for all hours by default."""
        partitions = [""] if hours is None else {hour.folder for hour in hours}
        changes_df = scan_or_empty(
            self.spark,
            self.path,
            {**self.columns, **HOUR_PARTITION_COLUMNS},
            partitions,
        )
        return changes_df.selectExpr(*self.columns)

    def read(self) -> DataFrame:
        aggregations = {
            "recovered_at": "min(recovered_at)",
            "escalated": "every(escalated)",
        }
        return aggregate(
            self.changes(), ["seq", "device_id", "alert_ts"], **aggregations
        )
