"""Parquet table types with idempotent writes: retrying a write never duplicates rows.

A load is a named set of rows written together, such as one micro-batch. A job that is
interrupted and restarted writes the same load under the same name.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millwatch.hours import Hour
from millwatch.operators.classify import add_time_partitions
from millwatch.operators.frames import rebalance_partitions
from millwatch.schemas import HOUR_PARTITION_COLUMNS, Columns
from millwatch.session import default_settings, write_settings
from millwatch.sources.files import empty_table, scan_or_empty
from millwatch.storage import filesystem

_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)


def load_name(load: str) -> str:
    """Validate that the load name is safe to use as a directory name, and return it."""
    if not _LOAD_NAME_PATTERN.fullmatch(load):
        raise ValueError(
            f"{load!r} is no load name; use letters, digits, '.', '-' and '_'"
        )
    return load


def overwrite_partitions(
    df: DataFrame, path: str, partition_columns: Iterable[str]
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    # Dynamic overwrite swaps in partitions one by one, which is unnecessary for a new table.
    mode = "overwrite" if filesystem.exists(df.sparkSession, path) else "append"
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    with default_settings(df.sparkSession, write_settings(df.sparkSession)):
        writer.partitionBy(*partition_columns).parquet(path)


def get_partition_hours(df: DataFrame) -> list[Hour]:
    """Return the sorted, distinct, non-null hours in the partition columns of `df`."""
    partitions_df = (
        df.selectExpr(*HOUR_PARTITION_COLUMNS).where("year IS NOT NULL").distinct()
    )
    return sorted(Hour.of(*map(int, row)) for row in partitions_df.collect())


@dataclass(frozen=True)
class CommitLog:
    """A set of load names, stored as empty marker files."""

    spark: SparkSession
    path: str

    def __contains__(self, load: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{load_name(load)}")

    def names(self) -> list[str]:
        return filesystem.list_names(self.spark, self.path)

    def add(self, load: str) -> None:
        filesystem.touch(self.spark, f"{self.path}/{load_name(load)}")


@dataclass(frozen=True)
class LoadTable:
    """A log table partitioned by load."""

    spark: SparkSession
    path: str
    columns: Columns

    def add(self, df: DataFrame, load: str) -> DataFrame:
        """Write a load unless it is already committed, and return its stored rows."""
        partition_path = f"{self.path}/load={load_name(load)}"
        if not filesystem.is_complete(self.spark, partition_path):
            df.selectExpr(*self.columns).write.mode("overwrite").parquet(partition_path)
        return scan_or_empty(self.spark, partition_path, self.columns)

    def read(self) -> DataFrame:
        return scan_or_empty(self.spark, self.path, {**self.columns, "load": "string"})


@dataclass(frozen=True)
class VersionedTable:
    """A table where each load writes a new version, leaving earlier versions intact.

    A version is visible only once it is in the commit log, so readers never see a partial write.
    """

    spark: SparkSession
    path: str
    columns: Columns

    @property
    def _versions(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_versions")

    def has_load(self, load: str) -> bool:
        return any(name.partition("-")[2] == load for name in self._versions.names())

    def read(self) -> DataFrame:
        versions = self._versions.names()
        if not versions:
            return empty_table(self.spark, self.columns)
        return scan_or_empty(self.spark, f"{self.path}/{versions[-1]}", self.columns)

    def commit(self, df: DataFrame, load: str) -> None:
        version = f"{len(self._versions.names()):010d}-{load_name(load)}"
        df.selectExpr(*self.columns).write.mode("overwrite").parquet(
            f"{self.path}/{version}"
        )
        self._versions.add(version)


@dataclass(frozen=True)
class HourlyTable:
    """A table partitioned by the year, month, day and hour of `time_column`."""

    spark: SparkSession
    path: str
    columns: Columns
    time_column: str

    def read(self) -> DataFrame:
        return scan_or_empty(
            self.spark, self.path, {**self.columns, **HOUR_PARTITION_COLUMNS}
        )

    def read_hours(self, hours: Iterable[Hour]) -> DataFrame:
        partitions = {hour.folder for hour in hours}
        return scan_or_empty(
            self.spark,
            self.path,
            {**self.columns, **HOUR_PARTITION_COLUMNS},
            partitions,
        )

    def hours_of(self, df: DataFrame) -> list[Hour]:
        """Return the hourly partitions that the rows of `df` belong to."""
        return get_partition_hours(
            add_time_partitions(df, self.time_column, HOUR_PARTITION_COLUMNS)
        )

    def replace_hours(self, df: DataFrame, keep_tasks: bool = False) -> None:
        """Overwrite the hourly partitions present in `df`. `keep_tasks` skips rebalancing."""
        partitioned_df = add_time_partitions(
            df.selectExpr(*self.columns), self.time_column, HOUR_PARTITION_COLUMNS
        )
        output_df = (
            partitioned_df
            if keep_tasks
            else rebalance_partitions(partitioned_df, HOUR_PARTITION_COLUMNS)
        )
        overwrite_partitions(output_df, self.path, HOUR_PARTITION_COLUMNS)
