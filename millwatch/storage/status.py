"""The NORMAL, ALERT and CHECK tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millwatch.functions.literals import is_one_of
from millwatch.hours import Hour
from millwatch.operators.classify import FLAGS
from millwatch.operators.frames import rebalance_partitions
from millwatch.rules import STATUSES
from millwatch.schemas import (
    DERIVED_METRIC_COLUMNS,
    ERROR_METRIC_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    READING_COLUMNS,
)
from millwatch.sources.files import empty_table, scan_or_empty
from millwatch.storage import filesystem
from millwatch.storage.journal import Journal
from millwatch.storage.loads import AppendOnlyTable
from millwatch.storage.tables import LoadTable, load_name, overwrite_partitions

STATUS_COLUMNS = {
    **READING_COLUMNS,
    "ts": "timestamp",
    **DERIVED_METRIC_COLUMNS,
    "processed_at": "timestamp",
    **dict.fromkeys(FLAGS, "boolean"),
    "minute": "string",
    "status": "string",
    **HOUR_PARTITION_COLUMNS,
    "load": "string",
}

SUMMARY_COLUMNS = {
    "device_id": "bigint",
    "hour_start": "timestamp",
    **ERROR_METRIC_COLUMNS,
}

_PARTITION_COLUMNS = ("status", *HOUR_PARTITION_COLUMNS, "load")
_NULL_HOUR_PARTITION = "/".join(
    f"{column}=__HIVE_DEFAULT_PARTITION__" for column in HOUR_PARTITION_COLUMNS
)
_NULL_HOUR_CHECK_PARTITION = f"status=CHECK/{_NULL_HOUR_PARTITION}"


@dataclass(frozen=True)
class HourManifest:
    """An hour's active load partitions (`folders`) and its compacted load (`merged`), if any.

    `replaced` lists superseded partitions. `counted` names the load with metrics for expired rows.
    """

    hour: Hour
    folders: Sequence[str]
    replaced: Sequence[str] = ()
    merged: str | None = None
    counted: str | None = None


class StatusTables(AppendOnlyTable):
    """The three status tables, partitioned as `status=/year=/month=/day=/hour=/load=`.

    Compaction and expiry logically delete partitions with a single atomic entry in the hour's
    journal. They never delete files: `obsolete_folders` lists what can be cleaned up.
    """

    @property
    def expired_figures(self) -> LoadTable:
        return LoadTable(self.spark, f"{self.path}_expired", SUMMARY_COLUMNS)

    @property
    def _merged(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.path}_merged")

    def append(self, df: DataFrame, load: str) -> None:
        """Append the output of `build_status_rows`, partitioned by status and event hour."""
        self._append(
            df.selectExpr(*list(STATUS_COLUMNS)[:-1]), load, _PARTITION_COLUMNS
        )

    def read(self) -> DataFrame:
        if not self._changed_hours():
            return self._scan([""])
        undated_df = self._scan(
            f"status={status}/{_NULL_HOUR_PARTITION}" for status in STATUSES
        )
        return self.read_hours(self.hours()).union(undated_df)

    def read_hour(self, hour: Hour, statuses: Iterable[str] = STATUSES) -> DataFrame:
        return self.read_hours([hour]).where(is_one_of("status", statuses))

    def read_hours(self, hours: Iterable[Hour]) -> DataFrame:
        """Read the given hours without listing other partitions."""
        return self.read_stored(
            (
                self.look_at(hour)
                if self._history(hour).last()
                else HourManifest(hour, _hour_partition_paths(hour))
            )
            for hour in hours
        )

    def read_stored(self, hours: Iterable[HourManifest]) -> DataFrame:
        hours = list(hours)
        uncompacted_df = self._scan(
            partition for manifest in hours for partition in manifest.folders
        )
        compacted_paths = [
            f"{root}/load={m.merged}"
            for m in hours
            if m.merged
            for root in _hour_partition_paths(m.hour)
        ]
        return (
            uncompacted_df.union(self._scan(compacted_paths, self._merged.path))
            if compacted_paths
            else uncompacted_df
        )

    def read_loads(
        self, entries: Iterable[dict], undated_only: bool = False
    ) -> DataFrame:
        """Read the loads in the journal entries, optionally only CHECK rows with a null `ts`."""
        load_partitions = {
            (partition, entry["load"])
            for entry in entries
            for partition in entry["folders"]
        }
        return self._scan(
            f"{partition}/load={load}"
            for partition, load in sorted(load_partitions)
            if partition == _NULL_HOUR_CHECK_PARTITION or not undated_only
        )

    def read_expired(self, hours: Iterable[Hour]) -> DataFrame:
        """Read error metrics for the hours' expired rows, including those with a null device ID."""
        states = {hour: self._history(hour).last() for hour in hours}
        loads = {
            hour: state["counted"]
            for hour, state in states.items()
            if state.get("counted")
        }
        partitions = {f"load={load}" for load in loads.values()}
        columns = {**SUMMARY_COLUMNS, "load": "string"}
        metrics_df = scan_or_empty(
            self.spark, self.expired_figures.path, columns, partitions
        )
        latest_keys = (f"{load}/{hour.epoch_second}" for hour, load in loads.items())
        is_latest = is_one_of(
            "concat(load, '/', unix_seconds(hour_start))", latest_keys
        )
        return metrics_df.where(is_latest).drop("load")

    def replace_undated(
        self, remaining_df: DataFrame, emptied_loads: Iterable[str]
    ) -> None:
        """Overwrite the null-hour partitions in `remaining_df`; truncate those of `emptied_loads`."""
        output_df = rebalance_partitions(remaining_df, ["load"]).selectExpr(
            *STATUS_COLUMNS
        )
        overwrite_partitions(output_df, self.path, _PARTITION_COLUMNS)
        empty_df = empty_table(self.spark, STATUS_COLUMNS).drop(*_PARTITION_COLUMNS)
        for load in emptied_loads:
            partition_path = (
                f"{self.path}/{_NULL_HOUR_CHECK_PARTITION}/load={load_name(load)}"
            )
            empty_df.write.mode("overwrite").parquet(partition_path)

    def hours(self) -> list[Hour]:
        """Return every hour that has ever contained rows."""
        partitions = filesystem.partition_folders(
            self.spark, self.path, len(_PARTITION_COLUMNS) - 1
        )
        partition_hours = {
            Hour.of_folder(path)
            for path in partitions
            if not path.endswith(_NULL_HOUR_PARTITION)
        }
        return sorted(partition_hours | set(self._changed_hours()))

    def look_at(self, hour: Hour) -> HourManifest:
        """Return a point-in-time manifest for the hour, which excludes any later loads."""
        state = self._history(hour).last()
        active_partitions = set(self._load_folders(self.path, hour)) - set(
            state.get("replaced", ())
        )
        return HourManifest(hour, sorted(active_partitions), **state)

    def merge(self, hours: Sequence[HourManifest], load: str) -> None:
        """Compact each hour's rows into a few files under a single new load."""
        rebalanced_df = rebalance_partitions(
            self.read_stored(hours), ["status", *HOUR_PARTITION_COLUMNS]
        )
        self._merged._append(rebalanced_df, load, _PARTITION_COLUMNS)
        for manifest in hours:
            self._take_out(manifest, merged=load, counted=manifest.counted)

    def expire(self, hours: Sequence[HourManifest], counted: str) -> None:
        """Logically delete each hour's rows. `counted` is their metrics load in `expired_figures`."""
        for manifest in hours:
            self._take_out(manifest, merged=None, counted=counted)

    def obsolete_folders(self) -> list[str]:
        """List the directories that are no longer visible to new readers."""
        obsolete_paths = []
        for manifest in map(self.look_at, self._changed_hours()):
            replaced_partitions = set(
                self._load_folders(self.path, manifest.hour)
            ) & set(manifest.replaced)
            obsolete_paths += [
                f"{self.path}/{partition}" for partition in sorted(replaced_partitions)
            ]
            compacted_loads = {
                entry["merged"] for entry in self._history(manifest.hour).read()
            }
            obsolete_paths += [
                f"{self._merged.path}/{partition}"
                for partition in self._load_folders(self._merged.path, manifest.hour)
                if partition.rpartition("=")[2] in compacted_loads - {manifest.merged}
            ]
        return obsolete_paths

    def _scan(self, folders: Iterable[str], table_path: str | None = None) -> DataFrame:
        return scan_or_empty(
            self.spark, table_path or self.path, STATUS_COLUMNS, folders
        )

    def _load_folders(self, table_path: str, hour: Hour) -> list[str]:
        return [
            f"{root}/{load}"
            for root in _hour_partition_paths(hour)
            for load in filesystem.partition_folders(
                self.spark, f"{table_path}/{root}", 1
            )
        ]

    def _history(self, hour: Hour) -> Journal:
        return Journal(self.spark, f"{self.path}/_hours/{hour.epoch_second}")

    def _changed_hours(self) -> list[Hour]:
        names = filesystem.list_names(self.spark, f"{self.path}/_hours")
        return [Hour(int(name)) for name in names]

    def _take_out(self, manifest: HourManifest, **state: str | None) -> None:
        replaced_partitions = [*manifest.replaced, *manifest.folders]
        self._history(manifest.hour).append({"replaced": replaced_partitions, **state})


def _hour_partition_paths(hour: Hour) -> list[str]:
    return [f"status={status}/{hour.folder}" for status in STATUSES]
