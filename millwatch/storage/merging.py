"""Idempotent merges that can be interrupted and retried without losing or duplicating rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millwatch.hours import Hour
from millwatch.schemas import Columns
from millwatch.sources.files import empty_table, scan_or_empty
from millwatch.storage import filesystem
from millwatch.storage.tables import HourlyTable, CommitLog


@dataclass(frozen=True)
class StagingArea:
    """Stages a load's output before it overwrites the `target` directory.

    If the load is interrupted and retried, it rewrites the staged rows instead of merging
    with a target that it has already modified.
    """

    spark: SparkSession
    target: str
    columns: Columns

    @property
    def _rows(self) -> str:
        return f"{self.target}_staging/rows"

    def _holds(self, load: str) -> bool:
        return filesystem.exists(self.spark, f"{self._rows}/_held-{load}")

    def hold(self, load: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the load's staged rows, computing and writing them only if not yet staged."""
        if not self._holds(load):
            compute_fn().selectExpr(*self.columns).write.mode("overwrite").parquet(
                self._rows
            )
            filesystem.touch(self.spark, f"{self._rows}/_held-{load}")
        return scan_or_empty(self.spark, self._rows, self.columns)

    def merged(
        self,
        load: str,
        read_fn: Callable[[], DataFrame],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `merge_fn` to the rows `read_fn` returned before this load modified the target.

        The load that creates the target has no existing data to protect, so it skips staging.
        """
        initial_loads = CommitLog(self.spark, f"{self.target}_staging/created_by")
        if not filesystem.exists(self.spark, self.target) and not self._holds(load):
            initial_loads.add(load)
        if load in initial_loads:
            return merge_fn(empty_table(self.spark, self.columns))
        return self.hold(load, lambda: merge_fn(read_fn().selectExpr(*self.columns)))


def rewrite_hours(
    table: HourlyTable,
    load: str,
    hours_fn: Callable[[], Iterable[Hour]],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite hourly partitions by applying `merge_fn` to their rows. Loads must run serially."""
    staging = StagingArea(table.spark, table.path, table.columns)
    table.replace_hours(
        staging.merged(load, lambda: table.read_hours(hours_fn()), merge_fn)
    )


def upsert(
    table: HourlyTable, changes_df: DataFrame, keys: Sequence[str], load: str
) -> None:
    """Upsert `changes_df` on `keys`, rewriting only the affected hourly partitions."""

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, list(keys), "left_anti").unionByName(
            changes_df
        )

    rewrite_hours(table, load, lambda: table.hours_of(changes_df), apply_changes)
