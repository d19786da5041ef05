"""Compact the raw table's small micro-batch files into a few large files per hour."""

from pyspark.sql import DataFrame

from millwatch.functions.literals import is_one_of
from millwatch.functions.times import HOUR, hour_label, interval_start
from millwatch.operators.classify import parse_event_time
from millwatch.operators.frames import aggregate, broadcast_if_small, derive
from millwatch.storage import filesystem
from millwatch.storage.journal import Journal
from millwatch.storage.loads import RAW_COLUMNS
from millwatch.storage.scratch import checkpoint_dataframe
from millwatch.storage.tables import HourlyTable
from millwatch.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 2**20

# Use -1 as the sentinel for null timestamps, since no hour starts at epoch second -1.
_HOUR_KEY = f"coalesce(unix_seconds({interval_start('ts', HOUR)}), -1)"


class CompactionError(RuntimeError):
    """Raised when a compacted hourly partition's row count does not match its source."""


def _compute_source_stats(source_df: DataFrame, target_bytes: int) -> DataFrame:
    """Compute the row count, current file count and target file count for each hour."""
    file_stats_df = aggregate(
        source_df, ["hour_key", "file", "file_size"], row_count="count(*)"
    )
    row_fraction = "row_count / sum(row_count) OVER (PARTITION BY file)"
    return aggregate(
        derive(file_stats_df, size=f"file_size * ({row_fraction})"),
        ["hour_key"],
        source_rows="sum(row_count)",
        files_before="count(*)",
        files_wanted=f"least(count(*), ceil(sum(size) / {target_bytes}))",
    )


def _compute_target_stats(table: HourlyTable) -> DataFrame:
    """Compute per-hour table statistics, using 64-bit bitmaps to count distinct `seq` values."""
    filesystem.make_folder(table.spark, table.path)
    target_df = table.read().selectExpr(
        f"{_HOUR_KEY} AS hour_key", "_metadata.file_name", "seq"
    )
    bitmaps_df = aggregate(
        target_df,
        ["hour_key", "shiftright(seq, 6) AS word"],
        row_count="count(*)",
        seen="bit_or(shiftleft(1L, int(seq & 63)))",
        min_seq="min(seq)",
        max_seq="max(seq)",
    )
    row_stats_df = aggregate(
        bitmaps_df,
        ["hour_key"],
        row_count="sum(row_count)",
        seq_count="sum(bit_count(seen))",
        min_seq="min(min_seq)",
        max_seq="max(max_seq)",
    )
    file_counts_df = aggregate(
        target_df, ["hour_key"], files_after="count(DISTINCT file_name)"
    )
    return row_stats_df.join(file_counts_df, "hour_key")


def _rewrite_hours(
    source_df: DataFrame, hours_df: DataFrame, table: HourlyTable
) -> None:
    """Rewrite the given hours, hashing each hour's rows evenly across one task per target file."""
    max_files, total_files = hours_df.selectExpr(
        "max(files_wanted)", "sum(files_wanted)"
    ).first()
    if not total_files:
        return
    num_tasks = max(
        max_files, min(total_files, table.spark.sparkContext.defaultParallelism)
    )
    file_index = "pmod(xxhash64(file, row_index), files_wanted)"
    assigned_df = derive(
        source_df.join(broadcast_if_small(hours_df), "hour_key"),
        task=f"int(pmod(hour_key div {HOUR} * {max_files} + {file_index}, {num_tasks}))",
    )
    table.replace_hours(assigned_df.repartitionById(num_tasks, "task"), keep_tasks=True)


def _get_run_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.compacted_raw.path}/_runs")


def read_raw(warehouse: Warehouse) -> DataFrame:
    """Read all raw readings as the union of the compacted table and any later, uncompacted loads."""
    if not (compacted_load_count := _get_run_journal(warehouse).last().get("loads")):
        return warehouse.raw.read().selectExpr(*RAW_COLUMNS)
    new_entries = warehouse.raw.journal.read(compacted_load_count)
    is_new_load = is_one_of("load", (entry["load"] for entry in new_entries))
    recent_df = warehouse.raw.read(
        {folder for entry in new_entries for folder in entry["folders"]}
    )
    compacted_df = (
        warehouse.compacted_raw.read()
        .where(f"NOT {is_new_load}")
        .selectExpr(*RAW_COLUMNS)
    )
    return compacted_df.union(recent_df.where(is_new_load).selectExpr(*RAW_COLUMNS))


def compact_raw(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Update the compacted table, validate its row counts and return per-hour statistics.

    Only hourly partitions with new rows are rewritten. The raw table is never modified, so an
    interrupted run is safe to retry.
    """
    table = warehouse.compacted_raw
    load_count = len(warehouse.raw.journal)
    filesystem.make_folder(warehouse.spark, warehouse.raw.path)
    raw_df = warehouse.raw.read().selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_size",
        "_metadata.row_index",
    )
    source_df = derive(parse_event_time(raw_df), hour_key=_HOUR_KEY)
    existing_counts_df = aggregate(
        table.read(), [f"{_HOUR_KEY} AS hour_key"], known_rows="count(*)"
    )
    stats_df = checkpoint_dataframe(
        _compute_source_stats(source_df, target_bytes).join(
            existing_counts_df, "hour_key", "left"
        )
    )
    _rewrite_hours(
        source_df, stats_df.where("source_rows > coalesce(known_rows, 0)"), table
    )

    report_df = derive(
        checkpoint_dataframe(
            stats_df.join(_compute_target_stats(table), "hour_key", "left")
        ),
        hour_label=hour_label("timestamp_seconds(nullif(hour_key, -1))"),
    )
    if mismatch := report_df.where("NOT row_count <=> source_rows").first():
        raise CompactionError(
            f"Hour {mismatch.hour_label} has {mismatch.row_count} rows, its source {mismatch.source_rows}"
        )
    _get_run_journal(warehouse).append({"loads": load_count})
    return report_df.selectExpr(
        "hour_label",
        "row_count",
        "seq_count",
        "min_seq",
        "max_seq",
        "files_before",
        "files_after",
    )
