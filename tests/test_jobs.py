"""Test that batch jobs rewrite only affected data and are idempotent, even after a failure."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from millwatch.hours import Hour
from millwatch.jobs import summaries
from millwatch.jobs.compaction import CompactionError, compact_raw
from millwatch.jobs.device_state import apply_load
from millwatch.jobs.repair import repair_check_rows
from millwatch.operators.classify import build_status_rows
from millwatch.operators.documents import render_summary_lines
from millwatch.plans.audits import raw_file_compaction
from millwatch.plans.shared_sql import CLASSIFIED_CTE
from millwatch.schemas import READING_COLUMNS
from millwatch.storage.merging import StagingArea
from millwatch.storage.status import StatusTables
from millwatch.storage.tables import CommitLog
from millwatch.storage.warehouse import Warehouse
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    frame,
    reading,
    rows,
)

MIDNIGHT = Hour.parse("2025010100")


def _append_readings(warehouse, load_name, readings):
    warehouse.status.append(
        build_status_rows(frame(warehouse.spark, "readings", readings)), load_name
    )


def _data_files(*path_parts):
    return set(Path(*path_parts).rglob("part-*"))


def _totals(warehouse):
    return dict(rows(warehouse.summary.read(), "hour_start", "total_count"))


def _simulate_crash(*args, **options):
    raise RuntimeError("power cut")


def test_hourly_job_overwrites_only_target_partition(warehouse):
    _append_readings(
        warehouse, "a", [reading(1, -1), reading(2, 0), reading(3, 3599, is_fail=True)]
    )
    for hour in (MIDNIGHT.shifted(-1), MIDNIGHT):
        summaries.summarise_hour(warehouse, hour)
    previous_hour_files = _data_files(
        warehouse.summary.path, MIDNIGHT.shifted(-1).folder
    )

    _append_readings(
        warehouse,
        "b",
        [reading(4, 5), reading(5, 5, device_id=0), reading(6, device_id=None)],
    )
    summaries.summarise_hour(warehouse, MIDNIGHT)

    assert warehouse.summary.read().count() == 3
    assert (
        _data_files(warehouse.summary.path, MIDNIGHT.shifted(-1).folder)
        == previous_hour_files
    )
    (export_file,) = _data_files(warehouse.summary_export.current)
    assert json.loads(export_file.read_text()) == {
        "0": {"total_count": 1, "error_count": 0, "error_rate": 0.0},
        "7": {"total_count": 3, "error_count": 1, "error_rate": 33.33},
    }
    for df in (
        warehouse.status.read_hour(MIDNIGHT),
        warehouse.summary.read_hours([MIDNIGHT]),
    ):
        assert all(MIDNIGHT.folder in path for path in df.inputFiles())


def test_hour_without_data_returns_empty_summary_and_writes_nothing(warehouse):
    assert summaries.summarise_hour(warehouse, MIDNIGHT).isEmpty()
    summary_df = summaries.inspect_summary_hour(warehouse, MIDNIGHT)
    assert summary_df.columns == [
        "device_id",
        "total_count",
        "error_count",
        "error_rate",
    ]
    assert (
        rows(summaries.inspect_status_hour(warehouse, MIDNIGHT), "outcome")
        == [("FAIL",)] * 3
    )
    assert not Path(warehouse.root).exists()


def test_inspection_defaults_to_previous_hour(warehouse, monkeypatch):
    class FrozenDatetime(datetime):
        @classmethod
        def now(cls, tz):
            return datetime(2025, 1, 1, 1, 10, tzinfo=UTC)

    monkeypatch.setattr(summaries, "datetime", FrozenDatetime)
    _append_readings(warehouse, "a", [reading(1, 0), reading(2, 3600, is_fail=True)])
    assert rows(summaries.inspect_status_hour(warehouse)) == [
        ("NORMAL", 1, "SUCCESS"),
        ("ALERT", 0, "FAIL"),
        ("CHECK", 0, "FAIL"),
    ]


@pytest.mark.parametrize("documents", [1, 3])
def test_document_count_is_independent_of_fleet_size(spark, tmp_path, documents):
    metric_exprs = "3 AS total_count", "1 AS error_count", "100 / 3 AS error_rate"
    summary_df = spark.range(100_001).selectExpr("id AS device_id", *metric_exprs)
    render_summary_lines(summary_df, documents).write.text(str(tmp_path / "export"))
    exported = [json.loads(path.read_text()) for path in _data_files(tmp_path)]
    assert len(exported) == documents
    assert sorted(int(key) for document in exported for key in document) == list(
        range(100_001)
    )


def test_summary_refresh_is_incremental_and_idempotent(warehouse):
    _append_readings(warehouse, "early", [reading(1, -1), reading(2, 0)])
    assert summaries.refresh_summary(warehouse) == [MIDNIGHT.shifted(-1), MIDNIGHT]
    unaffected_files = _data_files(warehouse.summary.path, MIDNIGHT.folder)

    _append_readings(warehouse, "late", [reading(3, -2), reading(4, time_text=None)])
    assert summaries.refresh_summary(warehouse) == [MIDNIGHT.shifted(-1)]
    files_after_refresh = _data_files(warehouse.summary.path)

    assert summaries.refresh_summary(warehouse) == []
    assert unaffected_files < files_after_refresh == _data_files(warehouse.summary.path)
    assert _totals(warehouse) == {at(-3600): 2, at(0): 1}


@pytest.mark.parametrize("stopped_at", [None, "replace_undated"])
def test_repair_moves_rows_exactly_once(warehouse, stopped_at):
    _append_readings(
        warehouse,
        "a",
        [reading(1), reading(2, time_text="2025-01-01 00:30", is_fail=True)],
    )
    date_only = reading(4, time_text="2025-01-01")
    _append_readings(
        warehouse, "b", [reading(3, time_text="2025-01-01T08:59:59.9+09:00"), date_only]
    )
    if stopped_at:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(StatusTables, stopped_at, _simulate_crash)
            repair_check_rows(warehouse)

    assert sorted(rows(repair_check_rows(warehouse), "seq", "ts")) == [
        (2, at(1800)),
        (3, at(-1)),
    ]
    assert repair_check_rows(warehouse).isEmpty()
    assert sorted(
        rows(warehouse.status.read(), "seq", "status", "hour", "valid_time")
    ) == [
        (1, "NORMAL", "00", True),
        (2, "ALERT", "00", True),
        (3, "NORMAL", "23", True),
        (4, "CHECK", None, False),
    ]
    summaries.refresh_summary(warehouse)
    assert _totals(warehouse) == {at(-3600): 1, at(0): 2}


def test_apply_load_updates_device_state_exactly_once(spark, warehouse):
    newer_df = frame(spark, "readings", [reading(1, 100)])
    older_df = frame(
        spark, "readings", [reading(2, 50, is_fail=True), reading(3, 0, device_id=8)]
    )
    assert apply_load(warehouse, newer_df, "newer")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(CommitLog, "add", _simulate_crash)
        apply_load(warehouse, older_df, "older")
    assert apply_load(warehouse, older_df, "older")
    assert not apply_load(warehouse, newer_df, "newer")
    assert sorted(rows(warehouse.device_state.read())) == [
        (7, at(50), at(100), 1, "NORMAL", at(50), 2, 1),
        (8, at(0), at(0), 3, "NORMAL", None, 1, 0),
    ]


def test_staged_rows_are_recovered_when_overwrite_target_is_missing(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path / "missing"), {"id": "bigint"})
    staging.hold("second", lambda: spark.range(3))
    assert staging.merged("second", _simulate_crash, _simulate_crash).count() == 3


def test_apply_load_rejects_path_traversal_in_load_name(spark, warehouse):
    with pytest.raises(ValueError, match="no load name"):
        apply_load(warehouse, frame(spark, "readings", [reading()]), "x/../../raw")


def test_compaction_writes_one_file_per_partition(spark, any_capture):
    report_df = raw_file_compaction(spark, any_capture)
    expected_sql = f"""WITH {CLASSIFIED_CTE}
        SELECT coalesce(strftime(ts, '%Y%m%d%H'), 'unknown') AS hour_label, count(*) AS row_count,
            count(DISTINCT seq) AS seq_count, min(seq) AS min_seq, max(seq) AS max_seq
        FROM timed GROUP BY 1"""
    assert_matches_sql(report_df, any_capture, expected_sql)
    files_before, files_after = zip(*rows(report_df, "files_before", "files_after"))
    assert set(files_after) == {1} and max(files_before) > 1


def test_compaction_splits_large_partitions_and_skips_unchanged_ones(warehouse):
    batches = [[reading(seq)] * 200 + [reading(9, -1)] for seq in range(6)]
    for batch in batches:
        add_file(warehouse.raw.path, "readings", batch)
    target_bytes = (
        sum(path.stat().st_size for path in Path(warehouse.raw.path).iterdir()) // 2
    )
    report = rows(
        compact_raw(warehouse, target_bytes),
        "hour_label",
        "files_before",
        "files_after",
    )
    assert sorted(report) == [("2024123123", 6, 1), ("2025010100", 6, 2)]
    unaffected_files = _data_files(warehouse.compacted_raw.path, MIDNIGHT.folder)

    add_file(warehouse.raw.path, "readings", [reading(10, -1)])
    compact_raw(warehouse, target_bytes)
    assert (
        _data_files(warehouse.compacted_raw.path, MIDNIGHT.folder) == unaffected_files
    )
    compacted_df = warehouse.compacted_raw.read()
    raw_df = warehouse.raw.read()
    assert_same_rows(
        rows(compacted_df, *READING_COLUMNS), rows(raw_df, *READING_COLUMNS)
    )


def test_compaction_raises_when_partition_differs_from_source(
    spark, warehouse, tmp_path
):
    add_file(warehouse.raw.path, "readings", [reading(1), reading(2)])
    compact_raw(warehouse)
    warehouse.raw = Warehouse(spark, tmp_path / "other").raw
    add_file(warehouse.raw.path, "readings", [reading(1)])
    with pytest.raises(CompactionError, match="2025010100"):
        compact_raw(warehouse)
    assert warehouse.compacted_raw.read().count() == 2
