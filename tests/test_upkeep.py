"""Test that table maintenance jobs never lose or duplicate rows, even when interrupted."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millwatch.hours import Hour
from millwatch.jobs.repair import repair_check_rows
from millwatch.jobs.summaries import refresh_summary, summarise_hour
from millwatch.jobs.takeover import import_tables
from millwatch.jobs.upkeep import compact_status, expire_status, build_retention_report
from millwatch.operators.classify import classify, build_status_rows
from millwatch.plans.ingest import quarantine_readmission
from millwatch.schemas import PAYLOAD_COLUMNS, to_wire, wire_name
from millwatch.storage import status
from millwatch.storage.journal import Journal
from millwatch.storage.tables import HourlyTable, CommitLog
from millwatch.streaming.classification import start_classification
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams
from tests.helpers import (
    arrow_table,
    at,
    frame,
    message,
    payload,
    reading,
    rows,
    stopped_at,
    write_capture,
)

MIDNIGHT = Hour.parse("2025010100")


def _append_readings(warehouse, load_id, readings):
    warehouse.status.append(
        build_status_rows(frame(warehouse.spark, "readings", readings)), load_id
    )


def _sorted_column_values(df, column):
    return sorted(value for (value,) in rows(df, column))


def test_journal_preserves_entries_from_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    journal = Journal(spark, str(tmp_path))
    for number in range(9):
        assert len(journal) == number
        journal.append({"number": number})
    monkeypatch.setattr(Journal, "__len__", lambda self: 7)
    journal.append({"number": 9})
    assert journal.read(6) == [{"number": number} for number in range(6, 10)]


def test_refresh_summary_ignores_readings_with_null_device_id(warehouse):
    _append_readings(warehouse, "old", [reading(1)])
    refresh_summary(warehouse)
    _append_readings(warehouse, "new", [reading(2, device_id=None)])
    assert refresh_summary(warehouse) == []


def test_refresh_and_repair_scan_only_partitions_with_new_loads(warehouse, monkeypatch):
    for hours_ago in range(1, 5):
        _append_readings(
            warehouse,
            f"old-{hours_ago}",
            [reading(1, -3600 * hours_ago), reading(2, time_text="?")],
        )
    refresh_summary(warehouse)
    repair_check_rows(warehouse)
    _append_readings(
        warehouse, "new", [reading(3), reading(4, time_text="2025-01-01 00:30")]
    )

    scanned_paths = []
    original_scan = status.scan_or_empty

    def recording_scan(spark, path, columns, folders):
        scanned_paths.extend(folders := list(folders))
        return original_scan(spark, path, columns, folders)

    monkeypatch.setattr(status, "scan_or_empty", recording_scan)
    monkeypatch.delattr(CommitLog, "names")
    assert _sorted_column_values(repair_check_rows(warehouse), "seq") == [4]
    assert refresh_summary(warehouse) == [MIDNIGHT]
    assert scanned_paths and all(
        MIDNIGHT.folder in path or "load=new" in path for path in scanned_paths
    )


def test_compacts_closed_status_hours_without_duplicating_rows(warehouse):
    for flush in range(3):
        _append_readings(
            warehouse,
            f"flush-{flush}",
            [reading(flush, second) for second in (-1, 0, 3600)],
        )
    with stopped_at(status.StatusTables, "_take_out", calls_before=1):
        compact_status(warehouse, at(4000))
    assert _sorted_column_values(warehouse.status.read(), "seq") == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
    ]

    assert compact_status(warehouse, at(4000)) == [MIDNIGHT]
    assert len(warehouse.status.read_hour(MIDNIGHT).inputFiles()) == 1
    _append_readings(warehouse, "late", [reading(3, 5), reading(4, time_text=None)])
    assert _sorted_column_values(warehouse.status.read_hour(MIDNIGHT), "seq") == [
        0,
        1,
        2,
        3,
    ]

    assert compact_status(warehouse, at(7200)) == [MIDNIGHT, MIDNIGHT.shifted(1)]
    status_df = warehouse.status.read()
    obsolete_folders = warehouse.status.obsolete_folders()
    assert (status_df.count(), len(status_df.inputFiles()), len(obsolete_folders)) == (
        11,
        4,
        11,
    )
    assert not any(
        folder in path for folder in obsolete_folders for path in status_df.inputFiles()
    )


@pytest.mark.parametrize(
    "stop", [(HourlyTable, "replace_hours"), (status.StatusTables, "_take_out", 1)]
)
def test_expire_status_preserves_summary_counts(warehouse, stop):
    expired = [
        reading(1, -7200),
        reading(2, -1, is_fail=True),
        reading(3, -1, device_id=None),
    ]
    _append_readings(
        warehouse, "all", [*expired, reading(4, 0), reading(5, time_text=None)]
    )
    now = at(86400 + 3599)
    retention = timedelta(days=1)
    with stopped_at(*stop):
        expire_status(warehouse, now, retention)
    expire_status(warehouse, now, retention)
    assert expire_status(warehouse, now, retention) == []
    assert _sorted_column_values(warehouse.status.read(), "seq") == [4, 5]

    _append_readings(warehouse, "very-late", [reading(6, -2)])
    assert rows(summarise_hour(warehouse, MIDNIGHT.shifted(-1)), "total_count") == [
        (2,)
    ]
    assert expire_status(warehouse, now, retention) == [MIDNIGHT.shifted(-1)]
    refresh_summary(warehouse)
    assert sorted(rows(build_retention_report(warehouse))) == [
        ("2024123122", 1, 0, 1, 0),
        ("2024123123", 3, 0, 2, 1),
        ("2025010100", 0, 1, None, None),
        ("unknown", 0, 1, None, None),
    ]


MOTOR_CASES = [
    payload(),
    payload(reading(second=90), motor1=None, motor3="null", sensor1='"NaN"'),
    payload(motor2=None, Motor2="5"),
    payload(motor1=None, motor2='"fast"'),
    payload(motor1=None, sensor1=None),
    None,
]


def test_quarantine_readmission_returns_readmitted_and_quarantined_rows(
    spark, tmp_path
):
    capture = write_capture(
        tmp_path, sensor_messages=[message(*x) for x in enumerate(MOTOR_CASES)]
    )
    result_df = quarantine_readmission(spark, capture)
    assert sorted(
        rows(result_df, "topic_offset", "readmitted", "sensor1", "motor1", "motor2")
    ) == [
        (1, True, None, 0, 900),
        (2, True, 50.0, 1000, 0),
        *((offset, False, None, None, None) for offset in (3, 4, 5)),
    ]


def test_import_preserves_stored_statuses_and_reports_invalid_files(
    spark, warehouse, tmp_path
):
    raw_dir = tmp_path / "raw" / "a" / "b"
    status_dirs = [str(tmp_path / name) for name in "xyz"]
    raw_dir.mkdir(parents=True)
    readings = [reading(), reading(), reading(time_text=None, device_id=None)]
    table = arrow_table("readings", readings)
    wire_table = table.rename_columns([wire_name(name) for name in table.column_names])
    pq.write_table(wire_table, raw_dir / "good.parquet")
    pq.write_table(table, raw_dir / "foreign.parquet")
    classified_df = classify(frame(spark, "readings", readings[:2]))
    status_df = classified_df.selectExpr(
        *to_wire(PAYLOAD_COLUMNS), "ts AS timestamp", "'ALERT' AS status"
    )
    status_df.write.parquet(f"{status_dirs[1]}/{MIDNIGHT.folder}")

    with stopped_at(CommitLog, "add"):
        import_tables(warehouse, str(tmp_path / "raw"), status_dirs)
    for _ in range(2):
        [(file_path, row_count)] = rows(
            import_tables(warehouse, str(tmp_path / "raw"), status_dirs)
        )
        assert (Path(file_path).name, row_count) == ("foreign.parquet", 3)
    stream_df = warehouse.raw.stream()
    await_streams(
        start_classification(stream_df, warehouse, None, every_seconds=AVAILABLE_NOW)
    )

    raw_rows = rows(
        warehouse.raw.read().orderBy("device_id"), "device_id", "year", "minute"
    )
    assert raw_rows == [(None, None, None), (7, 2025, "00"), (7, 2025, "00")]
    assert rows(warehouse.status.read(), "status", "ts") == [("ALERT", at(0))] * 2
    assert len(set(_sorted_column_values(warehouse.raw.read(), "seq"))) == 3
