import math
import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from millwatch.jobs.gauges import (
    export_gauges,
    read_scrape,
    start_gauge_refresh,
    write_scrape,
)
from millwatch.jobs.words import write_word_counts
from millwatch.operators.documents import snapshot_rows, summary_rows
from millwatch.operators.gauges import HELP_TEXTS, parse_scrape
from millwatch.operators.words import count_ascii_fields, count_words
from millwatch.plans.stages import latest_gauges, render_gauges
from millwatch.sources.captures import read_table
from millwatch.sources.files import read_documents
from millwatch.storage import filesystem
from millwatch.storage.exports import RETAINED_VERSIONS, VersionedExport
from millwatch.streaming.runner import await_streams
from tests.helpers import assert_same_rows, rows, stopped_at


def _read_part_files(directory):
    return "".join(part.read_text() for part in sorted(Path(directory).glob("part-*")))


def test_scrape_text_has_headers_before_each_metric(spark, warehouse, many_tasks):
    gauges = [
        ("sensor1", "7", 1e7),
        ("sensor1", 'a"\\n\n', math.inf),
        ("is_fail", "", math.nan),
    ]
    gauges_df = spark.createDataFrame(
        gauges, "metric string, device string, value double"
    )
    write_scrape(warehouse, gauges_df, "mill_")

    lines = Path(warehouse.scrape_export.file).read_text().splitlines()
    start = lines.index("# HELP mill_sensor1 Latest temperature")
    assert lines[start + 1 : start + 4] == [
        "# TYPE mill_sensor1 gauge",
        'mill_sensor1{device="7"} 1.0E7',
        r'mill_sensor1{device="a\"\\n\n"} +Inf',
    ]
    assert len(lines) == 2 * len(HELP_TEXTS) + len(gauges)
    assert_same_rows(rows(read_scrape(warehouse, "mill_")), gauges)
    with pytest.raises(ValueError):
        write_scrape(warehouse, gauges_df, "not a name")


def test_rendered_gauges_round_trip(spark, any_capture):
    expected = rows(latest_gauges(spark, any_capture), "metric", "device", "value")
    assert_same_rows(rows(parse_scrape(render_gauges(spark, any_capture))), expected)


def test_skipped_files_are_reported(spark, warehouse, odd_capture):
    export_gauges(warehouse, read_table(spark, odd_capture, "exporter_files"))
    reasons = Counter(rows(spark.read.json(warehouse.skipped_files.current), "reason"))
    assert reasons == {("malformed",): 9, ("empty",): 1, ("unknown_kind",): 1}


def test_gauges_persist_after_source_file_is_overwritten(spark, warehouse, tmp_path):
    snapshot_path = tmp_path / "snapshot.json"
    export_gauges(warehouse, read_documents(spark, str(snapshot_path), "snapshot"))
    for fields in ('"motor1": 5, "motor2": 6', '"motor1": 7'):
        snapshot_path.write_text(f'[{{"DeviceId": 1, {fields}}}]')
        export_gauges(warehouse, read_documents(spark, str(snapshot_path), "snapshot"))
    assert sorted(rows(read_scrape(warehouse))) == [
        ("motor1", "1", 7.0),
        ("motor2", "1", 6.0),
    ]


def test_failed_write_preserves_gauge_state_and_scrape_file(spark, warehouse, tmp_path):
    snapshot_path = tmp_path / "snapshot.json"
    scrape_path = Path(warehouse.scrape_export.file)

    def export_snapshot(device_id):
        snapshot_path.write_text(f'[{{"DeviceId": {device_id}, "motor1": 5}}]')
        export_gauges(warehouse, read_documents(spark, str(snapshot_path), "snapshot"))

    export_snapshot(1)
    before = scrape_path.read_text()
    with stopped_at(filesystem, "join_parts"):
        export_snapshot(2)
    assert scrape_path.read_text() == before and rows(
        read_scrape(warehouse), "device"
    ) == [("1",)]
    export_snapshot(3)
    assert sorted(rows(read_scrape(warehouse), "device")) == [("1",), ("2",), ("3",)]


def test_latest_file_is_selected_by_mtime_not_name(spark, warehouse, tmp_path):
    (versions_dir := tmp_path / "versions").mkdir()
    for version in (9, 10):
        (versions_dir / f"v{version}.json").write_text(
            f'[{{"DeviceId": 1, "motor1": {version}}}]'
        )
        os.utime(versions_dir / f"v{version}.json", (version, version))
    export_gauges(warehouse, read_documents(spark, str(versions_dir), "snapshot"))
    assert rows(read_scrape(warehouse), "value") == [(10.0,)]


def test_export_switches_version_after_write_and_prunes_only_own_versions(
    spark, tmp_path
):
    def write_version(version_dir):
        observed_versions.append(export.version)
        written_versions.append(Path(version_dir).name)
        Path(version_dir).mkdir()

    observed_versions = []
    written_versions = []
    export = VersionedExport(spark, str(tmp_path))
    VersionedExport(spark, str(tmp_path)).replace(write_version, "earlier-run")
    for _ in range(10):
        export.replace(write_version)
    assert observed_versions == [None, *written_versions[:-1]]
    expected_entries = {
        "current",
        written_versions[0],
        *written_versions[-1 - RETAINED_VERSIONS :],
    }
    assert {path.name for path in tmp_path.iterdir()} == expected_entries


def test_gauge_refresh_detects_file_created_after_start(warehouse, tmp_path):
    snapshot_path = tmp_path / "snapshot.json"
    scrape_path = Path(warehouse.scrape_export.file)
    deadline = time.monotonic() + 120

    def check_exported():
        if scrape_path.exists() and not snapshot_path.exists():
            snapshot_path.write_text('[{"DeviceId": 1, "motor1": 5}]')
        return (
            snapshot_path.exists()
            and 'plant_motor1{device="1"} 5.0' in scrape_path.read_text()
        )

    refresh = start_gauge_refresh(warehouse, str(snapshot_path), every_seconds=0.1)
    await_streams(
        refresh, until=lambda: check_exported() or time.monotonic() > deadline
    )
    assert check_exported()


def test_reads_multiline_json_documents(spark, tmp_path):
    (tmp_path / "latest.json").write_text('[\n{"DeviceId": 2},\n{"DeviceId": 1}\n]')
    (tmp_path / "hour.json").write_text('{\n  "3": {\n    "total_count": 360\n  }\n}')
    snapshot_df = snapshot_rows(
        read_documents(spark, str(tmp_path / "latest.json"), "snapshot")
    )
    summary_df = summary_rows(
        read_documents(spark, str(tmp_path / "hour.json"), "summary")
    )
    assert rows(snapshot_df, "position", "device_id") == [(1, 2), (2, 1)]
    assert rows(summary_df, "device", "total_count", "error_rate") == [("3", 360, None)]


def test_count_words_splits_only_on_unicode_whitespace(spark):
    line = "x".join(map(chr, range(0x3100)))
    counts_df = count_words(spark.createDataFrame([(line,)], "line string"))
    assert dict(rows(counts_df)) == Counter(line.split())


def test_word_counts_are_written_in_byte_order_without_overwriting(
    spark, tmp_path, many_tasks
):
    words = ["b", "a\x01", "\N{GRINNING FACE}", "a", "\N{FULLWIDTH TILDE}", "B"]
    (tmp_path / "input.txt").write_text(f"{' '.join(words)}\r\n\n  \n b\n")
    paths = str(tmp_path / "input.txt"), str(tmp_path / "counts")
    write_word_counts(spark, *paths, count_ascii_fields)

    counts = Counter([*words, "", "", "b"])
    expected = "".join(
        f"{word}\t{counts[word]}\n" for word in sorted(counts, key=str.encode)
    )
    assert _read_part_files(tmp_path / "counts") == expected
    with pytest.raises(AnalysisException, match="already exists"):
        write_word_counts(spark, *paths, count_ascii_fields)
