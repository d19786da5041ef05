"""Test that streaming results match batch results regardless of arrival order or restarts."""

import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from millwatch.operators.classify import FLAGS
from millwatch.operators.ordering import add_global_row_number
from millwatch.plans import (
    classification,
    gauges,
    incidents,
    liveness,
    stages,
    summaries,
)
from millwatch.plans.replays import create_alert_topic
from millwatch.session import default_settings, run_concurrently, write_settings
from millwatch.sinks.files import SNAPSHOT_ORDER
from millwatch.sources.files import scan_or_empty, read_snapshot
from millwatch.storage.warehouse import GAUGE_COLUMNS
from millwatch.streaming import live_tables
from millwatch.streaming.classification import (
    INTERVAL_SNAPSHOT_COLUMNS,
    start_alert_publishing,
    start_classification,
    start_interval_snapshot,
)
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams
from tests.helpers import (
    add_file,
    assert_matches_sql,
    at,
    reading,
    rows,
    write_capture,
)

# Later batches contain late-arriving rows that merge sessions, clear alerts and complete a snapshot.
INPUT_BATCHES = [
    [
        reading(1, -40),
        reading(2, -5, is_fail=True),
        reading(3, 55),
        reading(4, 3602, sensor1=1.0),
    ],
    [reading(5, 25), reading(6, 3590, is_fail=True), reading(7, 3601), reading(3, 55)],
    [],
    [
        reading(8, -20, device_id=8, is_fail=True),
        reading(2, -5, is_fail=True),
        reading(9, -30),
    ],
]


def _read_interval_snapshot(warehouse):
    snapshot_df = read_snapshot(
        warehouse.spark, warehouse.interval_snapshot.current, INTERVAL_SNAPSHOT_COLUMNS
    )
    return add_global_row_number(snapshot_df, SNAPSHOT_ORDER)


LIVE_TABLES = {
    "summary": (
        live_tables.start_live_summary,
        lambda warehouse: warehouse.summary.read(),
        summaries.DEVICE_ERROR_SUMMARY_SQL,
    ),
    "window_rates": (
        live_tables.start_window_rates,
        lambda warehouse: warehouse.window_rates.read(),
        summaries.STREAM_SLIDING_ALERT_RATE_SQL,
    ),
    "gauges": (
        live_tables.start_live_gauges,
        lambda warehouse: scan_or_empty(
            warehouse.spark, warehouse.gauges.current, GAUGE_COLUMNS
        ),
        gauges.STREAM_GAUGE_STATE_SQL,
    ),
    "sessions": (
        live_tables.start_sessions,
        live_tables.read_sessions,
        liveness.STREAM_DEVICE_SESSIONS_SQL,
    ),
    "recoveries": (
        live_tables.start_recoveries,
        lambda warehouse: warehouse.recoveries.read(),
        incidents.STREAM_ALERT_RECOVERY_SQL,
    ),
    "snapshot": (
        start_interval_snapshot,
        _read_interval_snapshot,
        classification.STREAM_BATCH_SNAPSHOT_SQL,
    ),
}


def _crash_before_commit(start_query):
    """Fail a stream after its next micro-batch writes all outputs but before it commits."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            await_streams(start_query())


def _run_batches_with_crashes(warehouse, start_query):
    for index, batch in enumerate(INPUT_BATCHES):
        add_file(f"{warehouse.raw.path}/part-{index}", "readings", batch)
        if index < 2:
            _crash_before_commit(start_query)
        await_streams(start_query())


@pytest.fixture
def delivered(tmp_path):
    readings = [row for batch in INPUT_BATCHES for row in batch]
    return write_capture(tmp_path / "capture", readings=readings)


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_live_table_matches_batch_result(warehouse, delivered, table):
    start_query, read_result, expected_sql = LIVE_TABLES[table]
    _run_batches_with_crashes(
        warehouse,
        lambda: start_query(
            warehouse.raw.stream(), warehouse, every_seconds=AVAILABLE_NOW
        ),
    )
    assert_matches_sql(read_result(warehouse), delivered, expected_sql)


def test_classifier_writes_to_each_sink_exactly_once(warehouse, delivered):
    alert_topic = create_alert_topic(warehouse)

    def start_query():
        stream_df = warehouse.raw.stream()
        return start_classification(
            stream_df, warehouse, alert_topic, every_seconds=AVAILABLE_NOW
        )

    _run_batches_with_crashes(warehouse, start_query)
    add_file(warehouse.raw.path, "readings", [])
    await_streams(start_query())

    assert_matches_sql(warehouse.status.read(), delivered, stages.CLASSIFY_STATUS_SQL)
    assert sorted(rows(alert_topic.read(), "msg_key")) == [
        ("7",),
        ("7",),
        ("7",),
        ("8",),
    ]
    part_files = sorted(Path(warehouse.snapshot_export.current).glob("*.json"))
    snapshot = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert [row["time"] for row in snapshot] == sorted(
        row["time_text"] for row in INPUT_BATCHES[-1]
    )


def test_alert_publishing_loses_no_alerts_after_crashes(warehouse):
    alert_topic = create_alert_topic(warehouse)

    def start_query():
        stream_df = warehouse.raw.stream()
        return start_alert_publishing(
            stream_df, warehouse, alert_topic, every_seconds=AVAILABLE_NOW
        )

    _run_batches_with_crashes(warehouse, start_query)
    assert sorted(rows(alert_topic.read(), "msg_key")) == [
        ("7",),
        ("7",),
        ("7",),
        ("8",),
    ]


def test_status_tables_contain_all_enriched_readings(spark, any_capture):
    status_df = classification.status_classification_stream(spark, any_capture)
    for expected_sql in (
        stages.CLASSIFY_STATUS_SQL,
        stages.DERIVE_METRICS_SQL,
        stages.TIME_PARTITIONS_SQL,
    ):
        assert_matches_sql(status_df, any_capture, expected_sql)
    assert status_df.where("processed_at IS NULL").isEmpty()


def test_classifier_reads_50_files_per_trigger_and_stores_flags(warehouse):
    for seq in range(51):
        add_file(warehouse.raw.path, "readings", [reading(seq)])
    query = start_classification(
        warehouse.raw.stream(), warehouse, None, every_seconds=AVAILABLE_NOW
    )
    await_streams(query)
    counts_df = (
        warehouse.status.read()
        .groupBy("load", *FLAGS)
        .count()
        .orderBy("load")
        .drop("load")
    )
    assert rows(counts_df) == [(*[True] * 9, 50), (*[True] * 9, 1)]


def test_new_reading_writes_only_changed_recoveries(warehouse):
    def process_batch(readings):
        add_file(warehouse.raw.path, "readings", readings)
        stream_df = warehouse.raw.stream()
        await_streams(
            live_tables.start_recoveries(
                stream_df, warehouse, every_seconds=AVAILABLE_NOW
            )
        )
        return warehouse.recoveries.changes()

    initial_files = set(
        process_batch(
            [reading(n, 60 * n, is_fail=True) for n in range(50)]
        ).inputFiles()
    )
    assert (
        set(process_batch([reading(50, 600, device_id=8)]).inputFiles())
        == initial_files
    )
    changes_df = process_batch([reading(51, 601)])
    assert changes_df.count() == 52 and set(changes_df.inputFiles()) > initial_files
    process_batch([reading(52, 550)])
    recovered = rows(
        warehouse.recoveries.read().where("NOT escalated"), "seq", "recovered_at"
    )
    assert sorted(recovered) == [(8, at(550)), (9, at(550)), (10, at(601))]


def test_state_store_partition_count_is_configurable(spark, warehouse):
    add_file(warehouse.raw.path, "readings", [reading()])
    await_streams(
        live_tables.start_live_gauges(
            warehouse.raw.stream(), warehouse, AVAILABLE_NOW, 3
        )
    )
    assert len(list(Path(warehouse.checkpoint("gauges")).glob("state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_concurrent_steps_do_not_modify_session_config(spark):
    def step():
        original_conf = spark.conf.getAll
        with default_settings(spark, write_settings(spark)):
            assert spark.conf.getAll == original_conf

    run_concurrently(spark, [step])
