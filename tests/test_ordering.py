"""Test that order-dependent results are independent of block and slice boundaries."""

import random
from datetime import timedelta

import pytest

from millwatch.operators import ordering
from millwatch.operators.audits import find_out_of_order_readings
from millwatch.operators.classify import build_fleet_timeline
from millwatch.operators.co_failure import find_candidate_pairs
from millwatch.operators.components import find_connected_components
from millwatch.operators.liveness import (
    detect_silence,
    compute_consumer_lag,
    generate_silence_alarms,
)
from millwatch.operators.ordering import add_global_row_number, sorted_slices
from millwatch.operators.sensor_faults import find_stuck_runs
from millwatch.operators.throttling import (
    ARRIVAL_ORDER,
    apply_cooldown,
    schedule_messages,
)
from millwatch.plans.audits import TIME_REVERSAL_AUDIT_SQL
from millwatch.plans.liveness import TOPIC_RESUME_BACKLOG_SQL
from millwatch.plans.sensors import STUCK_SENSOR_RUNS_SQL, stuck_sensor_runs
from millwatch.session import forced_settings
from millwatch.sources.captures import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    frame,
    message,
    reading,
    rows,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(params=[1, 8, 90])
def any_slicing(spark, request):
    """Vary the number of slices (shuffle partitions) and use small Arrow batches."""
    settings = {
        "spark.sql.shuffle.partitions": request.param,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with forced_settings(spark, settings):
        yield


@pytest.fixture
def storm():
    """Return skewed alerts in arrival order: a third share a timestamp and most share a key."""
    rng = random.Random(4)
    messages = [
        message(
            offset,
            second=0 if offset % 3 == 0 else rng.randrange(-2000, 2000) / 2,
            key=rng.choice(["17"] * 12 + ["1", "", None]),
            partition=rng.randrange(3),
        )
        for offset in range(1500)
    ]
    return sorted(messages, key=lambda row: [row[name] for name in ARRIVAL_ORDER])


def test_schedule_messages_matches_sequential_reference(spark, storm):
    expected, scheduled_at = [], at(-(10**6))
    for position, row in enumerate(storm, 1):
        scheduled_at = max(row["arrived_at"], scheduled_at + timedelta(seconds=0.5))
        delay = (scheduled_at - row["arrived_at"]).total_seconds()
        expected.append(
            (row["topic_partition"], row["topic_offset"], position, scheduled_at, delay)
        )
    assert_same_rows(
        rows(schedule_messages(frame(spark, "alert_messages", storm))), expected
    )


def test_cooldown_matches_sequential_reference(spark, storm, any_slicing):
    last_sent_by_key, suppressed_counts = {}, {}
    for row in storm:
        last_sent = last_sent_by_key.get(row["msg_key"])
        if last_sent and row["arrived_at"] - last_sent["arrived_at"] <= timedelta(
            seconds=30
        ):
            suppressed_counts[last_sent["topic_offset"]] += 1
        else:
            last_sent_by_key[row["msg_key"]], suppressed_counts[row["topic_offset"]] = (
                row,
                0,
            )
    notified_df = apply_cooldown(frame(spark, "alert_messages", storm))
    assert_same_rows(
        rows(notified_df, "topic_offset", "suppressed_count"), suppressed_counts.items()
    )


def test_global_row_numbers_are_consecutive_across_slices_and_ties(spark):
    values_df = spark.range(200).selectExpr(
        "nullif(least(id * 7 % 50, 20), 0) AS value"
    )
    actual = sorted(
        rows(add_global_row_number(values_df, ["value"]), "position", "value")
    )
    sorted_values = sorted(value or 0 for (value,) in rows(values_df))
    assert actual == [
        (position, value or None) for position, value in enumerate(sorted_values, 1)
    ]


def test_sorted_slices_spreads_duplicates_across_slices(spark):
    skewed_df = spark.range(8000, numPartitions=16).selectExpr("(id & 1) * id AS value")
    slice_sizes = rows(
        sorted_slices(skewed_df, ["value"]).groupBy("slice").count(), "count"
    )
    assert max(slice_sizes) < (2000,)


def test_stuck_runs_are_merged_across_slices(spark, odd_capture):
    assert_matches_sql(
        stuck_sensor_runs(spark, odd_capture), odd_capture, STUCK_SENSOR_RUNS_SQL
    )


def test_stuck_run_can_start_among_tied_timestamps(spark):
    nulls = {"sensor2": None, "sensor3": None}
    tied = [
        reading(seq, 29, sensor1=1.0 if seq == 150 else 5.0, **nulls)
        for seq in range(400)
    ]
    later = [
        reading(500 + second, second, sensor1=5.0, **nulls) for second in (59, 89, 120)
    ]
    runs_df = find_stuck_runs(
        build_fleet_timeline(frame(spark, "readings", tied + later))
    )
    assert rows(runs_df) == [(151, "sensor1", 7, at(29), at(89), 5.0, 251)]


def test_out_of_order_detection_is_independent_of_slice_count(
    spark, odd_capture, any_slicing
):
    timeline_df = build_fleet_timeline(read_table(spark, odd_capture, "readings"))
    assert_matches_sql(
        find_out_of_order_readings(timeline_df), odd_capture, TIME_REVERSAL_AUDIT_SQL
    )


def test_consumer_lag_sums_partial_and_full_blocks(spark, odd_capture):
    messages_df = read_table(spark, odd_capture, "sensor_messages")
    lag_df = compute_consumer_lag(
        messages_df, read_table(spark, odd_capture, "consumer_offsets"), 5
    )
    assert_matches_sql(lag_df, odd_capture, TOPIC_RESUME_BACKLOG_SQL)


def test_long_outage_generates_each_alarm_exactly_once(spark):
    messages_df = frame(
        spark, "sensor_messages", [message(0), message(1, second=30 * 25_001)]
    )
    alarm_numbers = rows(
        generate_silence_alarms(detect_silence(messages_df)), "alarm_number"
    )
    assert sorted(alarm_numbers) == [(number,) for number in range(1, 25_001)]


def test_connected_components_labels_long_chains_with_min_id(spark):
    shuffled_ids = random.Random(5).sample(range(100, 140), 40)
    chains = [list(range(1, 41)), shuffled_ids]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "high bigint, low bigint")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(rows(components_df), expected)


def test_skewed_device_with_sparse_seq_values_is_split_across_slices(
    spark, monkeypatch
):
    slices = []
    monkeypatch.setattr(
        ordering,
        "sorted_slices",
        lambda *args: slices.append(sorted_slices(*args)) or slices[0],
    )
    seconds = [2000 if offset == 1 else offset for offset in range(1500)]
    readings = [reading(offset << 16, second) for offset, second in enumerate(seconds)]
    result_df = find_out_of_order_readings(
        build_fleet_timeline(frame(spark, "readings", readings))
    )
    expected = [(offset << 16, 2000 - offset) for offset in range(2, 1500)]
    assert sorted(rows(result_df, "seq", "seconds_behind")) == expected
    assert slices[0].select("slice").distinct().count() == 8


def test_fleet_wide_outage_adds_no_candidate_pairs(spark):
    isolated = [
        (device, 1000 * device + minute)
        for device in range(1, 301)
        for minute in range(9)
    ]
    outage = [(device, 0) for device in range(1, 301)]
    correlated = [(2, 1000 + minute) for minute in range(4)]
    failures_df = spark.createDataFrame(
        isolated + outage + correlated, "device_id bigint, minute bigint"
    )
    totals_df = (
        failures_df.groupBy("device_id").count().toDF("device_id", "failure_minutes")
    )
    assert rows(find_candidate_pairs(failures_df, totals_df), "high", "low") == [(2, 1)]
