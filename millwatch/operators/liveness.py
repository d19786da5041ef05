"""Liveness monitoring: outages, silent devices, sessions, polling coverage and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwatch.functions.times import (
    DAY,
    HOUR,
    MICROS,
    interval_start,
    add_seconds,
    seconds_between,
)
from millwatch.operators.classify import parse_event_time
from millwatch.operators.frames import aggregate, derive, build_report_grid
from millwatch.operators.ordering import Sessionizer
from millwatch.rules import POLL_SECONDS, SILENCE_SECONDS
from millwatch.storage.scratch import checkpoint_dataframe

SESSIONS = Sessionizer(
    ["device_id"], SILENCE_SECONDS, totals=["reading_count", "fail_count"]
)

_ALARMS_PER_CHUNK = 10_000


def _find_session_ends(
    messages: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return the end of each arrival session and the start of the next one, if any.

    Messages are pre-aggregated into buckets of `gap_seconds`. A bucket is too short to contain a
    session gap, so only its first and last arrival times are needed.
    """
    partial_sessions = aggregate(
        messages,
        [*keys, f"{interval_start('arrived_at', gap_seconds)} AS interval_start"],
        first_ts="min(arrived_at)",
        last_ts="max(arrived_at)",
    )
    sessions = Sessionizer(keys, gap_seconds).find(
        partial_sessions, block=interval_start("first_ts", DAY)
    )
    return sessions.selectExpr(*keys, "last_ts AS silent_from", "next_ts AS resumed_at")


def detect_silence(
    messages: DataFrame, gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return the periods longer than `gap_seconds` in which no message of any kind arrived."""
    outages = _find_session_ends(messages, [], gap_seconds).where(
        "resumed_at IS NOT NULL"
    )
    return derive(outages, silent_seconds=seconds_between("silent_from", "resumed_at"))


def generate_silence_alarms(
    outages: DataFrame, interval_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Generate an alarm at each multiple of `interval_seconds` strictly inside an outage.

    Alarms are generated in chunks distributed across tasks, since one outage may last for years.
    """
    duration_expr = "unix_micros(resumed_at) - unix_micros(silent_from)"
    alarm_counts = outages.selectExpr(
        "silent_from AS silent_since",
        f"({duration_expr} - 1) div {interval_seconds * MICROS} AS alarms",
    )
    chunks = alarm_counts.where("alarms > 0").selectExpr(
        "*", f"explode(sequence(1L, alarms, {_ALARMS_PER_CHUNK}L)) AS chunk"
    )
    alarms = chunks.repartition("silent_since", "chunk").selectExpr(
        "silent_since",
        f"explode(sequence(chunk, least(chunk + {_ALARMS_PER_CHUNK - 1}, alarms))) AS alarm_number",
    )
    alarm_at_expr = add_seconds("silent_since", f"alarm_number * {interval_seconds}")
    return alarms.selectExpr(
        f"{alarm_at_expr} AS alarm_at", "silent_since", "alarm_number"
    )


def detect_device_silences(
    messages: DataFrame, gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return arrival gaps per message key. Open gaps are measured to the topic's last arrival."""
    session_ends = _find_session_ends(
        messages.where("msg_key IS NOT NULL"), ["msg_key"], gap_seconds
    )
    session_ends = session_ends.withColumn(
        "topic_end", messages.selectExpr("max(arrived_at)").scalar()
    )
    duration_expr = seconds_between("silent_from", "coalesce(resumed_at, topic_end)")
    gaps = derive(session_ends, silent_seconds=duration_expr).drop("topic_end")
    return gaps.where(f"silent_seconds > {gap_seconds}")


def session_pieces(timeline: DataFrame) -> DataFrame:
    """Pre-aggregate readings into partial sessions for `SESSIONS`, each too short to span a gap."""
    partial_sessions = aggregate(
        timeline,
        [
            "device_id",
            f"{interval_start('ts', SESSIONS.gap_seconds)} AS interval_start",
        ],
        first_ts="min(ts)",
        last_ts="max(ts)",
        reading_count="count(*)",
        fail_count="count_if(is_fail)",
    )
    return partial_sessions.drop("interval_start")


def compute_poll_coverage(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the fraction of polling slots with a reading, per listed device and hour with data.

    Each hour's slots are stored as bitmaps in a few integers to avoid shuffling distinct slots.
    """
    slots_per_hour = HOUR // POLL_SECONDS
    with_slots = derive(
        parse_event_time(readings).where("ts IS NOT NULL"),
        slot=f"int(pmod(unix_seconds(ts), {HOUR}) div {POLL_SECONDS})",
    )
    covered_slots_expr = " + ".join(
        f"bit_count(bit_or(if(slot div 64 = {first_slot // 64}, shiftleft(1L, slot - {first_slot}), 0L)))"
        for first_slot in range(0, slots_per_hour, 64)
    )
    hourly_counts = aggregate(
        with_slots,
        ["device_id", f"{interval_start('ts', HOUR)} AS hour_start"],
        reading_count="count(*)",
        covered_slots=covered_slots_expr,
    )
    known_device_counts = checkpoint_dataframe(
        hourly_counts.join(devices, "device_id", "left_semi")
    )
    hours = known_device_counts.select("hour_start").distinct()
    grid = build_report_grid(hours, devices.select("device_id", "poller"))
    report = grid.join(known_device_counts, ["device_id", "hour_start"], "left").fillna(
        0
    )
    return derive(report, coverage=f"covered_slots / {slots_per_hour}")


def compute_consumer_lag(
    messages: DataFrame, offsets: DataFrame, block_bits: int = 16
) -> DataFrame:
    """Compute the resume offset and backlog for each consumer group and topic partition.

    A group without a valid offset resets to the end of the partition. Messages are pre-aggregated
    into offset blocks, and are counted individually only in the block with the group's next offset.
    """
    join_keys = ["consumer_group", "topic_partition"]
    agg_exprs = {
        "pending_count": "sum(pending_count)",
        "oldest_pending_at": "min(oldest_pending_at)",
    }
    message_stats = derive(
        messages,
        block=f"shiftright(topic_offset, {block_bits})",
        pending_count="1L",
        oldest_pending_at="arrived_at",
    )
    block_stats = checkpoint_dataframe(
        aggregate(
            message_stats,
            ["topic_partition", "block"],
            last_offset="max(topic_offset)",
            **agg_exprs,
        )
    )
    positions = derive(offsets, stop_block=f"shiftright(next_offset, {block_bits})")
    unread_in_block = message_stats.join(positions, "topic_partition").where(
        "block = stop_block AND topic_offset >= next_offset"
    )
    unread_blocks = block_stats.join(positions, "topic_partition").where(
        "block > stop_block"
    )
    backlog = aggregate(
        unread_in_block.unionByName(unread_blocks, allowMissingColumns=True),
        join_keys,
        **agg_exprs,
    )
    end_offsets = aggregate(
        block_stats, ["topic_partition"], end_offset="max(last_offset) + 1"
    )
    grid = build_report_grid(end_offsets, offsets.select("consumer_group").distinct())
    report = grid.join(offsets, join_keys, "left").join(backlog, join_keys, "left")
    return report.selectExpr(
        *join_keys,
        "least(next_offset, end_offset) AS start_offset",
        "end_offset",
        "(next_offset <= end_offset) IS NOT TRUE AS was_reset",
        "coalesce(pending_count, 0) AS pending_count",
        "oldest_pending_at",
    )
