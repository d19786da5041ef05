"""Throttle chat notifications during alert storms with a rate-limited queue or a cooldown.

In both strategies, the result for a message depends on all preceding messages. Neither processes
them all in a single task.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.functions.literals import numbers
from millwatch.functions.times import MICROS, seconds_between
from millwatch.operators.frames import aggregate, derive
from millwatch.operators.ordering import compute_slice_offsets, sorted_slices
from millwatch.rules import SILENCE_SECONDS

POST_SECONDS = 0.5
ARRIVAL_ORDER = ("arrived_at", "topic_partition", "topic_offset")

# Epoch microseconds. Earlier than any real timestamp, with headroom to avoid overflow.
_MIN_TIME_SENTINEL = -(2**62)


def schedule_messages(
    messages_df: DataFrame, spacing_seconds: float = POST_SECONDS
) -> DataFrame:
    """Compute each message's due time in a single FIFO queue with fixed spacing between sends.

    Message `i` is due at `i * spacing` plus the maximum of `arrival(j) - j * spacing` for `j <= i`.
    This running maximum is computed within each slice of the sorted queue, seeded with the maximum
    over all preceding slices.
    """
    spacing_micros = round(spacing_seconds * MICROS)
    sliced_df = sorted_slices(messages_df.select(*ARRIVAL_ORDER), ARRIVAL_ORDER)
    slice_stats = aggregate(
        sliced_df,
        ["slice"],
        size="count(*)",
        peak=f"max(unix_micros(arrived_at) - place * {spacing_micros})",
    ).collect()
    offsets = compute_slice_offsets({row.slice: row.size for row in slice_stats})
    max_by_slice = {
        row.slice: row.peak - (offsets[row.slice] + 1) * spacing_micros
        for row in slice_stats
    }
    slice_maxima = (
        max_by_slice.get(index, _MIN_TIME_SENTINEL) for index in range(len(offsets))
    )
    prefix_maxima = accumulate(slice_maxima, max, initial=_MIN_TIME_SENTINEL)

    queue_df = derive(
        sliced_df.repartitionById(len(offsets), "slice"),
        position=f"{numbers(offsets)}[slice] + place + 1",
    )
    running_max_expr = f"""greatest({numbers(prefix_maxima)}[slice],
        max(unix_micros(arrived_at) - position * {spacing_micros})
        OVER (PARTITION BY slice ORDER BY place ROWS UNBOUNDED PRECEDING))"""
    return derive(
        queue_df,
        due_at=f"timestamp_micros({running_max_expr} + position * {spacing_micros})",
    ).selectExpr(
        "topic_partition",
        "topic_offset",
        "position",
        "due_at",
        f"{seconds_between('arrived_at', 'due_at')} AS wait_seconds",
    )


def _find_slice_transitions(
    timestamps: np.ndarray, cooldown_micros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each possible first notification time in a slice to the resulting last notification time.

    When several first times lead to the same last time, only the latest of them is returned.
    """
    next_indices = np.searchsorted(
        timestamps, timestamps + cooldown_micros, side="right"
    )
    last_indices = np.where(
        next_indices < len(timestamps), next_indices, np.arange(len(timestamps))
    )
    while not np.array_equal(
        jumped_indices := last_indices[last_indices], last_indices
    ):
        last_indices = jumped_indices
    end_indices = last_indices[: next_indices[0] + 1]
    start_indices = np.flatnonzero(np.append(end_indices[1:] != end_indices[:-1], True))
    return timestamps[start_indices], timestamps[end_indices[start_indices]]


def _assign_notification_times(
    timestamps: np.ndarray, previous_ts: int, cooldown_micros: int
) -> np.ndarray:
    """Map each of a key's timestamps in a slice to the notification time starting its cooldown."""
    notification_times = [previous_ts]
    while (
        index := timestamps.searchsorted(
            notification_times[-1] + cooldown_micros, side="right"
        )
    ) < len(timestamps):
        notification_times.append(timestamps[index])
    return np.array(notification_times)[
        np.searchsorted(notification_times, timestamps, side="right") - 1
    ]


def _iter_sorted_groups(table: pa.Table, *columns: str) -> Iterator[pa.Table]:
    """Split a sorted table into consecutive groups by the given columns. Nulls compare equal."""
    is_boundary = np.zeros(len(table) + 1, bool)
    is_boundary[[0, -1]] = True
    for name in columns:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        is_boundary[1:-1] |= np.diff(codes) != 0
    return (table[start:stop] for start, stop in pairwise(np.flatnonzero(is_boundary)))


def _find_previous_notifications(
    sliced_df: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Return the latest notification time before each slice, for its first and last keys."""

    def build_transitions(table: pa.Table) -> pa.Table:
        key_groups = list(_iter_sorted_groups(table.sort_by("place"), "msg_key"))
        transitions = []
        for group in key_groups[:1] + key_groups[1:][-1:]:
            first_times, last_times = _find_slice_transitions(
                group["instant"].to_numpy(), cooldown_micros
            )
            key_table = group.select(["msg_key", "slice"])[: len(first_times)]
            transitions.append(
                key_table.append_column("first", [first_times]).append_column(
                    "last", [last_times]
                )
            )
        return pa.concat_tables(transitions)

    def apply_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key = None
        slice_id = None
        last_ts = _MIN_TIME_SENTINEL
        for batch in batches:
            for group in _iter_sorted_groups(pa.table(batch), "msg_key", "slice"):
                key_row = group.select(["msg_key", "slice"])[:1]
                if key_row["msg_key"][0].as_py() != key:
                    key = key_row["msg_key"][0].as_py()
                    slice_id = None
                    last_ts = _MIN_TIME_SENTINEL
                if key_row["slice"][0].as_py() != slice_id:
                    slice_id = key_row["slice"][0].as_py()
                    previous_ts = last_ts
                    yield from key_row.append_column(
                        "previous", [[previous_ts]]
                    ).to_batches()
                index = (
                    group["first"]
                    .to_numpy()
                    .searchsorted(previous_ts + cooldown_micros, side="right")
                )
                if last_ts == previous_ts and index < len(group):
                    last_ts = group["last"][index].as_py()

    return (
        sliced_df.select("msg_key", "slice", "place", "instant")
        .groupBy("slice")
        .applyInArrow(
            build_transitions, "msg_key string, slice int, first bigint, last bigint"
        )
        .repartition("msg_key")
        .sortWithinPartitions("msg_key", "first")
        .mapInArrow(apply_transitions, "msg_key string, slice int, previous bigint")
    )


def apply_cooldown(
    messages_df: DataFrame, cooldown_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Suppress messages that arrive at most `cooldown_seconds` after their key's last notification.

    Distinct arrival times per key are sorted into evenly sized slices. Each slice builds a
    transition table from every possible start state to its end state. The transitions are applied
    in order to find each slice's actual start state, and the slices are then processed in parallel.
    """
    cooldown_micros = cooldown_seconds * MICROS
    arrivals_df = aggregate(
        messages_df,
        ["msg_key", "unix_micros(arrived_at) AS instant"],
        message_count="count(*)",
        head="min(struct(topic_partition, topic_offset))",
    )
    sliced_df = sorted_slices(
        arrivals_df.selectExpr("*", "head.*").drop("head"), ["msg_key", "instant"]
    )

    def assign_notifications(table: pa.Table, start_states: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        previous_by_key = {
            state["msg_key"]: state["previous"] for state in start_states.to_pylist()
        }
        notification_times = [
            _assign_notification_times(
                group["instant"].to_numpy(),
                previous_by_key.get(group[0][0].as_py(), _MIN_TIME_SENTINEL),
                cooldown_micros,
            )
            for group in _iter_sorted_groups(
                table.select(["msg_key", "instant"]), "msg_key"
            )
        ]
        return table.append_column("notifier", [np.concatenate(notification_times)])

    cogrouped = sliced_df.groupBy("slice").cogroup(
        _find_previous_notifications(sliced_df, cooldown_micros).groupBy("slice")
    )
    notifications_df = aggregate(
        cogrouped.applyInArrow(
            assign_notifications, f"{sliced_df.schema.toDDL()}, notifier bigint"
        ),
        ["msg_key", "timestamp_micros(notifier) AS arrived_at"],
        topic_partition="min_by(topic_partition, instant)",
        topic_offset="min_by(topic_offset, instant)",
        suppressed_count="sum(message_count) - 1",
    )
    return notifications_df.selectExpr(
        "topic_partition", "topic_offset", "msg_key", "arrived_at", "suppressed_count"
    )
