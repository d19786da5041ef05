"""Send alarms when the readings topic is idle, based on wall-clock time.

Watermarks and state timeouts do not advance without input, especially before the first message.
The topic is therefore unioned with a tick stream, which forces a micro-batch on every trigger.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.literals import instant
from millwatch.operators.notifications import format_silence_alarms
from millwatch.rules import SILENCE_SECONDS
from millwatch.sinks.webhook import Sender, deliver_messages
from millwatch.sources.topics import Topic
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.runner import start_foreach_batch, create_tick_stream

CHECK_SECONDS = 1


@dataclass
class _SilenceState:
    since: datetime
    last_alarm: datetime
    alarms: int = 0


def start_watchdog(
    topic: Topic,
    warehouse: Warehouse,
    sender: Sender | None,
    silence_seconds: float = SILENCE_SECONDS,
    every_seconds: float = CHECK_SECONDS,
    on_alarm: Callable[[], None] = lambda: None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Send an alarm after more than `silence_seconds` without a message, repeating until one arrives.

    The timer starts with the query, and any message resets it, even a malformed one. `on_alarm` is
    called after each alarm is logged.
    """
    started_at = clock()
    state = _SilenceState(started_at, started_at)

    def check_timeout(batch_df: DataFrame, load_id: str) -> None:
        nonlocal state
        now = clock()
        if batch_df.where("is_message").count():
            state = _SilenceState(now, now)
        elif now - state.last_alarm > timedelta(seconds=silence_seconds):
            state = _SilenceState(state.since, now, state.alarms + 1)
            alarm = batch_df.sparkSession.range(1, numPartitions=1).selectExpr(
                f"{instant(now)} AS alarm_at",
                f"{instant(state.since)} AS silent_since",
                f"{state.alarms}L AS alarm_number",
            )
            deliver_messages(
                format_silence_alarms(alarm), sender, warehouse.silence_alarms, load_id
            )
            on_alarm()

    messages = topic.subscribe().selectExpr("true AS is_message")
    events = messages.union(
        create_tick_stream(warehouse.spark).selectExpr("false AS is_message")
    )
    return start_foreach_batch(
        events, check_timeout, warehouse.checkpoint("watchdog"), every_seconds
    )
