"""Replay the silence watchdog over recorded message arrivals."""

from pyspark.sql import DataFrame

from millwatch.operators.liveness import detect_silence, generate_silence_alarms
from millwatch.operators.notifications import format_silence_alarms
from millwatch.rules import SILENCE_SECONDS
from millwatch.sinks.webhook import Sender, deliver_messages
from millwatch.storage.warehouse import Warehouse


def raise_silence_alarms(
    warehouse: Warehouse,
    messages: DataFrame,
    sender: Sender | None,
    load_id: str,
    silence_seconds: int = SILENCE_SECONDS,
) -> DataFrame:
    """Detect gaps in message arrivals, send one warning per alarm, and return the delivery log.

    A missing or failing sender is logged and does not fail the job.
    """
    alarms = generate_silence_alarms(
        detect_silence(messages, silence_seconds), silence_seconds
    )
    return deliver_messages(
        format_silence_alarms(alarms), sender, warehouse.silence_alarms, load_id
    )
