"""Forward messages from the alert topic to the chat webhook."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.notifications import (
    DEFAULT_ALERT_TEMPLATE,
    AlertTemplate,
    format_alerts,
)
from millwatch.operators.throttling import ARRIVAL_ORDER, POST_SECONDS
from millwatch.sinks.webhook import Sender, deliver_messages
from millwatch.sources.topics import Topic
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.runner import start_foreach_batch

RELAY_SECONDS = 1


def start_relay(
    alert_topic: Topic,
    warehouse: Warehouse,
    sender: Sender | None,
    pause_seconds: float = POST_SECONDS,
    lanes: int = 1,
    template: AlertTemplate = DEFAULT_ALERT_TEMPLATE,
    every_seconds: float | None = RELAY_SECONDS,
) -> StreamingQuery:
    """Post each alert as a chat message and log its delivery status.

    Set `pause_seconds` for a rate-limited webhook. Messages are then split across `lanes` tasks, each
    of which posts in arrival order and sleeps after every post. With no pause, all tasks post.
    """
    if sender is None:
        raise ValueError(
            "The relay needs a sender, or it would use up alerts without posting them"
        )

    def process_batch(alerts: DataFrame, load_id: str) -> None:
        if pause_seconds:
            alerts = alerts.repartition(lanes, "topic_offset").sortWithinPartitions(
                *ARRIVAL_ORDER
            )
        else:
            alerts = alerts.repartition("topic_offset")
        formatted = format_alerts(alerts, template)
        deliver_messages(
            formatted, sender, warehouse.alert_deliveries, load_id, pause_seconds
        )

    checkpoint = warehouse.checkpoint("relay")
    return start_foreach_batch(
        alert_topic.subscribe(), process_batch, checkpoint, every_seconds
    )
