"""Poll devices and publish their responses to the readings topic."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.polling import OVERRUN_WARNING, poll_outcomes
from millwatch.rules import MAX_POLL_ATTEMPTS, POLL_SECONDS
from millwatch.sources.devices import DeviceClient
from millwatch.sources.topics import Topic
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.runner import start_foreach_batch, create_tick_stream

logger = logging.getLogger(__name__)


def poll_once(
    client: DeviceClient,
    topic: Topic,
    warehouse: Warehouse,
    max_attempts: int = MAX_POLL_ATTEMPTS,
) -> DataFrame:
    """Run one polling cycle and return the published records.

    Every poll outcome is stored in the warehouse, including polls that published nothing.
    """
    cycle_id = time.time_ns() // 1_000_000
    load_id = f"cycle-{cycle_id}"
    outcomes = warehouse.poll_outcomes.add(
        poll_outcomes(client.poll(cycle_id, max_attempts)), load_id
    )
    published = outcomes.where("outcome = 'published'").drop("outcome")
    topic.publish(published, load_id)
    if unpublished_count := outcomes.where("outcome <> 'published'").count():
        logger.warning("%d polls of %s published nothing", unpublished_count, load_id)
    return published


def start_polling(
    client: DeviceClient,
    topic: Topic,
    warehouse: Warehouse,
    every_seconds: float = POLL_SECONDS,
) -> StreamingQuery:
    """Poll until stopped, sleeping for the rest of the interval after each cycle.

    If a cycle overruns the interval, a warning is logged and the next one starts immediately.
    Unlike a trigger aligned to multiples of the interval, this never catches up after a delay.
    """

    def run_cycle(tick: DataFrame, load_id: str) -> None:
        start_time = time.monotonic()
        poll_once(client, topic, warehouse)
        if (duration := time.monotonic() - start_time) >= every_seconds:
            logger.warning(OVERRUN_WARNING, duration, every_seconds)
        else:
            time.sleep(every_seconds - duration)

    return start_foreach_batch(
        create_tick_stream(warehouse.spark),
        run_cycle,
        warehouse.checkpoint("polling"),
        0,
    )
