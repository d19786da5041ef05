"""Consumer groups that read a topic in size-limited batches."""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.frames import aggregate, derive
from millwatch.operators.ordering import add_global_row_number
from millwatch.schemas import MESSAGE_COLUMNS
from millwatch.sources.topics import MESSAGES_PER_BATCH, Topic
from millwatch.storage.journal import Journal
from millwatch.storage.scratch import staging_area
from millwatch.storage.tables import LoadTable
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.landing import FLUSH_SECONDS
from millwatch.streaming.runner import start_foreach_batch

CONSUMED_MESSAGE_COLUMNS = {**MESSAGE_COLUMNS, "batch_number": "bigint"}


class ConsumerGroup:
    """A single-topic consumer that logs messages to `deliveries` and commits offsets per batch."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        group_dir = warehouse.folder(f"consumers/group-{name.encode().hex()}")
        self.deliveries = LoadTable(
            warehouse.spark, f"{group_dir}/deliveries", CONSUMED_MESSAGE_COLUMNS
        )
        self._positions = Journal(warehouse.spark, f"{group_dir}/positions")
        self._checkpoint = f"{group_dir}/checkpoint"

    def start(
        self,
        topic: Topic,
        starting_offsets: Mapping[int, int] | None = None,
        limit: int = MESSAGES_PER_BATCH,
        every_seconds: float | None = FLUSH_SECONDS,
    ) -> StreamingQuery:
        """Deliver each message exactly once, in batches of at most `limit`, over any transport.

        A group with no committed offsets starts from `starting_offsets`. Partitions not listed
        there start from the earliest offset.
        """
        if limit < 1:
            raise ValueError("A batch must be allowed at least one message")
        if not len(self._positions):
            self._positions.append(
                {"batch": 0, "offsets": dict(starting_offsets or {})}
            )

        def process_batch(messages: DataFrame, load_id: str) -> None:
            self._deliver(messages, limit)

        return start_foreach_batch(
            topic.subscribe(), process_batch, self._checkpoint, every_seconds
        )

    def _deliver(self, messages: DataFrame, limit: int) -> None:
        last_commit = self._positions.last()
        offsets = last_commit["offsets"]
        consumed_filters = (
            f"topic_partition = {p} AND topic_offset < {end}"
            for p, end in offsets.items()
        )
        pending = messages.where(f"NOT ({' OR '.join(['false', *consumed_filters])})")
        numbered = add_global_row_number(pending, ["topic_offset", "topic_partition"])
        with staging_area(messages.sparkSession) as stage:
            batch_number_expr = (
                f"{last_commit['batch']} + 1 + (position - 1) div {limit}"
            )
            batches = stage(derive(numbered, batch_number=batch_number_expr))
            max_offsets = aggregate(
                batches, ["batch_number", "topic_partition"], last="max(topic_offset)"
            )
            for batch_number, rows in groupby(
                sorted(max_offsets.collect()), lambda row: row.batch_number
            ):
                self.deliveries.add(
                    batches.where(f"batch_number = {batch_number}"),
                    f"batch-{batch_number}",
                )
                offsets |= {str(row.topic_partition): row.last + 1 for row in rows}
                self._positions.append({"batch": batch_number, "offsets": offsets})
