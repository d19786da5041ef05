"""Validate messages from the readings topic and ingest them into the raw table."""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.frames import derive
from millwatch.operators.gate import (
    IS_ACCEPTED,
    get_accepted_readings,
    ingest_gate,
    get_rejected_messages,
)
from millwatch.schemas import MESSAGE_COLUMNS
from millwatch.session import run_concurrently
from millwatch.sources.topics import Topic
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.runner import cached, start_foreach_batch, start_stream

FLUSH_SECONDS = 5
RETENTION_DAYS = 7


def start_landing(
    topic: Topic, warehouse: Warehouse, every_seconds: float | None = FLUSH_SECONDS
) -> StreamingQuery:
    """Write accepted readings to the raw table and rejected messages to the quarantine table.

    Each micro-batch is read and validated once, and both tables share one checkpoint.
    """

    def process_batch(messages: DataFrame, load_id: str) -> None:
        validated = ingest_gate(messages).selectExpr(
            *MESSAGE_COLUMNS, "verdict", "regular", "loose", "coerced"
        )
        with cached(validated):
            writes = [
                lambda: warehouse.raw.append(get_accepted_readings(validated), load_id),
                lambda: warehouse.rejects.add(
                    get_rejected_messages(validated), load_id
                ),
            ]
            counts = validated.selectExpr(
                f"count_if({IS_ACCEPTED})", f"count_if(NOT {IS_ACCEPTED})"
            )
            run_concurrently(messages.sparkSession, compress(writes, counts.first()))

    return start_foreach_batch(
        topic.subscribe(), process_batch, warehouse.checkpoint("landing"), every_seconds
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digest_codes = batch["digest"].dictionary_encode().indices
        yield batch.take(np.unique(digest_codes, return_index=True)[1])


def drop_resent(messages: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Deduplicate a message stream by key and value.

    State holds one digest per message and expires by processing time, so no message is dropped as
    late. The watermark delay is twice the retention period, because a duplicate may arrive one
    period after the original and remain unread for another.

    Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated before the
    shuffle. Otherwise, a message stuck in a retry loop would skew the load onto one task.
    """
    hashed = derive(
        messages.where("msg_value IS NOT NULL"),
        digest="""unhex(sha2(
            concat(coalesce(concat(octet_length(msg_key), ':', msg_key), '-'), msg_value), 256))""",
    )
    locally_deduplicated = hashed.mapInArrow(_deduplicate_batches, hashed.schema)
    return (
        derive(locally_deduplicated, seen_at="current_timestamp()")
        .withWatermark("seen_at", f"{2 * retention_days} days")
        .dropDuplicatesWithinWatermark(["digest"])
        .selectExpr(*MESSAGE_COLUMNS)
    )


def start_message_dedup(
    topic: Topic,
    warehouse: Warehouse,
    every_seconds: float | None = FLUSH_SECONDS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write deduplicated messages to a directory that the landing stream can read as a topic."""
    writer = drop_resent(topic.subscribe()).writeStream.format("parquet")
    writer = writer.option("path", warehouse.unique_messages)
    checkpoint = warehouse.checkpoint("dedup")
    return start_stream(
        warehouse.spark, writer, checkpoint, every_seconds, state_partitions
    )
