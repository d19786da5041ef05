"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwatch.session import (
    LISTING_SETTINGS,
    default_settings,
    forced_settings,
    write_settings,
)
from millwatch.storage import filesystem

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

# A checkpoint fixes the state partition count on its first run, so the count must not depend on how
# many executors were available. This default applies unless the caller or the session overrides it.
STATE_PARTITIONS = 32

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def _stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return streaming defaults, including off-heap RocksDB state and changelog checkpointing."""
    settings = {
        **write_settings(spark),
        **LISTING_SETTINGS,
        _SHUFFLE_PARTITIONS_KEY: str(STATE_PARTITIONS),
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    if filesystem.is_local(spark, checkpoint):
        # Local renames are already atomic, and the default manager spawns subprocesses for each one.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every_seconds: float | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that triggers at the given interval, or runs to completion for `AVAILABLE_NOW`."""
    if every_seconds is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    overrides = forced_settings(
        spark, {_SHUFFLE_PARTITIONS_KEY: state_partitions} if state_partitions else {}
    )
    with overrides, default_settings(spark, _stream_settings(spark, checkpoint)):
        return writer.option("checkpointLocation", checkpoint).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every_seconds: float | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, with a load ID that is stable across retries."""

    def process_with_load_id(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so add the query ID, which is unique per checkpoint.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id[:8]}-{batch_id:010d}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_with_load_id
    )
    return start_stream(
        stream.sparkSession, writer, checkpoint, every_seconds, state_partitions
    )


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per micro-batch, for work that must run even without new data."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def await_streams(
    *queries: StreamingQuery, until: Callable[[], bool] = lambda: False
) -> None:
    """Wait for all queries to terminate, or stop them once `until` returns True.

    If a query fails, the others are stopped and its exception is raised.
    """
    try:
        running = list(queries)
        while running and not until():
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
