"""Classify raw readings and write them to the status tables, alert topic and snapshot."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.times import parse_collection_time, interval_start
from millwatch.operators.classify import (
    FLAGS,
    classify,
    derive_metrics,
    fill_defaults,
    repartition_by_status,
)
from millwatch.operators.frames import derive_once
from millwatch.operators.wire import encode_alerts
from millwatch.rules import STANDARD_RULES, QualityRules
from millwatch.schemas import SNAPSHOT_COLUMNS
from millwatch.session import run_concurrently
from millwatch.sinks.files import write_snapshot
from millwatch.sources.files import read_snapshot
from millwatch.sources.topics import Topic
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.runner import cached, start_foreach_batch

BATCH_SECONDS = 10

INTERVAL_SNAPSHOT_COLUMNS = {
    **SNAPSHOT_COLUMNS,
    "seq": "bigint",
    "batch_start": "bigint",
}


def start_classification(
    readings: DataFrame,
    warehouse: Warehouse,
    alert_topic: Topic | None,
    rules: QualityRules = STANDARD_RULES,
    every_seconds: float | None = BATCH_SECONDS,
    keep_snapshot: bool = True,
) -> StreamingQuery:
    """Stream classified readings to the status tables and the optional alert topic and snapshot.

    Each micro-batch is read and classified once. The sinks are written concurrently and share one
    checkpoint. There is no watermark: late rows are written to the hour of their event time.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(classify(batch_df, rules).drop(*FLAGS)) as classified:
            if not classified.count():
                return
            writes = [
                lambda: warehouse.status.append(
                    repartition_by_status(classified, rules), load_id
                )
            ]
            if alert_topic:
                writes.append(
                    lambda: alert_topic.publish(encode_alerts(classified), load_id)
                )
            if keep_snapshot:
                snapshot_writer = partial(write_snapshot, derive_metrics(classified))
                writes.append(
                    lambda: warehouse.snapshot_export.replace(snapshot_writer)
                )
            run_concurrently(batch_df.sparkSession, writes)

    return start_foreach_batch(
        readings, process_batch, warehouse.checkpoint("classification"), every_seconds
    )


def start_alert_publishing(
    readings: DataFrame,
    warehouse: Warehouse,
    alert_topic: Topic,
    rules: QualityRules = STANDARD_RULES,
    every_seconds: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Publish ALERT readings in a separate query, for sites where table writes must not delay alerts."""
    alerts = encode_alerts(classify(readings, rules))
    return start_foreach_batch(
        alerts, alert_topic.publish, warehouse.checkpoint("alerts"), every_seconds
    )


def _get_latest_batch_start(df: DataFrame) -> int | None:
    return df.selectExpr("max(batch_start)").first()[0]


def start_interval_snapshot(
    readings: DataFrame,
    warehouse: Warehouse,
    every_seconds: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Maintain a snapshot of the readings collected in the latest `BATCH_SECONDS` interval.

    Unlike a snapshot of the last micro-batch, this is independent of batching and arrival order:
    an interval may span several micro-batches, and an older one never overwrites a newer one.
    """
    export = warehouse.interval_snapshot

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if (export.version or "").startswith(load_id):
            return
        with cached(batch_df):
            existing = read_snapshot(
                warehouse.spark, export.current, INTERVAL_SNAPSHOT_COLUMNS
            )
            combined = batch_df.unionByName(existing)
            if (
                latest := _get_latest_batch_start(batch_df)
            ) is not None and latest == _get_latest_batch_start(combined):
                latest_df = combined.where(f"batch_start = {latest}")
                export.replace(
                    partial(
                        write_snapshot, latest_df, columns=INTERVAL_SNAPSHOT_COLUMNS
                    ),
                    load_id,
                )

    timestamped = derive_once(readings, collected=parse_collection_time("collected_at"))
    windowed = derive_metrics(fill_defaults(timestamped)).selectExpr(
        *SNAPSHOT_COLUMNS,
        "seq",
        f"unix_seconds({interval_start('collected', BATCH_SECONDS)}) AS batch_start",
    )
    return start_foreach_batch(
        windowed, process_batch, warehouse.checkpoint("snapshot"), every_seconds
    )
