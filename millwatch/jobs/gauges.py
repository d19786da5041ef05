"""Export gauges in Prometheus text format for a textfile collector or any web server to serve."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.documents import load_documents
from millwatch.operators.frames import aggregate, derive
from millwatch.operators.gauges import (
    DEFAULT_PREFIX,
    check_prefix,
    parse_scrape,
    render_gauges,
)
from millwatch.operators.scrapes import SCRAPE_SECONDS
from millwatch.session import run_concurrently
from millwatch.sinks.files import write_lines
from millwatch.sources.files import read_documents, scan_or_empty, read_text_lines
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.runner import start_foreach_batch, create_tick_stream

logger = logging.getLogger(__name__)

_GAUGE_COLUMNS = {"metric": "string", "device": "string", "value": "double"}


def read_exported_documents(
    warehouse: Warehouse,
    snapshot_path: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """Read any existing snapshot and summary files. Paths default to the current exports."""
    spark = warehouse.spark
    snapshots_df = read_documents(
        spark, snapshot_path or warehouse.snapshot_export.current, "snapshot"
    )
    summaries_df = read_documents(
        spark, summary_path or warehouse.summary_export.current, "summary"
    )
    return snapshots_df.union(summaries_df)


def write_scrape(
    warehouse: Warehouse, gauges_df: DataFrame, prefix: str = DEFAULT_PREFIX
) -> None:
    warehouse.scrape_export.replace(
        partial(write_lines, render_gauges(gauges_df, prefix))
    )


def read_scrape(warehouse: Warehouse, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    lines_df = read_text_lines(warehouse.spark, warehouse.scrape_export.current, "\n")
    return parse_scrape(lines_df, prefix)


def export_gauges(
    warehouse: Warehouse, files_df: DataFrame, prefix: str = DEFAULT_PREFIX
) -> None:
    """Export snapshot and summary files as Prometheus text and report any skipped files.

    Gauges do not expire: a gauge missing from the files keeps its previous value. Values are
    persisted before the text is rendered, so a failure cannot lose them.
    """
    spark = warehouse.spark
    gauge_store = warehouse.gauge_values
    gauges_df = load_documents(files_df)
    if gauge_store.version:
        previous_df = scan_or_empty(spark, gauge_store.current, _GAUGE_COLUMNS).where(
            "value IS NOT NULL"
        )
        combined_df = derive(gauges_df, age="0").unionByName(
            derive(previous_df, age="1"), True
        )
        gauges_df = aggregate(
            combined_df, ["skipped", "metric", "device"], value="min_by(value, age)"
        )
    gauge_store.replace(gauges_df.write.parquet)

    stored_df = spark.read.schema(gauges_df.schema).parquet(gauge_store.current)
    skipped_df = stored_df.where("skipped IS NOT NULL").select("skipped.*")
    writers = [
        lambda: write_scrape(warehouse, stored_df.where("value IS NOT NULL"), prefix),
        lambda: warehouse.skipped_files.replace(skipped_df.write.json),
    ]
    run_concurrently(spark, writers)


def start_gauge_refresh(
    warehouse: Warehouse,
    snapshot_path: str | None = None,
    summary_path: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    every_seconds: float = SCRAPE_SECONDS,
) -> StreamingQuery:
    """Export the gauges on every trigger until stopped. Refresh errors are logged, not raised."""
    check_prefix(prefix)

    def refresh_gauges(tick_df: DataFrame, load_id: str) -> None:
        try:
            export_gauges(
                warehouse,
                read_exported_documents(warehouse, snapshot_path, summary_path),
                prefix,
            )
        except Exception:
            logger.exception("The gauges could not be refreshed; the last text stays")

    checkpoint = warehouse.checkpoint("gauge_refresh")
    return start_foreach_batch(
        create_tick_stream(warehouse.spark), refresh_gauges, checkpoint, every_seconds
    )
