"""Quality checks, summaries and alerting for factory sensor telemetry. Each command runs one job."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwatch.hours import Hour
from millwatch.jobs import summaries
from millwatch.jobs.backfill import backfill
from millwatch.jobs.compaction import TARGET_FILE_BYTES, compact_raw, read_raw
from millwatch.jobs.device_state import apply_load
from millwatch.jobs.gauges import (
    export_gauges,
    read_exported_documents,
    start_gauge_refresh,
)
from millwatch.jobs.polling import poll_once, start_polling
from millwatch.jobs.readmission import readmit
from millwatch.jobs.reconciliation import reconcile_alerts
from millwatch.jobs.repair import repair_check_rows
from millwatch.jobs.takeover import import_tables
from millwatch.jobs.upkeep import RETENTION, compact_status, expire_status
from millwatch.jobs.words import write_word_counts
from millwatch.operators.gauges import DEFAULT_PREFIX
from millwatch.operators.scrapes import SCRAPE_SECONDS
from millwatch.operators.summary import preview_hour
from millwatch.operators.throttling import POST_SECONDS
from millwatch.operators.wire import encode_readings
from millwatch.operators.words import count_ascii_fields, count_words
from millwatch.plans.catalogue import find_queries
from millwatch.rules import POLL_SECONDS, SILENCE_SECONDS, STANDARD_RULES, read_rules
from millwatch.schemas import DEVICE_COLUMNS, READING_COLUMNS, to_ddl
from millwatch.session import build_session
from millwatch.sinks.webhook import Sender, WebhookSender
from millwatch.sources.devices import HttpDeviceClient
from millwatch.sources.files import FILES_PER_BATCH
from millwatch.sources.topics import MESSAGES_PER_BATCH, open_topic
from millwatch.storage.tables import load_name
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming import live_tables
from millwatch.streaming.classification import (
    BATCH_SECONDS,
    start_alert_publishing,
    start_classification,
    start_interval_snapshot,
)
from millwatch.streaming.consumers import ConsumerGroup
from millwatch.streaming.landing import (
    FLUSH_SECONDS,
    start_landing,
    start_message_dedup,
)
from millwatch.streaming.relay import RELAY_SECONDS, start_relay
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams
from millwatch.streaming.watchdog import start_watchdog

WEBHOOK_VARIABLE = "MILLWATCH_WEBHOOK_URL"

_TOPIC_OPTION = {
    "required": True,
    "metavar": "TOPIC",
    "help": "kafka://SERVERS/NAME, or a folder",
}
_HOUR_OPTION = {"type": Hour.parse, "help": "yyyyMMddHH or yyyy-MM-dd-HH, in UTC"}
_RULES_OPTION = {
    "type": read_rules,
    "default": STANDARD_RULES,
    "help": "a TOML file of other limits",
}
_MAX_FILES_OPTION = {
    "type": int,
    "default": FILES_PER_BATCH,
    "help": "raw files per batch",
}
_STATE_PARTITIONS_OPTION = {
    "type": int,
    "help": "partitions of the stream's state, fixed by its first run",
}
_DOCUMENTS_OPTION = {
    "type": int,
    "default": 1,
    "help": "the number of files to divide the export into",
}
_NOW_OPTION = {
    "type": datetime.fromisoformat,
    "help": "an instant in ISO 8601 to take for the present",
}

_RULE_BASED_TABLES = {
    "summary": live_tables.start_live_summary,
    "window-rates": live_tables.start_window_rates,
    "sessions": live_tables.start_sessions,
    "recoveries": live_tables.start_recoveries,
}
_LIVE_TABLES = {
    **_RULE_BASED_TABLES,
    "gauges": live_tables.start_live_gauges,
    "snapshot": start_interval_snapshot,
}
_WORD_COUNTERS = {"unicode": count_words, "ascii": count_ascii_fields}

Command = Callable[[SparkSession, Namespace], None]


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, raw_by_minute=not args.raw_by_hour)


def _sender() -> Sender | None:
    url = os.environ.get(WEBHOOK_VARIABLE, "").strip()
    return WebhookSender(url) if url else None


def _show(df: DataFrame) -> None:
    df.show(100, truncate=False)


def _poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the devices and publish their responses to the reading topic."""
    warehouse = _create_warehouse(spark, args)
    topic = open_topic(spark, args.readings)
    devices_df = spark.read.schema(to_ddl(DEVICE_COLUMNS)).parquet(args.devices)
    client = HttpDeviceClient(devices_df, warehouse.poll_attempts)
    if args.every is AVAILABLE_NOW:
        poll_once(client, topic, warehouse)
    else:
        await_streams(start_polling(client, topic, warehouse, args.every))


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the reading topic into WAREHOUSE/unique_messages."""
    warehouse = _create_warehouse(spark, args)
    topic = open_topic(spark, args.readings)
    await_streams(
        start_message_dedup(topic, warehouse, args.every, args.state_partitions)
    )


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the reading topic into a consumer group's log in size-limited batches."""
    group = ConsumerGroup(_create_warehouse(spark, args), args.group)
    topic = open_topic(spark, args.readings)
    await_streams(group.start(topic, limit=args.limit, every_seconds=args.every))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the reading topic into the raw table and quarantine invalid messages."""
    topic = open_topic(spark, args.readings)
    await_streams(start_landing(topic, _create_warehouse(spark, args), args.every))


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Classify raw readings and write to the status tables, the alert topic and the snapshot."""
    warehouse = _create_warehouse(spark, args)
    alert_topic = open_topic(spark, args.alerts)
    readings_df = warehouse.raw.stream(args.max_files)
    await_streams(
        start_classification(
            readings_df, warehouse, alert_topic, args.rules, args.every
        )
    )


def _publish_alerts(spark: SparkSession, args: Namespace) -> None:
    """Publish alerts from the raw table to the alert topic without writing other outputs."""
    warehouse = _create_warehouse(spark, args)
    alert_topic = open_topic(spark, args.alerts)
    readings_df = warehouse.raw.stream(args.max_files)
    await_streams(
        start_alert_publishing(
            readings_df, warehouse, alert_topic, args.rules, args.every
        )
    )


def _update_live_table(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from the raw table to one of the live tables."""
    warehouse = _create_warehouse(spark, args)
    start_query = _LIVE_TABLES[args.table]
    if args.table in _RULE_BASED_TABLES:
        start_query = partial(start_query, rules=args.rules)
    if args.table in ("summary", "gauges"):
        start_query = partial(start_query, state_partitions=args.state_partitions)
    await_streams(
        start_query(
            warehouse.raw.stream(args.max_files), warehouse, every_seconds=args.every
        )
    )


def _relay_alerts(spark: SparkSession, args: Namespace) -> None:
    """Post messages from the alert topic to the chat webhook."""
    warehouse = _create_warehouse(spark, args)
    alert_topic = open_topic(spark, args.alerts)
    rate_options = {
        "pause_seconds": args.pause,
        "lanes": args.lanes,
        "every_seconds": args.every,
    }
    await_streams(start_relay(alert_topic, warehouse, _sender(), **rate_options))


def _monitor_silence(spark: SparkSession, args: Namespace) -> None:
    """Send chat warnings while the reading topic receives no messages."""
    topic = open_topic(spark, args.readings)
    await_streams(
        start_watchdog(topic, _create_warehouse(spark, args), _sender(), args.silence)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the raw, status and summary tables from the reading topic."""
    topic = open_topic(spark, args.readings, start="earliest")
    backfill(topic, _create_warehouse(spark, args), args.rules)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the raw table to a reading topic."""
    messages_df = encode_readings(read_raw(_create_warehouse(spark, args)))
    open_topic(spark, args.readings).publish(messages_df, args.load)


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Summarise and export the given hour."""
    _show(
        summaries.summarise_hour(
            _create_warehouse(spark, args), args.hour, documents=args.documents
        )
    )


def _summarise_scheduled(spark: SparkSession, args: Namespace) -> None:
    """Summarise and export the last complete hour as of the scheduled time."""
    summaries.run_scheduled_summary(
        _create_warehouse(spark, args),
        args.instant,
        args.shift_hours,
        documents=args.documents,
    )


def _refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Recompute the summary for hours affected by new, late or repaired readings."""
    print(
        *(
            hour.label
            for hour in summaries.refresh_summary(_create_warehouse(spark, args))
        )
    )


def _inspect_status(spark: SparkSession, args: Namespace) -> None:
    """Show whether each status table has rows for an hour (default: the previous hour)."""
    warehouse = _create_warehouse(spark, args)
    _show(summaries.inspect_status_hour(warehouse, args.hour))
    _show(
        preview_hour(warehouse.status.read_hour(args.hour)).orderBy(
            "status", "position"
        )
    )


def _inspect_summary(spark: SparkSession, args: Namespace) -> None:
    """Show the stored summary for one hour."""
    _show(
        summaries.inspect_summary_hour(
            _create_warehouse(spark, args), args.hour
        ).orderBy("device_id")
    )


def _export_gauges(spark: SparkSession, args: Namespace) -> None:
    """Convert the exported snapshot and summary to Prometheus text format."""
    warehouse = _create_warehouse(spark, args)
    paths = (args.snapshot, args.summary)
    if args.every is None:
        export_gauges(
            warehouse, read_exported_documents(warehouse, *paths), args.prefix
        )
    else:
        await_streams(start_gauge_refresh(warehouse, *paths, args.prefix, args.every))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Move readings marked CHECK only for their timestamp format to the correct status and hour."""
    repaired_df = repair_check_rows(
        _create_warehouse(spark, args), args.rules, args.all_loads
    )
    _show(repaired_df.groupBy("status").count())


def _reprocess_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Move quarantined messages that are missing only motor speeds to the raw table."""
    print(readmit(_create_warehouse(spark, args)).count(), "messages readmitted")


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the ALERT table against the alert topic."""
    findings_df = reconcile_alerts(
        _create_warehouse(spark, args), open_topic(spark, args.alerts)
    )
    if args.output:
        findings_df.write.parquet(args.output)
    _show(findings_df.groupBy("finding").count())


def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import raw files and status directories whose columns use the JSON field names."""
    _show(
        import_tables(
            _create_warehouse(spark, args),
            args.raw,
            args.statuses,
            args.name,
            args.rules,
        )
    )


def _compact_status(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the status tables' closed hourly partitions."""
    print(
        *(
            hour.label
            for hour in compact_status(_create_warehouse(spark, args), args.now)
        )
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old hourly partitions from the status tables after storing their summaries."""
    expired_hours = expire_status(
        _create_warehouse(spark, args), args.now, timedelta(days=args.days)
    )
    print(*(hour.label for hour in expired_hours))


def _list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List status table directories made obsolete by compaction or expiry."""
    for folder in _create_warehouse(spark, args).status.obsolete_folders():
        print(folder)


def _compact_raw(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw table's small files into WAREHOUSE/compacted_raw."""
    _show(
        compact_raw(_create_warehouse(spark, args), args.target_bytes).orderBy(
            "hour_label"
        )
    )


def _merge_state(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of readings into the device state table, once per load name."""
    readings_df = spark.read.schema(to_ddl(READING_COLUMNS)).parquet(args.path)
    apply_load(_create_warehouse(spark, args), readings_df, args.load, args.rules)


def _count_words(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write the counts to sorted, tab-separated files."""
    write_word_counts(spark, args.input, args.output, _WORD_COUNTERS[args.spaces])


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of captured tables."""
    result_df = find_queries()[args.name](spark, args.capture)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    def add_job(name: str, handler: Command) -> Callable[..., object]:
        add_arg = add_command(name, handler)
        add_arg("--warehouse", required=True, help="the folder of the plant's tables")
        add_arg(
            "--raw-by-hour",
            action="store_true",
            help="the raw table has no minute folders",
        )
        return add_arg

    def add_streaming_job(
        name: str, handler: Command, seconds: float
    ) -> Callable[..., object]:
        add_arg = add_job(name, handler)
        add_arg(
            "--every",
            type=float,
            default=seconds,
            help=f"seconds per batch (default {seconds})",
        )
        add_arg(
            "--once",
            dest="every",
            action="store_const",
            const=AVAILABLE_NOW,
            help="run once and stop",
        )
        return add_arg

    add_arg = add_streaming_job("poll", _poll, POLL_SECONDS)
    add_arg("--devices", required=True, help="a Parquet table of device_id and url")
    add_arg("--readings", **_TOPIC_OPTION)

    add_arg = add_streaming_job("drop-resent", _deduplicate, FLUSH_SECONDS)
    add_arg("--state-partitions", **_STATE_PARTITIONS_OPTION)
    add_arg("--readings", **_TOPIC_OPTION)

    add_arg = add_streaming_job("consume", _consume, FLUSH_SECONDS)
    add_arg("group", help="the name of the consumer group")
    add_arg("--readings", **_TOPIC_OPTION)
    add_arg("--limit", type=int, default=MESSAGES_PER_BATCH, help="messages per batch")

    add_arg = add_streaming_job("land", _ingest, FLUSH_SECONDS)
    add_arg("--readings", **_TOPIC_OPTION)

    for name, handler in (("classify", _classify), ("publish-alerts", _publish_alerts)):
        add_arg = add_streaming_job(name, handler, BATCH_SECONDS)
        add_arg("--alerts", **_TOPIC_OPTION)
        add_arg("--rules", **_RULES_OPTION)
        add_arg("--max-files", **_MAX_FILES_OPTION)

    add_arg = add_streaming_job("keep-current", _update_live_table, BATCH_SECONDS)
    add_arg("table", choices=_LIVE_TABLES)
    add_arg("--state-partitions", **_STATE_PARTITIONS_OPTION)
    add_arg("--rules", **_RULES_OPTION)
    add_arg("--max-files", **_MAX_FILES_OPTION)

    add_arg = add_streaming_job("relay", _relay_alerts, RELAY_SECONDS)
    add_arg("--alerts", **_TOPIC_OPTION)
    add_arg("--pause", type=float, default=POST_SECONDS, help="seconds between posts")
    add_arg(
        "--lanes",
        type=int,
        default=1,
        help="tasks that post side by side, each with that pause",
    )

    add_arg = add_job("watch", _monitor_silence)
    add_arg("--readings", **_TOPIC_OPTION)
    add_arg(
        "--silence", type=float, default=SILENCE_SECONDS, help="seconds before an alarm"
    )

    add_arg = add_job("backfill", _backfill)
    add_arg("--readings", **_TOPIC_OPTION)
    add_arg("--rules", **_RULES_OPTION)

    add_arg = add_job("replay", _replay)
    add_arg("load", type=load_name, help="a name for this replay")
    add_arg("--readings", **_TOPIC_OPTION)

    add_arg = add_job("summarise", _summarise)
    add_arg("hour", **_HOUR_OPTION)
    add_arg("--documents", **_DOCUMENTS_OPTION)

    add_arg = add_job("summarise-scheduled", _summarise_scheduled)
    add_arg(
        "instant", type=datetime.fromisoformat, help="the schedule instant in ISO 8601"
    )
    add_arg("--shift-hours", type=float, default=summaries.DEVICE_CLOCK_SHIFT_HOURS)
    add_arg("--documents", **_DOCUMENTS_OPTION)

    add_job("refresh", _refresh_summary)

    add_arg = add_job("inspect-status", _inspect_status)
    add_arg("hour", nargs="?", default=Hour.before(datetime.now(UTC)), **_HOUR_OPTION)

    add_arg = add_job("inspect-summary", _inspect_summary)
    add_arg("hour", **_HOUR_OPTION)

    add_arg = add_job("export-gauges", _export_gauges)
    add_arg("--prefix", default=DEFAULT_PREFIX, help="the start of every metric name")
    add_arg(
        "--every",
        type=float,
        nargs="?",
        const=SCRAPE_SECONDS,
        help="keep refreshing, in seconds",
    )
    add_arg(
        "--snapshot",
        help="a snapshot file or folder to load in place of the warehouse's own",
    )
    add_arg(
        "--summary",
        help="a summary file or folder to load in place of the warehouse's own",
    )

    add_arg = add_job("repair", _repair)
    add_arg("--rules", **_RULES_OPTION)
    add_arg(
        "--all-loads",
        action="store_true",
        help="also look at rows that earlier repairs left",
    )

    add_job("readmit", _reprocess_quarantine)

    add_arg = add_job("reconcile", _reconcile)
    add_arg("--alerts", **_TOPIC_OPTION)
    add_arg("--output", help="a new folder for all findings")

    add_arg = add_job("import-tables", _import_tables)
    add_arg("raw", help="the folder of the raw files")
    add_arg(
        "statuses",
        nargs=3,
        metavar="STATUS_TREE",
        help="the normal, alert and check folders",
    )
    add_arg(
        "--name", type=load_name, default="existing", help="each name is imported once"
    )
    add_arg("--rules", **_RULES_OPTION)

    add_arg = add_job("compact-status", _compact_status)
    add_arg("--now", default=datetime.now(UTC), **_NOW_OPTION)

    add_arg = add_job("expire", _expire)
    add_arg("--now", default=datetime.now(UTC), **_NOW_OPTION)
    add_arg(
        "--days", type=float, default=RETENTION.days, help="how long an hour is kept"
    )

    add_job("list-obsolete", _list_obsolete)

    add_arg = add_job("compact", _compact_raw)
    add_arg(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the wanted size of a file",
    )

    add_arg = add_job("merge-state", _merge_state)
    add_arg("load", type=load_name, help="a name for this load")
    add_arg("path", help="a Parquet table of readings")
    add_arg("--rules", **_RULES_OPTION)

    add_arg = add_command("count-words", _count_words)
    add_arg("input")
    add_arg("output")
    add_arg(
        "--spaces", choices=_WORD_COUNTERS, default="ascii", help="what separates words"
    )

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(find_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg("capture", help="a folder of recorded tables")
    add_arg(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _relay_alerts and _sender() is None:
        parser.error(f"set {WEBHOOK_VARIABLE} to the URL of the chat webhook")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millwatch").setLevel(logging.INFO)
    args.run(build_session("millwatch"), args)
