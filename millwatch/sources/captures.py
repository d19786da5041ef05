"""Readers for captures: directories that store each job's recorded input as `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.schemas import (
    DEVICE_COLUMNS,
    MESSAGE_COLUMNS,
    POLL_ATTEMPT_COLUMNS,
    READING_COLUMNS,
    to_ddl,
)
from millwatch.session import use_utc
from millwatch.sources.files import stream_parquet
from millwatch.sources.topics import FileTopic

TABLES = {
    "readings": READING_COLUMNS,
    "sensor_messages": MESSAGE_COLUMNS,
    "alert_messages": MESSAGE_COLUMNS,
    "poll_attempts": POLL_ATTEMPT_COLUMNS,
    "exporter_files": {
        "file_id": "bigint",
        "kind": "string",
        "written_at": "timestamp",
        "content": "string",
    },
    "text_lines": {"line_id": "bigint", "line_text": "string"},
    "devices": DEVICE_COLUMNS,
    "quality_rules": {
        "rule_set": "string",
        "measure_name": "string",
        "low_limit": "double",
        "high_limit": "double",
    },
    "consumer_offsets": {
        "consumer_group": "string",
        "topic_partition": "bigint",
        "next_offset": "bigint",
    },
}


def _path(capture: str, table: str) -> str:
    return f"{capture}/{table}.parquet"


def read_table(spark: SparkSession, capture: str, table: str) -> DataFrame:
    return (
        use_utc(spark).read.schema(to_ddl(TABLES[table])).parquet(_path(capture, table))
    )


def stream_table(spark: SparkSession, capture: str, table: str) -> DataFrame:
    return stream_parquet(spark, _path(capture, table), TABLES[table])


def captured_topic(spark: SparkSession, capture: str, table: str) -> FileTopic:
    """Expose a table of captured messages as a topic that jobs can subscribe to."""
    return FileTopic(spark, _path(capture, table))
