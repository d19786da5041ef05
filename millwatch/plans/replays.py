"""Setup helpers for queries that run jobs against a capture."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.hours import Hour
from millwatch.operators.classify import build_status_rows
from millwatch.sources.captures import read_table
from millwatch.sources.topics import FileTopic
from millwatch.storage.warehouse import Warehouse

# Default reporting hour and model training cutoff.
REPORT_HOUR = Hour.parse("2025-01-01-00")
LEARN_UNTIL = datetime(2025, 1, 1, tzinfo=UTC)


def create_reading_topic(warehouse: Warehouse) -> FileTopic:
    return FileTopic(warehouse.spark, warehouse.folder("topics/readings"), partitions=5)


def create_alert_topic(warehouse: Warehouse) -> FileTopic:
    return FileTopic(warehouse.spark, warehouse.folder("topics/alerts"), partitions=3)


def create_warehouse_with_status(spark: SparkSession, capture: str) -> Warehouse:
    """Create a scratch warehouse with all captured readings loaded into its status tables."""
    warehouse = Warehouse.scratch(spark)
    warehouse.status.append(
        build_status_rows(read_table(spark, capture, "readings")), "capture"
    )
    return warehouse


def split_into_loads(readings: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split readings into `num_loads` contiguous `seq` ranges, in ingestion order."""
    min_seq, max_seq = readings.selectExpr(
        "nvl(min(seq), 0)", "nvl(max(seq), 0)"
    ).first()
    lower_bounds = [
        min_seq + (max_seq - min_seq) * index // num_loads for index in range(num_loads)
    ]
    upper_filters = [f"seq < {bound}" for bound in lower_bounds[1:]] + [
        f"seq <= {max_seq}"
    ]
    return [
        readings.where(f"seq >= {bound} AND {upper_filter}")
        for bound, upper_filter in zip(lower_bounds, upper_filters)
    ]
