"""Import tables from an existing installation that uses JSON field names as column names."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwatch.functions.literals import number, text
from millwatch.functions.times import is_iso_time, extract_iso_parts
from millwatch.operators.classify import repartition_by_status
from millwatch.operators.frames import aggregate, derive
from millwatch.rules import STANDARD_RULES, QualityRules
from millwatch.schemas import (
    MINUTE_PARTITION_COLUMNS,
    PAYLOAD_COLUMNS,
    Columns,
    to_ddl,
    wire_name,
)
from millwatch.session import run_concurrently
from millwatch.sources.files import empty_table
from millwatch.storage import filesystem
from millwatch.storage.loads import IMPORT_PREFIX
from millwatch.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PROCESSED_COLUMNS = {
    **PAYLOAD_COLUMNS,
    "timestamp": "timestamp",
    "status": "string",
    "processed_at": "timestamp",
}

# Defaults for files that lack these columns, to distinguish a missing column from stored nulls.
_MISSING_COLUMN_SENTINELS = {
    "time_text": text("<no such column>"),
    "device_id": number(-(2**63) + 0x5EED),
}


def _read_files_recursively(
    spark: SparkSession, path: str, columns: Columns
) -> DataFrame:
    """Read all Parquet files under `path`, deriving `seq` from the file path and row index.

    The generated `seq` is negative, so it sorts before ingested readings and never collides with them.
    """
    if not filesystem.exists(spark, path):
        return empty_table(spark, {"file": "string", "seq": "bigint", **columns})
    schema = StructType.fromDDL(
        to_ddl({wire_name(name): data_type for name, data_type in columns.items()})
    )
    for name, sentinel in _MISSING_COLUMN_SENTINELS.items():
        schema[wire_name(name)].metadata["EXISTS_DEFAULT"] = sentinel
    df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    return df.selectExpr(
        "_metadata.file_path AS file",
        "xxhash64(_metadata.file_path, _metadata.row_index) | shiftleft(1L, 63) AS seq",
        *(f"`{wire_name(name)}` AS {name}" for name in columns),
    )


def import_tables(
    warehouse: Warehouse,
    raw_path: str,
    status_paths: Sequence[str],
    name: str = "existing",
    rules: QualityRules = STANDARD_RULES,
) -> DataFrame:
    """Copy raw files and per-status directories into the warehouse. Idempotent per `name`.

    Processed rows keep their stored status, and the classifier skips imported raw rows. Unknown
    columns are ignored and a missing directory is treated as empty. Files without a `time` or
    `DeviceId` column are skipped; the returned report lists them with their `row_count`.
    """
    spark = warehouse.spark
    load_id = f"{IMPORT_PREFIX}{name}"
    raw = _read_files_recursively(spark, raw_path, PAYLOAD_COLUMNS)
    processed = reduce(
        DataFrame.union,
        (
            _read_files_recursively(spark, path, _PROCESSED_COLUMNS)
            for path in status_paths
        ),
    )
    has_missing_column = " OR ".join(
        f"{column} <=> {sentinel}"
        for column, sentinel in _MISSING_COLUMN_SENTINELS.items()
    )

    time_parts = extract_iso_parts("time_text")
    partition_exprs = {
        column: f"CASE WHEN {is_iso_time('time_text')} THEN cast({time_parts[column]} AS {data_type}) END"
        for column, data_type in MINUTE_PARTITION_COLUMNS.items()
    }
    readings = derive(
        raw.where(f"NOT ({has_missing_column})").drop("file"), **partition_exprs
    )
    valid_processed = processed.where(f"NOT ({has_missing_column})").withColumnsRenamed(
        {"timestamp": "ts", "processed_at": "stored_at"}
    )
    classified = derive(
        repartition_by_status(valid_processed, rules),
        processed_at="nvl(stored_at, processed_at)",
    )
    write_tasks = [
        lambda: warehouse.raw.append(readings, load_id),
        lambda: warehouse.status.append(classified, load_id),
    ]
    run_concurrently(spark, write_tasks)

    invalid_rows = raw.union(processed.select(raw.columns)).where(has_missing_column)
    report = warehouse.unusable_files.add(
        aggregate(invalid_rows, ["file"], row_count="count(*)"), load_id
    )
    if example := report.first():
        logger.warning(
            "%d files lack a time or device, such as %s", report.count(), example.file
        )
    return report
