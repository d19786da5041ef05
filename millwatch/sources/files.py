"""Readers for Parquet, text and JSON files. Schemas are always explicit, never inferred."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.literals import text
from millwatch.schemas import SNAPSHOT_COLUMNS, Columns, to_ddl, wire_name
from millwatch.session import use_utc
from millwatch.storage import filesystem

FILES_PER_BATCH = 50

_DOCUMENT_COLUMNS = {
    "file_id": "string",
    "kind": "string",
    "written_at": "timestamp",
    "content": "string",
}


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    null_exprs = (
        f"cast(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return use_utc(spark).sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def scan_or_empty(
    spark: SparkSession,
    path: str,
    columns: Columns,
    partitions: Iterable[str] = ("",),
    file_names: str = "*",
) -> DataFrame:
    """Read a Parquet table, or only the given partitions without listing the others.

    Missing directories are treated as empty. Any other read error is raised.
    """
    partition_paths = (f"{path}/{partition}" for partition in partitions)
    existing_paths = [
        directory
        for directory in partition_paths
        if filesystem.exists(spark, directory)
    ]
    if not existing_paths:
        return empty_table(spark, columns)
    reader = use_utc(spark).read.schema(to_ddl(columns)).option("basePath", path)
    return reader.parquet(*existing_paths, pathGlobFilter=file_names)


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: Columns,
    max_files: int | None = FILES_PER_BATCH,
    file_names: str = "*",
) -> DataFrame:
    """Stream existing and new Parquet files under a directory tree, or a single file.

    Partition discovery is disabled, so directory names do not become columns.
    """
    reader = (
        use_utc(spark)
        .readStream.schema(to_ddl(columns))
        .option("recursiveFileLookup", True)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob matching only this file.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    return reader.parquet(path, pathGlobFilter=file_names)


def read_text_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read UTF-8 text as one `line` per row, splitting on LF, CR and CRLF by default."""
    return spark.read.text(path, lineSep=separator).toDF("line")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read word counts from lines of the form `word<TAB>count`."""
    return read_text_lines(spark, path).selectExpr(
        r"substring_index(line, '\t', 1) AS word",
        r"bigint(substring_index(line, '\t', -1)) AS count",
    )


def read_snapshot(
    spark: SparkSession, path: str, columns: Columns = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Read a snapshot written by `write_snapshot`, or return an empty DataFrame if it is missing."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, columns)
    json_fields = {wire_name(name): data_type for name, data_type in columns.items()}
    return spark.read.schema(to_ddl(json_fields)).json(path).toDF(*columns)


def read_documents(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a `snapshot` or `summary` file, or a directory of them, as one row per file.

    A missing path is treated as empty. `written_at` is the file's modification time. JSON Lines
    part files written by Spark are converted to JSON arrays and share the `_SUCCESS` timestamp.
    """
    if not filesystem.exists(spark, path):
        return empty_table(spark, _DOCUMENT_COLUMNS)
    json_array_expr = r"concat('[', replace(btrim(value, '\n'), '\n', ','), ']')"
    written_at = "_metadata.file_modification_time"
    if not filesystem.is_file(spark, path) and filesystem.is_complete(spark, path):
        committed_at = (
            f"timestamp_millis({filesystem.modified_millis(spark, f'{path}/_SUCCESS')})"
        )
        written_at = (
            f"if(_metadata.file_name LIKE 'part-%', {committed_at}, {written_at})"
        )
    files_df = use_utc(spark).read.text(path, wholetext=True)
    return files_df.selectExpr(
        "_metadata.file_path AS file_id",
        f"{text(kind)} AS kind",
        f"{written_at} AS written_at",
        f"if(_metadata.file_name LIKE 'part-%.json', {json_array_expr}, value) AS content",
    )
