"""Text and JSON exports, written by executors as part files whose names sort in row order."""

from pyspark.sql import DataFrame

from millwatch.operators.ordering import ROW_INDEX_IN_PARTITION, sort_with_salt
from millwatch.schemas import SNAPSHOT_COLUMNS, Columns, to_wire

SNAPSHOT_ORDER = ("time_text", "seq")

# Keeps each snapshot part file small enough to be loaded as one document.
_SNAPSHOT_ROWS_PER_FILE = 100_000


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the `line` column as UTF-8 text, failing if `folder` already exists."""
    # Readers strip a file's leading byte order mark (BOM), so double it if it is part of the data.
    has_leading_bom = rf"{ROW_INDEX_IN_PARTITION} = 0 AND startswith(line, '\uFEFF')"
    escaped_df = lines.selectExpr(
        rf"if({has_leading_bom}, concat('\uFEFF', line), line)"
    )
    escaped_df.write.text(folder)


def write_counts(counts_df: DataFrame, folder: str) -> None:
    """Write `word<TAB>count` lines, sorted bytewise by word."""
    write_lines(
        counts_df.orderBy("word").selectExpr(r"concat(word, '\t', count) AS line"),
        folder,
    )


def write_snapshot(
    readings: DataFrame, folder: str, columns: Columns = SNAPSHOT_COLUMNS
) -> None:
    """Write readings as a JSON Lines snapshot, sorted by `time_text` and `seq`."""
    sorted_df = sort_with_salt(readings, SNAPSHOT_ORDER).selectExpr(*to_wire(columns))
    sorted_df.write.option("maxRecordsPerFile", _SNAPSHOT_ROWS_PER_FILE).json(folder)
