"""Reprocess messages that the ingest gate rejected only for missing motor speeds."""

from pyspark.sql import DataFrame

from millwatch.operators.gate import get_accepted_readings, ingest_gate
from millwatch.schemas import MESSAGE_COLUMNS
from millwatch.storage.journal import Journal
from millwatch.storage.warehouse import Warehouse

MESSAGE_KEY = ["topic_partition", "topic_offset"]


def read_quarantined_messages(warehouse: Warehouse) -> DataFrame:
    """Return rejected messages that have not been readmitted."""
    return warehouse.rejects.read().join(
        warehouse.readmissions.read(), MESSAGE_KEY, "left_anti"
    )


def readmit(warehouse: Warehouse) -> DataFrame:
    """Move recoverable messages to the raw table, filling missing motor speeds with zero.

    Returns the readmitted readings. They are persisted before the raw table is modified, so the
    next run can complete an interrupted one.
    """
    completed_runs = Journal(
        warehouse.spark, f"{warehouse.readmissions.path}/_finished"
    )
    load_id = f"readmission-{len(completed_runs)}"
    candidates = (
        read_quarantined_messages(warehouse)
        .where("verdict = 'bad_motor'")
        .selectExpr(*MESSAGE_COLUMNS)
    )
    readings = get_accepted_readings(ingest_gate(candidates, fill_motors=True))
    readmitted = warehouse.readmissions.add(readings, load_id)
    warehouse.raw.append(readmitted, load_id)
    completed_runs.append({"load": load_id})
    return readmitted
