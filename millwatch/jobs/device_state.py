"""Maintain the table that holds each device's current state."""

from pyspark.sql import DataFrame

from millwatch.operators.classify import build_classified_timeline
from millwatch.operators.device_state import merge_device_state
from millwatch.rules import STANDARD_RULES, QualityRules
from millwatch.storage.warehouse import Warehouse


def apply_load(
    warehouse: Warehouse,
    readings_df: DataFrame,
    load_id: str,
    rules: QualityRules = STANDARD_RULES,
) -> bool:
    """Merge readings into the device state table. Return False if the load was already applied."""
    table = warehouse.device_state
    if table.has_load(load_id):
        return False
    table.commit(
        merge_device_state(table.read(), build_classified_timeline(readings_df, rules)),
        load_id,
    )
    return True
