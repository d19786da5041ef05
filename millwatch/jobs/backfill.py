"""Backfill the warehouse from a topic's backlog in a single run."""

from millwatch.jobs.summaries import refresh_summary
from millwatch.rules import STANDARD_RULES, QualityRules
from millwatch.sources.topics import Topic
from millwatch.storage.warehouse import Warehouse
from millwatch.streaming.classification import start_classification
from millwatch.streaming.landing import start_landing
from millwatch.streaming.runner import AVAILABLE_NOW, await_streams


def backfill(
    topic: Topic, warehouse: Warehouse, rules: QualityRules = STANDARD_RULES
) -> None:
    """Backfill the raw, status and summary tables, each stage reading the previous stage's output.

    Every stage checkpoints its progress, so a rerun processes only the remaining data. No alerts
    are published for historical data, and the live snapshot is not updated.
    """
    await_streams(start_landing(topic, warehouse, AVAILABLE_NOW))
    readings_df = warehouse.raw.stream(max_files=None)
    await_streams(
        start_classification(
            readings_df, warehouse, None, rules, AVAILABLE_NOW, keep_snapshot=False
        )
    )
    refresh_summary(warehouse)
