"""Validate a message backlog with the ingest gate without loading it into the raw table."""

from pyspark.sql import DataFrame

from millwatch.operators.frames import derive
from millwatch.operators.gate import IS_ACCEPTED, ingest_gate, get_rejected_messages
from millwatch.schemas import MESSAGE_COLUMNS
from millwatch.storage.scratch import checkpoint_dataframe


def validate_messages(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each message's verdict and write rejects as is to a new table at `quarantine_path`.

    The result is checkpointed so validation runs once. Only rejects retain their payloads in it.
    """
    validated = ingest_gate(messages).selectExpr(*MESSAGE_COLUMNS, "verdict")
    checkpointed = checkpoint_dataframe(
        derive(validated, msg_value=f"if({IS_ACCEPTED}, NULL, msg_value)")
    )
    get_rejected_messages(checkpointed).write.parquet(quarantine_path)
    return checkpointed.selectExpr("topic_partition", "topic_offset", "verdict")
