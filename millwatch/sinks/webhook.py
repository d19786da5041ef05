"""Webhook sink that posts chat messages from the executors through a pluggable sender."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.operators.frames import derive
from millwatch.storage.tables import LoadTable

logger = logging.getLogger(__name__)

# Sends one JSON request body and raises if delivery fails.
Sender = Callable[[str], None]


@dataclass(frozen=True)
class WebhookSender:
    """Sender that posts to a chat webhook. The URL is a secret, so it is omitted from the repr."""

    url: str = field(repr=False)
    timeout_seconds: float = 10

    def __post_init__(self) -> None:
        if not self.url.startswith(("https://", "http://")):
            raise ValueError("The webhook URL must start with https:// or http://")

    def __call__(self, body: str) -> None:
        request = Request(self.url, body.encode(), {"Content-Type": "application/json"})
        urlopen(request, timeout=self.timeout_seconds).close()


def dry_run(body: str) -> None:
    """Discard the message. This no-op sender is for replays that must not send notifications."""


def _try_to_send(sender: Sender | None, body: str, pause_seconds: float) -> str | None:
    """Attempt delivery once and return the error message, or None on success."""
    if sender is None:
        return "no sender is configured"
    try:
        sender(body)
    except Exception as error:
        return f"{type(error).__name__}: {error}"
    finally:
        if pause_seconds:
            time.sleep(pause_seconds)
    return None


def deliver_messages(
    messages_df: DataFrame,
    sender: Sender | None,
    delivery_log: LoadTable,
    load: str,
    pause_seconds: float = 0,
) -> DataFrame:
    """Post each `message` as `{"text": message}` and return the load's delivery log rows.

    `outcome` is `sent`, `failed` (see `error`), or `skipped` for a null message. Failed posts are
    not retried. A load that is already logged is not resent, but an interrupted load is, giving
    at-least-once delivery. `pause_seconds` throttles each task independently.
    """

    @F.arrow_udf("string")
    def post_messages(bodies: pa.Array) -> pa.Array:
        errors = [
            body and _try_to_send(sender, body, pause_seconds)
            for body in bodies.to_pylist()
        ]
        return pa.array(errors, pa.string())

    body = F.expr(
        "CASE WHEN message IS NOT NULL THEN to_json(struct(message AS text)) END"
    )
    outcomes_df = derive(
        messages_df.withColumn("error", post_messages.asNondeterministic()(body)),
        outcome="""CASE WHEN message IS NULL THEN 'skipped'
            WHEN error IS NULL THEN 'sent' ELSE 'failed' END""",
    )
    logged_df = delivery_log.add(outcomes_df, load)
    if sample_failure := logged_df.where("outcome = 'failed'").select("error").first():
        logger.warning(
            "Some messages of %s were not delivered: %s", load, sample_failure.error
        )
    return logged_df
