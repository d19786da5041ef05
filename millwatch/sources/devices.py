"""Device clients. Jobs depend only on `DeviceClient`, so responses can be live or replayed."""

import json
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from millwatch.operators.frames import derive
from millwatch.schemas import POLL_ATTEMPT_COLUMNS, to_ddl
from millwatch.storage.tables import LoadTable

TIMEOUT_SECONDS = 5

# Maps a URL to (HTTP status, body). Both are None if there was no response.
Fetch = Callable[[str], tuple[int | None, str | None]]

_FETCH_RESULT_COLUMNS = {
    "device_id": "bigint",
    "attempt": "int",
    "requested_at": "bigint",
    "elapsed_ms": "int",
    "http_status": "int",
    "body": "string",
}


class DeviceClient(Protocol):
    def poll(self, cycle_id: int, attempts: int) -> DataFrame:
        """Poll each device up to `attempts` times and return `POLL_ATTEMPT_COLUMNS` rows."""


@dataclass(frozen=True)
class ReplayDeviceClient:
    """Replays a log of recorded poll attempts. A single poll returns every cycle in the log."""

    log: DataFrame

    def poll(self, cycle_id: int, attempts: int) -> DataFrame:
        return self.log.where(f"attempt BETWEEN 1 AND {attempts}")


def http_get(url: str) -> tuple[int | None, str | None]:
    """GET an HTTP(S) URL (the default `Fetch`). Other schemes, like `file:`, return (None, None)."""
    if not url.startswith(("http://", "https://")):
        return None, None
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def _is_json_object(body: str | None) -> bool:
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        return isinstance(json.loads(body or "", parse_constant=int), dict)
    except ValueError:
        return False


def _poll_with_retries(
    fetch: Fetch, device_id: int, url: str, attempts: int, pause: float
) -> list[tuple]:
    """Poll one device, retrying until HTTP 200 with a JSON object, and return every attempt."""
    records = []
    for attempt in range(1, attempts + 1):
        if records:
            time.sleep(pause)
        requested_micros = time.time_ns() // 1000
        start_time = time.monotonic()
        status, body = fetch(url)
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        records.append((device_id, attempt, requested_micros, elapsed_ms, status, body))
        if status == 200 and _is_json_object(body):
            break
    return records


@dataclass(frozen=True)
class HttpDeviceClient:
    """Polls each `url` in `devices` from the executors, using a thread pool per task.

    Live readings cannot be fetched again, so attempts are persisted to `log` before any
    downstream step reads them.
    """

    devices: DataFrame
    log: LoadTable
    fetch: Fetch = http_get
    retry_seconds: float = 1.0
    threads_per_task: int = 32

    def poll(self, cycle_id: int, attempts: int) -> DataFrame:
        fetch = self.fetch
        retry_seconds = self.retry_seconds
        num_threads = self.threads_per_task

        def poll_device(device_id: int, url: str) -> list[tuple]:
            return _poll_with_retries(fetch, device_id, url, attempts, retry_seconds)

        def poll_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    results = pool.map(poll_device, batch["device_id"], batch["url"])
                    rows = [row for device_rows in results for row in device_rows]
                    yield pd.DataFrame(
                        rows, columns=list(_FETCH_RESULT_COLUMNS), dtype=object
                    )

        num_partitions = self.devices.sparkSession.sparkContext.defaultParallelism
        targets_df = self.devices.select("device_id", "url").repartition(
            num_partitions, "device_id"
        )
        attempts_df = derive(
            targets_df.mapInPandas(poll_partition, to_ddl(_FETCH_RESULT_COLUMNS)),
            request_id=f"xxhash64({cycle_id}, device_id, attempt)",
            cycle_id=f"{cycle_id}L",
            requested_at="timestamp_micros(requested_at)",
        )
        return self.log.add(
            attempts_df.selectExpr(*POLL_ATTEMPT_COLUMNS), f"cycle-{cycle_id}"
        )
