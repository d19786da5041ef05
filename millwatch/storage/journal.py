"""An ordered log of small records that lets jobs resume without listing earlier entries."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import SparkSession

from millwatch.storage import filesystem


@dataclass(frozen=True)
class Journal:
    """An append-only log of sequentially numbered JSON files. Supports concurrent writers."""

    spark: SparkSession
    path: str

    def __len__(self) -> int:
        def is_unused(index: int) -> bool:
            return not filesystem.exists(self.spark, self._file(index))

        upper_bound = next(
            2**exponent - 1 for exponent in count() if is_unused(2**exponent - 1)
        )
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)

    def read(self, start: int = 0) -> list[dict]:
        """Return the entries from index `start` onward."""
        contents = (
            filesystem.read_text(self.spark, self._file(index))
            for index in count(start)
        )
        return [json.loads(content) for content in takewhile(bool, contents)]

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        return [{}, *self.read(max(len(self) - 1, 0))][-1]

    def append(self, entry: dict) -> None:
        for index in count(len(self)):
            if filesystem.write_text(self.spark, self._file(index), json.dumps(entry)):
                return
            if not filesystem.exists(self.spark, self._file(index)):
                raise OSError(f"Cannot write {self._file(index)}")

    def _file(self, index: int) -> str:
        return f"{self.path}/{index:010d}.json"
