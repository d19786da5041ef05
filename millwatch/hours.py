"""UTC hours, the granularity at which tables are partitioned and summarised."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

import numpy as np

from millwatch.functions.times import HOUR

_HOUR_LABEL_PATTERN = re.compile(r"(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)\2(\d\d)", re.ASCII)


@dataclass(frozen=True, order=True)
class Hour:
    """A UTC hour starting at `epoch_second`.

    Date conversions use NumPy because unset device clocks report the years 1 and 9999, and the
    adjacent hours fall outside the range of `datetime`.
    """

    epoch_second: int

    @classmethod
    def of(cls, year: int, month: int, day: int, hour: int) -> Self:
        start = np.datetime64(f"{year:04d}-{month:02d}-{day:02d}T{hour:02d}", "s")
        return cls(int(start.astype(np.int64)))

    @classmethod
    def of_folder(cls, path: str) -> Self:
        """Parse the hour from a path that ends in an hourly partition directory."""
        return cls.of(*(int(part.partition("=")[2]) for part in path.split("/")[-4:]))

    @classmethod
    def parse(cls, label: str) -> Self:
        """Parse `yyyyMMddHH` or `yyyy-MM-dd-HH`. Raise ValueError if it is not a valid hour."""
        match = _HOUR_LABEL_PATTERN.fullmatch(label)
        if not match:
            raise ValueError(f"{label!r} is neither yyyyMMddHH nor yyyy-MM-dd-HH")
        return cls.of(*map(int, match.group(1, 3, 4, 5)))

    @classmethod
    def before(cls, timestamp: datetime, shift_hours: float = 0) -> Self:
        """Return the last complete hour as of `timestamp` for clocks `shift_hours` ahead of UTC.

        A naive datetime is treated as UTC.
        """
        shifted_seconds = (
            timestamp.replace(tzinfo=timestamp.tzinfo or UTC).timestamp()
            + shift_hours * HOUR
        )
        return cls(int(shifted_seconds // HOUR) * HOUR).shifted(-1)

    def shifted(self, hours: int) -> Self:
        return type(self)(self.epoch_second + hours * HOUR)

    @property
    def date(self) -> str:
        """The date formatted as `yyyy-MM-dd`."""
        return str(np.datetime_as_string(np.datetime64(self.epoch_second, "s"), "D"))

    @property
    def label(self) -> str:
        """The hour formatted as `yyyyMMddHH`."""
        return f"{self.date.replace('-', '')}{self.epoch_second // HOUR % 24:02d}"

    @property
    def folder(self) -> str:
        """The hour's partition directory, relative to the table root."""
        year, month, day = self.date.split("-")
        return f"year={int(year)}/month={month}/day={day}/hour={self.label[-2:]}"

    def contains(self, timestamp: str) -> str:
        """Build a SQL predicate that checks whether `timestamp` falls within this hour."""
        seconds_expr = f"unix_seconds({timestamp})"
        return f"{seconds_expr} >= {self.epoch_second} AND {seconds_expr} < {self.epoch_second + HOUR}"
