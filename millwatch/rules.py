"""Data quality rules for readings: measure columns, valid ranges and default values."""

import math
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from millwatch.functions.literals import number

SENSORS = ("sensor1", "sensor2", "sensor3")
MOTORS = ("motor1", "motor2", "motor3")
MEASURES = SENSORS + MOTORS

# ALERT indicates a suspected machine fault; CHECK indicates a data quality issue in the record.
STATUSES = ("NORMAL", "ALERT", "CHECK")

# Default values used to fill nulls.
DEFAULTS = {"motor1": 0, "motor2": 0, "motor3": 0, "is_fail": False}

# A feed or device is considered silent if it sends no data for longer than this.
SILENCE_SECONDS = 30

POLL_SECONDS = 10
MAX_POLL_ATTEMPTS = 3


@dataclass(frozen=True)
class Limits:
    """An inclusive range. Omitted bounds are infinite, but NaN is always out of range."""

    low: float = -math.inf
    high: float = math.inf

    def contain(self, expr: str) -> str:
        """Return a SQL predicate that checks `expr` is in range, yielding null for null input."""
        return f"({expr} >= {number(self.low)} AND {expr} <= {number(self.high)})"


@dataclass(frozen=True)
class QualityRules:
    """Valid ranges for the fleet's device IDs and for each of the six measures."""

    fleet: Limits
    limits: Mapping[str, Limits]

    @property
    def in_fleet(self) -> str:
        """SQL predicate that checks whether a row's device belongs to the fleet."""
        return self.fleet.contain("device_id")

    def in_range(self, *measures: str) -> str:
        """Return a SQL predicate that checks all the given measures are within their limits."""
        return " AND ".join(
            self.limits[measure].contain(measure) for measure in measures
        )


# The plant's limits for temperature, humidity, pressure and the three motor speeds in rpm.
STANDARD_RULES = QualityRules(
    fleet=Limits(1, 100),
    limits={
        "sensor1": Limits(0, 100),
        "sensor2": Limits(0, 100),
        "sensor3": Limits(0, 150),
        "motor1": Limits(0, 2000),
        "motor2": Limits(0, 1500),
        "motor3": Limits(0, 1800),
    },
)


def read_rules(path: str) -> QualityRules:
    """Return the standard rules with fleet or measure ranges overridden from a TOML file.

    Entries have the form `fleet = { low = 1, high = 500 }`.
    """
    overrides = {
        name: Limits(**bounds)
        for name, bounds in tomllib.loads(Path(path).read_text()).items()
    }
    fleet = overrides.pop("fleet", STANDARD_RULES.fleet)
    if unknown_measures := sorted(overrides.keys() - MEASURES):
        raise ValueError(
            f"{path} has limits for unknown measures: {', '.join(unknown_measures)}"
        )
    return QualityRules(fleet, {**STANDARD_RULES.limits, **overrides})
