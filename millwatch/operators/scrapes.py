"""Simulate a periodic scraper by forward-filling each device's latest sensor values."""

from pyspark.sql import DataFrame

from millwatch.functions.measures import latest
from millwatch.functions.times import HOUR, interval_start, add_seconds
from millwatch.operators.frames import aggregate, derive, build_report_grid
from millwatch.rules import SENSORS
from millwatch.storage.scratch import checkpoint_dataframe

SCRAPE_SECONDS = 10

_FORWARD_FILL_COLUMNS = (*SENSORS, "last_ts")


def _asof_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: str, order_by: str
) -> DataFrame:
    """Fill each left row with the last non-null values from right rows strictly before it."""
    union_df = derive(left_df, is_wanted="true").unionByName(
        right_df, allowMissingColumns=True
    )
    window = f"PARTITION BY {join_keys} ORDER BY {order_by}, is_wanted DESC ROWS UNBOUNDED PRECEDING"
    filled_df = derive(
        union_df,
        **{
            name: f"last({name}, true) OVER ({window})"
            for name in _FORWARD_FILL_COLUMNS
        },
    )
    return filled_df.where("is_wanted AND last_ts IS NOT NULL").drop("is_wanted")


def build_scrape_series(
    timeline_df: DataFrame, interval_seconds: int = SCRAPE_SECONDS
) -> DataFrame:
    """Return one row per scrape for each device seen so far.

    A scrape occurs at the end of every interval that has a reading. Values are forward-filled
    across hours first, using one row per device and hour, and then across scrapes within each hour.
    """
    intervals_df = aggregate(
        timeline_df,
        [f"{interval_start('ts', interval_seconds)} AS moment", "device_id"],
        last_ts="max(ts)",
        **{name: latest(name) for name in SENSORS},
    )
    observed_df = checkpoint_dataframe(
        derive(intervals_df, hour_start=interval_start("moment", HOUR))
    )
    scrapes_df = observed_df.selectExpr(
        "hour_start", f"{add_seconds('moment', interval_seconds)} AS moment"
    ).distinct()
    hour_end_df = checkpoint_dataframe(
        aggregate(
            observed_df,
            ["device_id", "hour_start"],
            **{
                name: f"max_by({name}, if({name} IS NULL, NULL, moment))"
                for name in _FORWARD_FILL_COLUMNS
            },
        )
    )
    device_hours_df = build_report_grid(
        hour_end_df.select("hour_start").distinct(),
        hour_end_df.select("device_id").distinct(),
    )
    hour_start_df = _asof_join(device_hours_df, hour_end_df, "device_id", "hour_start")
    series_df = _asof_join(
        device_hours_df.join(scrapes_df, "hour_start"),
        observed_df.unionByName(hour_start_df, allowMissingColumns=True),
        "device_id, hour_start",
        "moment NULLS FIRST",
    )
    age_expr = "unix_seconds(moment) - unix_seconds(last_ts) AS age_seconds"
    return series_df.selectExpr("moment AS scrape_at", "device_id", *SENSORS, age_expr)
