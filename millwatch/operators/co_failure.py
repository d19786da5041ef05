"""Find groups of devices that repeatedly fail in the same minutes, suggesting a common cause."""

from pyspark.sql import DataFrame

from millwatch.functions.times import MINUTE
from millwatch.operators.components import find_connected_components
from millwatch.operators.frames import aggregate, derive
from millwatch.storage.scratch import checkpoint_dataframe

MIN_SHARED_MINUTES = 2

# Linking two devices requires a Jaccard similarity of at least 1/N between their failure minutes.
MIN_OVERLAP_DENOMINATOR = 5


def find_candidate_pairs(failures: DataFrame, device_totals: DataFrame) -> DataFrame:
    """Return candidate device pairs with each device's number of failure minutes.

    Uses prefix filtering: each device's minutes are ordered by ascending fleet-wide frequency.
    Two devices that must share n minutes share at least one before their last n - 1, so the most
    frequent minutes are excluded from the join. A size filter also prunes pairs whose totals
    differ too much to reach the similarity threshold.
    """
    with_frequency = failures.join(
        aggregate(failures, ["minute"], crowd="count(*)"), "minute"
    )
    ranked = derive(
        with_frequency.join(device_totals, "device_id"),
        later="row_number() OVER (PARTITION BY device_id ORDER BY crowd DESC, minute)",
    )
    prefixes = ranked.where(
        f"later >= {MIN_SHARED_MINUTES} AND later * {MIN_OVERLAP_DENOMINATOR} >= failure_minutes"
    )
    high_df, low_df = (
        prefixes.selectExpr(
            "minute", f"device_id AS {side}", f"failure_minutes AS {side}_minutes"
        )
        for side in ("high", "low")
    )
    size_columns = "high_minutes, low_minutes"
    pair_filter = f"high > low AND least({size_columns}) * {MIN_OVERLAP_DENOMINATOR} >= greatest({size_columns})"
    return high_df.join(low_df, "minute").where(pair_filter).drop("minute").distinct()


def _links(failures: DataFrame, device_totals: DataFrame) -> DataFrame:
    """Return the candidate pairs that meet the overlap thresholds, using 64-minute bitmaps."""
    bitmaps = aggregate(
        failures,
        ["device_id", "shiftright(minute, 6) AS span"],
        bits="bit_or(shiftleft(1L, int(minute & 63)))",
    )
    candidates = find_candidate_pairs(failures, device_totals)
    joined = candidates.join(bitmaps.toDF("high", "span", "high_bits"), "high").join(
        bitmaps.toDF("low", "span", "low_bits"), ["low", "span"]
    )
    return (
        aggregate(
            joined, candidates.columns, shared="sum(bit_count(high_bits & low_bits))"
        )
        .where(f"shared >= {MIN_SHARED_MINUTES}")
        .where(
            f"shared * {MIN_OVERLAP_DENOMINATOR} >= high_minutes + low_minutes - shared"
        )
        .select("high", "low")
    )


def find_co_failing_groups(timeline: DataFrame) -> DataFrame:
    """Assign each device that failed to its connected component in the co-failure graph."""
    failed_readings = timeline.where("is_fail")
    minutes = failed_readings.selectExpr(
        "device_id", f"floor(unix_seconds(ts) / {MINUTE}) AS minute"
    )
    failures = checkpoint_dataframe(minutes.distinct())
    device_totals = aggregate(failures, ["device_id"], failure_minutes="count(*)")
    components = find_connected_components(_links(failures, device_totals)).toDF(
        "device_id", "root"
    )
    grouped = device_totals.join(components, "device_id", "left").selectExpr(
        "device_id", "failure_minutes", "coalesce(root, device_id) AS group_id"
    )
    return derive(grouped, group_size="count(*) OVER (PARTITION BY group_id)")
