"""SparkSession setup. The master, memory and partition counts are left to the deployment."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# At Spark's default of 32, listing an hour's 60 minute partitions would launch a 60-task job.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "64"}

_HIGH_CARDINALITY_COLUMNS = ("seq", "topic_offset", "collected_at", "sensor_avg")


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC for hours, partitions and naive timestamps.

    Every source calls this.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app_name: str) -> SparkSession:
    """Get or create the SparkSession for a command-line job."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return use_utc(builder.getOrCreate())


def write_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark settings for partitioned writes."""
    cores = spark.sparkContext.defaultParallelism
    return {
        # File creation dominates the cost of small writes, so spread even those across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # Small clusters run small loads, whose largest partition never reaches the default 64 MB.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{min(max(cores, 8), 64)}m",
        # Unlike the default INT96, this type has the statistics readers need to skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        **{
            f"parquet.enable.dictionary#{column}": "false"
            for column in _HIGH_CARDINALITY_COLUMNS
        },
    }


@contextmanager
def forced_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply only the settings that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return forced_settings(spark, missing_settings)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> None:
    """Run independent writes concurrently, propagating an error only after all have finished.

    Write defaults are applied up front so that steps do not race on the session configuration.
    """
    with default_settings(spark, write_settings(spark)), ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()
