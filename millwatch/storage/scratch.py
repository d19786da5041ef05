"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millwatch.session import default_settings
from millwatch.storage.filesystem import get_fs_and_path

Stage = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/millwatch-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a scratch Parquet table and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed and supports column pruning downstream.
    """
    return _write_and_reread(df, new_scratch_path(df.sparkSession))


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    staging_dir = new_scratch_path(spark)
    try:
        yield lambda df: _write_and_reread(df, f"{staging_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = get_fs_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)
