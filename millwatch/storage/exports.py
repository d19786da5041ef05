"""Versioned exports that can be replaced safely during concurrent reads."""

import time
from collections import deque
from collections.abc import Callable

from pyspark.sql import SparkSession

from millwatch.storage import filesystem
from millwatch.storage.tables import load_name

# Number of previous versions to retain, since slow readers may still be using them.
RETAINED_VERSIONS = 6


class VersionedExport:
    """A directory of versions, with a `current` pointer file naming the active one.

    The pointer is updated only after a version is fully written, so readers never see partial
    output and a failed write has no effect. For consumers that need a fixed path, `file` holds a
    copy of the current text. Each running job deletes only the old versions that it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, file: str | None = None) -> None:
        self.spark = spark
        self.path = path
        self.file = file
        self._written: deque[str] = deque()

    @property
    def version(self) -> str | None:
        return filesystem.read_text(self.spark, f"{self.path}/current")

    @property
    def current(self) -> str:
        """The current version's directory. It does not exist until a version is published."""
        return f"{self.path}/{self.version or 'none'}"

    def replace(
        self, write_fn: Callable[[str], object], prefix: str = "version"
    ) -> None:
        """Call `write_fn` on a new version directory named with `prefix`, then publish it."""
        version = load_name(f"{prefix}-{time.time_ns()}")
        write_fn(version_dir := f"{self.path}/{version}")
        if self.file:
            filesystem.join_parts(self.spark, version_dir, self.file)
        filesystem.write_text(self.spark, f"{self.path}/current", version, replace=True)
        self._written.append(version_dir)
        if len(self._written) > RETAINED_VERSIONS + 1:
            fs, hadoop_path = filesystem.get_fs_and_path(
                self.spark, self._written.popleft()
            )
            fs.delete(hadoop_path, True)
