"""Hadoop FileSystem helpers for directories and small files, using the session's configuration."""

import os
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or mounted disk, rather than HDFS or an object store."""
    fs, _ = get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directory if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def modified_millis(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def partition_folders(spark: SparkSession, table: str, depth: int) -> list[str]:
    """List the partition directories `depth` levels deep, relative to the table root."""
    names = [name for name in list_names(spark, table) if "=" in name]
    if depth == 1:
        return names
    children = {
        name: partition_folders(spark, f"{table}/{name}", depth - 1) for name in names
    }
    return [f"{name}/{child}" for name in names for child in children[name]]


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move data from `source` into `target`, renaming whole directories that `target` lacks."""
    fs, source_root = get_fs_and_path(spark, source)

    def merge_dirs(source_dir, target_dir) -> None:
        for entry in fs.listStatus(source_dir):
            source_path = entry.getPath()
            if (name := source_path.getName()).startswith("_"):
                continue
            target_path = target_dir.suffix(f"/{name}")
            if entry.isDirectory() and fs.exists(target_path):
                merge_dirs(source_path, target_path)
            elif not fs.rename(source_path, target_path) and not fs.exists(target_path):
                raise OSError(
                    f"Cannot move {source_path.toString()} to {target_path.toString()}"
                )

    make_folder(spark, target)
    merge_dirs(source_root, get_fs_and_path(spark, target)[1])


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _write_atomically(
    spark: SparkSession, path: str, fill: Callable, replace: bool
) -> bool:
    """Write a temporary file and publish it atomically, so readers never see a partial file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    is_local_fs = is_local(spark, path)
    # Bypass Hadoop's local checksum file, which cannot be updated atomically with the data.
    with closing(
        (fs.getRawFileSystem() if is_local_fs else fs).create(temp_path)
    ) as stream:
        fill(stream)
    try:
        if is_local_fs:
            publish = os.replace if replace else os.link
            publish(temp_path.toUri().getPath(), hadoop_path.toUri().getPath())
        elif replace:
            hadoop = spark._jvm.org.apache.hadoop.fs
            options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, hadoop_path, options)
        else:
            return fs.rename(temp_path, hadoop_path)
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(temp_path, False)


def write_text(
    spark: SparkSession, path: str, content: str, replace: bool = False
) -> bool:
    """Write a small file atomically. Return False if it already exists and `replace` is False."""
    return _write_atomically(
        spark, path, lambda stream: stream.write(content.encode()), replace
    )


def join_parts(spark: SparkSession, folder: str, path: str) -> None:
    """Concatenate the part files in `folder` and atomically replace `path` with the result."""
    fs, hadoop_path = get_fs_and_path(spark, folder)

    def copy_parts(stream) -> None:
        for name in list_names(spark, folder):
            if name.startswith("part-"):
                with closing(fs.open(hadoop_path.suffix(f"/{name}"))) as part:
                    part.transferTo(stream)

    _write_atomically(spark, path, copy_parts, replace=True)
