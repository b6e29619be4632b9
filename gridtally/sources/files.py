"""Metadata operations on any file system that Spark is configured for. Does not read or write table data."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageSize(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` is a folder."""
    if not is_folder(spark, path):
        raise FileNotFoundError(f"No such folder: {path}")


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that identifies a folder by its path, or a file by its path, size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        return f"the folder {qualify_path(spark, path)}"
    return f"the file {qualify_path(spark, path)} ({status.getLen()} bytes, written at {status.getModificationTime()})"


def total_size(spark: SparkSession, *folders: str) -> StorageSize:
    """Sum the file counts and sizes that the file system reports for ``folders``. Missing folders count as empty."""
    resolved_paths = (_resolve_hadoop_path(spark, folder) for folder in folders)
    summaries = [
        fs.getContentSummary(hadoop_path)
        for fs, hadoop_path in resolved_paths
        if fs.exists(hadoop_path)
    ]
    return StorageSize(
        sum(summary.getFileCount() for summary in summaries),
        sum(summary.getLength() for summary in summaries),
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it doesn't exist and return its qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    folder = make_folder(spark, path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete a file created by this run. Raise ``OSError`` if the deletion fails."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.delete(hadoop_path, False):
        raise OSError(f"Can't delete {path}")


def move_file(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within the same file system. ``target`` must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Can't move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
