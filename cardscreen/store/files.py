"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``. Spark's readers treat every path as a glob pattern."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``, or an empty list if ``base_dir`` does not exist.

    Both the pattern and the results are relative to ``base_dir``.
    """
    file_system, hadoop_pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    matches = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_pattern)
    )
    # Fetch all paths as one "{path,path}" string, because a JVM round trip per path is slow.
    joined_paths = _get_jvm_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(matches)
    prefix = file_system.makeQualified(
        _resolve_hadoop_path(spark, base_dir)[1]
    ).toString()
    return sorted(f",{joined_paths[1:-1]}".split(f",{prefix}/")[1:])


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time. Raises ``OSError`` if the file system does not persist it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, epoch_millis, -1)
    if file_system.getFileStatus(hadoop_path).getModificationTime() != epoch_millis:
        raise OSError(
            f"the file system of {path} does not let modification times be set"
        )


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent``. Only that directory is deleted when the application exits."""
    path = f"{parent}/cardscreen-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raises ``OSError`` on failure."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, unique directory under ``parent``. Only that directory is deleted when the context exits."""
    path = create_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
