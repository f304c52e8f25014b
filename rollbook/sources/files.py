"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they accept any path that Spark does.
"""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_unique_path(folder: str) -> str:
    """Generate a unique path under ``folder``."""
    return f"{folder}/{uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory, in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def list_partition_dirs(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Return the directories written by ``partitionBy(column)`` under the path, keyed by partition value."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{column}=*")
    names = [status.getPath().getName() for status in fs.globStatus(hadoop_path)]
    return {name.removeprefix(f"{column}="): f"{path}/{name}" for name in names}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Atomically copy a small directory. The target must not exist."""
    staging_path = f"{target}.{uuid4().hex}.draft"
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, staging_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    move(spark, staging_path, target)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this application created at a ``new_unique_path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, staging_path, path)


def new_temporary_path(spark: SparkSession, folder: str) -> str:
    """Create a unique directory under ``folder`` that is deleted on application exit, and return its path."""
    path = new_unique_path(folder)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
