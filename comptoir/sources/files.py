"""File and directory operations on any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a directory that is deleted on application exit. Return an early-cleanup callback."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List entries named ``word`` or ``word=word`` under ``path``, or ``[]`` if it is missing."""
    if not exists(spark, path):
        return []
    fs, hadoop_path = _get_fs_and_path(spark, path)
    # Format the listing as "{path,path}" in the JVM to fetch all entries in one Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return re.findall(r"/([\w=-]+)[,}]", listing)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the numeric or plain-word values of the ``column=value`` partitions under ``path``."""
    entries = (name.partition("=") for name in list_names(spark, path))
    return [value for name, _, value in entries if name == column and value]


def move(spark: SparkSession, source: str, target: str) -> Callable[[], None]:
    """Atomically rename ``source`` to ``target``, which must not exist.

    Return a callback that recursively deletes ``target``.
    """
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
    return partial(fs.delete, _get_fs_and_path(spark, target)[1], True)
