"""Paths as Spark resolves them, also for files that tasks write themselves.

A path without a scheme belongs to the session's default file system, which on a
cluster is not the executor's own disk.  Tasks open files through ``pyarrow.fs``,
which cannot know that default and has other names for some object stores, so a
path is resolved with :func:`full_path` before it is sent to the tasks.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession

from pitlane.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Hadoop's names of object stores, and those of pyarrow.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
CHUNK_BYTES = 8 << 20


def path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark would read or write it at."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    wanted, default = hadoop.Path(path), hadoop.FileSystem.getDefaultUri(conf)
    if wanted.toUri().getScheme() not in (None, default.getScheme()):
        return wanted.toString()
    folder = hadoop.Path("/") if wanted.isAbsolute() else hadoop.FileSystem.get(conf).getWorkingDirectory()
    return wanted.makeQualified(default, folder).toString()


def arrow_address(path: str) -> str:
    """A full path as ``pyarrow.fs`` writes it."""
    scheme, _, place = path.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(place, safe='/:@')}"


def open_folder(path: str):
    """The ``pyarrow`` file system of a full path, and the path inside it."""
    from pyarrow import fs

    scheme, _, place = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + place.lstrip("/")
    return fs.FileSystem.from_uri(arrow_address(path))


def copy_bytes(source: str, out) -> None:
    """Copy a file, given by its full path, to an open stream, a chunk at a time."""
    filesystem, place = open_folder(source)
    with filesystem.open_input_stream(place) as held:
        while chunk := held.read(CHUNK_BYTES):
            out.write(chunk)


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = path_and_fs(spark, path)
    return fs.exists(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder the calling job created earlier in the same run."""
    hadoop_path, fs = path_and_fs(spark, path)
    fs.delete(hadoop_path, True)
