"""Publishing the CSV export tree to object storage.

Files are copied by the executors, through ``pyarrow.fs`` (local folders, HDFS, S3 or
GCS URIs): those of a folder chunk by chunk from where they lie, so that their size does
not matter, and those of a table from its rows.  The destination container is created if
absent, existing objects are overwritten, and a failed file does not stop the
others: every file gets a manifest row with ``ok`` or ``failed`` and the error.
The manifest is written once, so the copy is not repeated by later actions,
and the run fails at the end if any file failed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.shipping import ship_with_tasks
from pitlane.sinks.paths import copy_bytes, full_path, open_folder

ship_with_tasks(__name__)

MANIFEST_SCHEMA = "name string, bytes bigint, status string, error string"


class PublishError(RuntimeError):
    """Raised after publishing when at least one file could not be written."""


def publishable(files: DataFrame) -> DataFrame:
    """Files to publish: every path ending in ``csv`` (zero-byte files and stray copies included)."""
    return files.where(F.col("path").endswith("csv"))


def copy_files(files: DataFrame, destination: str) -> DataFrame:
    """Copy files below ``destination``; one manifest row per file.

    ``files`` has ``path`` and ``length``, and for each file its ``content`` or the
    full path of its ``source``.
    """
    for name, kind in (("content", "binary"), ("source", "string")):
        if name not in files.columns:
            files = files.withColumn(name, F.lit(None).cast(kind))
    folder = full_path(files.sparkSession, destination)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_folder(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            statuses, errors = [], []
            for name, content, source in zip(batch["path"], batch["content"], batch["source"]):
                try:
                    target = posixpath.join(base, name)
                    filesystem.create_dir(posixpath.dirname(target), recursive=True)
                    with filesystem.open_output_stream(target) as out:
                        if source is not None:
                            copy_bytes(source, out)
                        elif content is not None:
                            out.write(bytes(content))
                    statuses.append("ok")
                    errors.append(None)
                except Exception as failure:
                    statuses.append("failed")
                    errors.append(f"{type(failure).__name__}: {failure}")
            yield pd.DataFrame({"name": batch["path"], "bytes": batch["length"],
                                "status": statuses, "error": errors})

    return files.select("path", "length", "content", "source").mapInPandas(copy, MANIFEST_SCHEMA)


def publish(files: DataFrame, destination: str, manifest_path: str,
            raise_on_failure: bool = True) -> DataFrame:
    """Publish the CSV files of an export tree; return the stored manifest."""
    spark = files.sparkSession
    copy_files(publishable(files), destination).write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    if raise_on_failure:
        failed = manifest.where(F.col("status") != "ok").limit(5).collect()
        if failed:
            raise PublishError(f"{len(failed)}+ files failed to publish, e.g. {failed[0].name}: "
                               f"{failed[0].error}")
    return manifest
