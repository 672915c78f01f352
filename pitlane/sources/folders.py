"""Listing and reading very many small files.

Spark's file sources first collect the status of every file on the driver, whose time and
memory then grow with the files.  Here tasks list the folders, those of one level side by
side, and the paths stay a table.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pitlane.functions.shipping import ship_with_tasks
from pitlane.session import scratch_dir
from pitlane.sinks.paths import full_path, open_folder

ship_with_tasks(__name__)

# Levels whose folders are dealt out before one task lists all that is below a folder.
LEVELS = 3
ROWS_AT_ONCE = 10_000
BYTES_AT_ONCE = 4 << 20


def _spread(rows: DataFrame) -> DataFrame:
    """Rows dealt out to many tasks; there are too few bytes in paths for Spark to do so itself."""
    spark = rows.sparkSession
    return rows.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: its full ``path`` and ``length``."""
    top = full_path(spark, root).rstrip("/")

    def opened(recursive: bool):
        def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pyarrow import fs

            filesystem, base = open_folder(top)
            found = []
            for batch in batches:
                for path, length in zip(batch["path"], batch["length"]):
                    if length >= 0:
                        found.append((path, length))
                    else:
                        for entry in filesystem.get_file_info(fs.FileSelector(base + path[len(top):], recursive=recursive)):
                            if entry.type == fs.FileType.File:
                                found.append((top + entry.path[len(base):], entry.size))
                            elif not recursive:
                                found.append((top + entry.path[len(base):], -1))
                    if len(found) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(found, columns=["path", "length"])
                        found = []
            yield pd.DataFrame(found, columns=["path", "length"]).astype({"length": "int64"})
        return entries

    # a folder has the length -1 until it is opened
    level = spark.createDataFrame([(top, -1)], "path string, length bigint")
    for _ in range(LEVELS):
        level = _spread(level.mapInPandas(opened(False), level.schema))
    return level.mapInPandas(opened(True), level.schema)


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """The files below ``root`` as they are now, listed once for several readers."""
    place = scratch_dir(spark, "listed")
    list_files(spark, root).write.parquet(place)
    return spark.read.schema("path string, length bigint").parquet(place)


def with_text(files: DataFrame) -> DataFrame:
    """Files (rows with a full ``path``) with their ``text``, read as UTF-8; a few files are in memory at a time."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, size, start = [], 0, 0
            for path in batch["path"]:
                filesystem, place = open_folder(path)
                with filesystem.open_input_stream(place) as held:
                    content = held.read()
                texts.append(content.decode("utf-8-sig"))
                size += len(content)
                if size >= BYTES_AT_ONCE:
                    yield batch.iloc[start:start + len(texts)].assign(text=texts)
                    texts, size, start = [], 0, start + len(texts)
            yield batch.iloc[start:].assign(text=pd.Series(texts, index=batch.index[start:], dtype=object))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in files.schema.fields)
    return _spread(files).mapInPandas(read, f"{schema}, text string")
