"""Writing files with exact names.

Spark's writers name their output ``part-*``; consumers of this pipeline expect
fixed names (``2024-Round-3-RaceResults.csv``, ``yearSummary.csv``).  Two ways
are used:

* Many small files, one per group (a round's table, a championship's calendar):
  each line is formatted as CSV by Spark (``to_csv``, in the JVM), rows are
  grouped by target file, and the executor holding a group writes that one file
  through ``pyarrow.fs``.  Writing is parallel and needs no renaming; a retried
  task simply rewrites its files.  A group is one file, which one writer must
  produce anyway.
* One large file (an all-season table): many tasks write parts of it, whose bytes
  are then joined, and the finished file replaces the target, so readers never see a
  half-written file.
"""

from __future__ import annotations

import posixpath
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitlane.functions.shipping import ship_with_tasks
from pitlane.session import shared_root
from pitlane.sinks.paths import copy_bytes, full_path, open_folder, remove_own_folder

ship_with_tasks(__name__)

# Doubled quotes inside quoted fields, null as an empty field, blanks kept.
EXPORT_CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_line(columns: list[Column]) -> Column:
    """One CSV line (without line end) for the given columns, formatted in the JVM."""
    return F.to_csv(F.struct(*columns), EXPORT_CSV_OPTIONS)


def csv_header(names: list[str]) -> str:
    def quote(name: str) -> str:
        if any(ch in name for ch in ',"\n\r') or name != name.strip():
            return '"' + name.replace('"', '""') + '"'
        return name
    return ",".join(quote(n) for n in names)


def write_grouped_files(lines: DataFrame, root: str, headers: dict[str, str],
                        order: list[str], line_end: str = "\n") -> DataFrame:
    """Write one text file per distinct ``path`` below ``root``.

    ``lines`` has ``path`` (relative), ``header_key`` (a key of ``headers``),
    ``line`` and the ``order`` columns giving the order of lines in the file.
    Rows are hash-partitioned by path and sorted by (path, order), so each
    task streams through its files one after another and holds only the
    current file's lines.  Each file is written under a temporary name and
    moved into place, so a retried task simply rewrites it.  Returns
    ``(path, data_rows)`` per file; the result is computed by the action that
    consumes it, so callers should materialise it once.
    """
    folder = full_path(lines.sparkSession, root)

    def write_partition(batches):
        filesystem, base = open_folder(folder)
        written_paths, counts = [], []
        current, header, buffered = None, None, []

        def flush():
            if current is None:
                return
            target = posixpath.join(base, current)
            body = (header + line_end if header else "") + "".join(x + line_end for x in buffered)
            filesystem.create_dir(posixpath.dirname(target), recursive=True)
            staging = f"{target}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(staging) as out:
                out.write(body.encode("utf-8"))
            filesystem.move(staging, target)
            written_paths.append(current)
            counts.append(len(buffered))

        for batch in batches:
            for path, key, line in zip(batch["path"], batch["header_key"], batch["line"]):
                if path != current:
                    flush()
                    current, header, buffered = path, headers[key], []
                buffered.append(line)
        flush()
        yield pd.DataFrame({"path": written_paths, "data_rows": counts})

    return (lines.select("path", "header_key", "line", *order)
            .repartition("path").sortWithinPartitions("path", *order)
            .mapInPandas(write_partition, "path string, data_rows bigint"))


def write_single_csv(df: DataFrame, target: str, header: list[str], line_end: str = "\n") -> int:
    """Write ``df`` as exactly one CSV file at ``target``, with one header line even when empty; return its rows.

    Many tasks format and write parts, without a shuffle.  One task then joins their
    bytes, a chunk at a time, and moves the file into place, so readers keep the
    previous file until the new one is complete.
    """
    spark, rows = df.sparkSession, Observation()
    staging = posixpath.join(shared_root(spark), f"csv-parts-{uuid.uuid4().hex}")
    (df.observe(rows, F.count(F.lit(1)).alias("n")).select(csv_line([F.col(c) for c in df.columns]).alias("value"))
     .write.option("lineSep", line_end).text(staging))
    first_line, final = (csv_header(header) + line_end).encode("utf-8"), full_path(spark, target)

    def join(batches):
        filesystem, place = open_folder(final)
        filesystem.create_dir(posixpath.dirname(place), recursive=True)
        unfinished = f"{place}.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(unfinished) as out:
            for batch in batches:
                for part in batch["part"]:
                    if part:
                        copy_bytes(part, out)
                    else:
                        out.write(first_line)
        filesystem.move(unfinished, place)
        yield pd.DataFrame({"done": [True]})

    parts = (spark.read.format("binaryFile").load(staging).select(F.col("path").alias("part"))
             .unionByName(spark.createDataFrame([("",)], "part string")))
    parts.repartition(1).sortWithinPartitions("part").mapInPandas(join, "done boolean").collect()
    remove_own_folder(spark, staging)
    return rows.get["n"]
