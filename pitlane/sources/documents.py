"""Reading documents stored as JSON files rather than in the response log.

An earlier fetcher stored one indented JSON document per file:
``year/{season}.json`` for calendars and
``Results/{season}/Round-{round}/{season}-Round{round}-{Name}.json`` for the four
round documents.  Tasks list the tree and read its files (see
:mod:`pitlane.sources.folders`), each kind with its declared schema (no inference),
strictly, so a truncated file fails the run instead of becoming a row of nulls.
Season and round come from the path; only files whose name repeats their folders
exactly, in all-digit season folders, are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.schemas import document_schema
from pitlane.sinks.paths import full_path
from pitlane.sources.folders import list_files, with_text

# File-name endings the earlier fetcher used for each round document kind.
TREE_FILE_NAMES = {
    "results": "RaceResults",
    "qualifying": "QualiResults",
    "driverStandings": "Driver-Standings",
    "constructorStandings": "Constructors-Standings",
}


def tree_files(files: DataFrame, root: str, kind: str, series: str | None = None, folder: str = "Results") -> DataFrame:
    """The files of one kind's documents among ``files`` (see :func:`list_files`), keyed like landed documents.

    With ``series`` the root is one championship's folder; without it the root holds one
    folder per championship, which names it.  ``folder`` holds the season folders of a
    championship's round documents; it may be empty.
    """
    page = r"(-offset([0-9]+))?\.json$"
    if kind == "season":
        inside = rf"/year/([0-9]+)(){page}"
    else:
        inside = (rf"{'/' + folder if folder else ''}/([0-9]+)/Round-([0-9]+)/"
                  rf"\2-Round\3-{TREE_FILE_NAMES[kind]}{page}")
    # the first group is the championship's folder, or nothing
    pattern = ("^()" if series is not None else "^/([^/]+)") + inside
    below = F.substring("path", len(full_path(files.sparkSession, root).rstrip("/")) + 1, 2 ** 31 - 1)

    def part(group: int):
        return F.regexp_extract(below, pattern, group)

    return files.where(below.rlike(pattern) & (F.col("length") > 0)).select(
        F.lit(kind).alias("kind"), (F.lit(series) if series is not None else part(1)).alias("series"),
        part(2).cast("int").alias("season"), part(3).try_cast("int").alias("round"),
        F.coalesce(part(5).try_cast("int"), F.lit(0)).alias("page_offset"), "path")


def read_tree_files(files: DataFrame, kind: str) -> DataFrame:
    """The documents of one kind's ``files`` (see :func:`tree_files`), each with its parsed ``doc``."""
    doc = F.from_json("text", document_schema(kind), {"mode": "FAILFAST"}).getField("MRData")
    return with_text(files).select(*[c for c in files.columns if c != "path"], doc.alias("doc"))


def read_tree_calendars(spark: SparkSession, root: str, series: str | None = None) -> DataFrame:
    """Calendars ``year/{season}.json``, keyed like landed documents."""
    return read_tree_files(tree_files(list_files(spark, root), root, "season", series), "season")


def read_tree_round_documents(spark: SparkSession, root: str, kind: str,
                              series: str | None = None, folder: str = "Results") -> DataFrame:
    """One kind's round documents in the tree."""
    return read_tree_files(tree_files(list_files(spark, root), root, kind, series, folder), kind)


def scan_round_documents(files: DataFrame, root: str) -> DataFrame:
    """Announced totals of the first pages among the ``files`` of a tree ``{series}/{season}/Round-{round}/...json``."""
    scans = [read_tree_files(tree_files(files, root, kind, folder="").where(F.col("page_offset") == 0), kind)
             .select("kind", "series", "season", "round", F.col("doc.total").try_cast("int").alias("total"))
             for kind in TREE_FILE_NAMES]
    return reduce(DataFrame.unionByName, scans)
