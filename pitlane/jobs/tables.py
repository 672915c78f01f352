"""Jobs that build and store the flat tables."""

from __future__ import annotations

import posixpath
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans import tables
from pitlane.plans.concurrency import run_together
from pitlane.schemas import FLAT_TABLES, RACE_RESULTS_FASTEST_LAP
from pitlane.session import scratch_dir
from pitlane.sinks.tables import REQUESTED, read_partitioned, write_partitioned
from pitlane.sources.documents import read_tree_files, tree_files
from pitlane.sources.folders import listed_files
from pitlane.sources.tables import read_responses


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = posixpath.join(scratch_dir(spark, "tables"), name)
    write_partitioned(df, path)
    return read_partitioned(spark, path, df.schema)


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    df = tables.season_calendar(read_responses(spark, root))
    return _stored(spark, df, "season_calendar")


def race_results(spark: SparkSession, root: str) -> DataFrame:
    df = tables.race_results(read_responses(spark, root))
    return _stored(spark, df, "race_results")


def qualifying_results(spark: SparkSession, root: str) -> DataFrame:
    df = tables.qualifying_results(read_responses(spark, root))
    return _stored(spark, df, "qualifying_results")


def qualifying_all_seasons(spark: SparkSession, root: str) -> DataFrame:
    return tables.qualifying_all_seasons(read_responses(spark, root))


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    df = tables.driver_standings(read_responses(spark, root))
    return _stored(spark, df, "driver_standings")


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    df = tables.constructor_standings(read_responses(spark, root))
    return _stored(spark, df, "constructor_standings")


def race_results_fastest_lap(spark: SparkSession, root: str) -> DataFrame:
    """Stored under its own table name, so the plain race-results table is untouched."""
    df = tables.race_results_fastest_lap(read_responses(spark, root))
    return _stored(spark, df, RACE_RESULTS_FASTEST_LAP.name)


def race_sheet(spark: SparkSession, root: str, series: str = "apx", season: int = 2024,
               round_: int = 1) -> DataFrame:
    return tables.race_sheet(read_responses(spark, root), series, season, round_)


def transform_all(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild and store all five flat tables in one run; report rows per table and season.

    Each table replaces its earlier output; the five writes run side by side.
    The counts are read back from the stored tables, so the report describes
    what was written.
    """
    out_root = out_root or scratch_dir(spark, "flat-tables")
    built = tables.flat_tables(read_responses(spark, root), share_gate=True)

    def writer(name, df):
        return lambda: write_partitioned(df, posixpath.join(out_root, name))

    run_together({name: writer(name, df) for name, df in built.items()})
    stored = {name: read_partitioned(spark, posixpath.join(out_root, name), df.schema)
              for name, df in built.items()}
    return tables.row_counts(stored)


def tables_from_json_tree(spark: SparkSession, tree: str, out_root: str | None = None) -> DataFrame:
    """Build and store the five flat tables from a folder tree of JSON documents.

    Reports files and rows per table, championship and season of the file names.  A
    truncated file fails the run; files under other names are left out.
    """
    out_root = out_root or scratch_dir(spark, "tree-tables")

    listed = listed_files(spark, tree)

    def files_of(kind: str) -> DataFrame:
        return tree_files(listed, tree, kind).withColumn("requested_season", F.col("season"))

    built = tables.tables_of_documents(lambda kind: read_tree_files(files_of(kind), kind), keep=["requested_season"])
    run_together({name: partial(write_partitioned, df, posixpath.join(out_root, name), ["requested_season"])
                  for name, df in built.items()})
    reports = []
    for name, df in built.items():
        rows = (read_partitioned(spark, posixpath.join(out_root, name), df.schema)
                .groupBy(*REQUESTED).agg(F.count("*").alias("rows")))
        files = files_of(FLAT_TABLES[name].kind).groupBy(*REQUESTED).agg(F.count("*").alias("files"))
        reports.append(files.join(rows, REQUESTED, "left").select(
            F.lit(name).alias("table_name"), "series", F.col("requested_season").alias("season"), "files",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, reports)
