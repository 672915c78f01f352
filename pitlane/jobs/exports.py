"""Jobs over the earlier export tree and the CSV exports of the flat tables."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans import export_tree
from pitlane.plans.concurrency import run_together
from pitlane.plans.table_difference import export_differences, parity_of_rounds, replies_as_log, unmatched
from pitlane.schemas import ROUND_TABLES
from pitlane.session import scratch_dir
from pitlane.sinks import exports
from pitlane.sinks.exports import ordered_table, write_all_season_file
from pitlane.sources.tables import read_export_files, read_responses, read_table


def _consolidate(spark: SparkSession, root: str, table_file: str, out: str | None) -> DataFrame:
    """Merge one table's per-round files and write the all-season CSV; return its rows."""
    rows = export_tree.consolidate(read_export_files(spark, root), table_file)
    out = out or scratch_dir(spark, "consolidated")
    write_all_season_file(rows, ROUND_TABLES[table_file], posixpath.join(out, f"{table_file}.csv"))
    return rows


def consolidate_race_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _consolidate(spark, root, "RaceResults", out)


def consolidate_qualifying_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _consolidate(spark, root, "QualiResults", out)


def consolidate_driver_standings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _consolidate(spark, root, "DriverStandings", out)


def consolidate_constructor_standings(spark: SparkSession, root: str,
                                      out: str | None = None) -> DataFrame:
    return _consolidate(spark, root, "ConstructorStandings", out)


def export_parity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the earlier export with the same tables built from the service's replies, round by round.

    Meant to be read before the export is replaced.  Rows without an equal one on the
    other side are written below ``out``, one table each, with their ``surplus``.
    """
    out = out or scratch_dir(spark, "parity")
    compared = export_differences(read_export_files(spark, root), replies_as_log(read_table(spark, root, "service_replies")))

    def write(name: str, differences: DataFrame):
        return lambda: differences.write.mode("overwrite").parquet(posixpath.join(out, "rows", name))

    run_together({name: write(name, differences) for name, differences in compared.items()})
    reports = []
    for name, differences in compared.items():
        stored = spark.read.schema(differences.schema).parquet(posixpath.join(out, "rows", name))
        unmatched(stored).write.mode("overwrite").parquet(posixpath.join(out, "unmatched", name))
        reports.append(parity_of_rounds(name, stored))
    return reduce(DataFrame.unionByName, reports)


def sorted_calendar(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, numerically ordered calendars; each championship's is also written as CSV."""
    calendar = export_tree.sorted_calendar(read_export_files(spark, root))
    exports.write_sorted_calendars(calendar, out or scratch_dir(spark, "sorted-calendar")).collect()
    return calendar


def read_round_csvs(spark: SparkSession, root: str) -> DataFrame:
    return export_tree.read_round_csvs(read_export_files(spark, root))


def decoy_files(spark: SparkSession, root: str) -> DataFrame:
    return export_tree.decoy_files(read_export_files(spark, root))


def _materialized(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Run a side-effecting plan once and keep its report, so later actions do not redo it."""
    path = posixpath.join(scratch_dir(spark, "reports"), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def round_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    written = exports.round_csv_export(read_responses(spark, root),
                                       out or scratch_dir(spark, "round-csv"))
    return _materialized(spark, written, "round_csv_export")


def round_csv_fastest_lap(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    written = exports.fastest_lap_csv_export(read_responses(spark, root), out or scratch_dir(spark, "lap-csv"))
    return _materialized(spark, written, "round_csv_fastest_lap")


def named_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    written = exports.named_csv_export(read_responses(spark, root),
                                       out or scratch_dir(spark, "named-csv"))
    return _materialized(spark, written, "named_csv_export")


def consolidated_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    responses = read_responses(spark, root)
    tables = {name: ordered_table(responses, name) for name in ROUND_TABLES}
    return exports.consolidated_csv_export(tables, out or scratch_dir(spark, "all-season-csv"))
