"""CSV exports for the BI side: per-round files, calendars and all-season files.

File layouts and headers are those of the earlier export, misspellings
included, so that existing consumers keep working.  Points are printed
without trailing fractional zeros (``16``, ``12.5``), as the service sends them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import plain_decimal_text
from pitlane.operators.flatten import flatten
from pitlane.plans.concurrency import run_together
from pitlane.plans.tables import QUALIFYING_MIN_SEASON, mask_sessions
from pitlane.schemas import RACE_RESULTS_FASTEST_LAP, ROUND_TABLES, SEASON_CALENDAR, TableSpec
from pitlane.sinks.files import csv_header, csv_line, write_grouped_files, write_single_csv
from pitlane.sources.responses import landed_documents

_ORDER = ["page_offset", "_outer_pos", "_item_pos"]

# Gives the parsed documents of a kind from a table of responses.
Documents = Callable[[DataFrame, str], DataFrame]


def _export_value(spec: TableSpec, name: str):
    column = next(c for c in spec.columns if c.name == name)
    if column.dtype == "decimal":
        return plain_decimal_text(F.col(name)).alias(name)
    return F.col(name)


def ordered_table(responses: DataFrame, table_file: str, min_season: int | None = QUALIFYING_MIN_SEASON,
                  documents: Documents = landed_documents) -> DataFrame:
    """A round table with the document place of each row (for source order)."""
    spec = ROUND_TABLES[table_file]
    rows = flatten(documents(responses, spec.kind), spec, keep=["page_offset"], order_columns=True)
    if spec.kind != "qualifying":
        return rows
    return mask_sessions(rows if min_season is None else rows.where(F.col("season") >= min_season))


def round_file_path(table_file: str):
    season = F.col("season").cast("string")
    round_ = F.col("round").cast("string")
    name = F.concat(season, F.lit("-Round-"), round_, F.lit(f"-{table_file}.csv"))
    return F.concat_ws("/", F.col("series"), F.lit("Results"), season,
                       F.concat(F.lit("Round-"), round_), F.lit(table_file), name)


def round_csv_export(responses: DataFrame, root: str, documents: Documents = landed_documents) -> DataFrame:
    """Write one CSV per championship, season, round and table; list the files written.

    Each file has the legacy per-round header and its rows in document order.
    Files of rounds not in this run are left as they are.
    """
    parts = []
    for table_file, spec in ROUND_TABLES.items():
        rows = ordered_table(responses, table_file, documents=documents).where(
            F.col("series").isNotNull() & F.col("season").isNotNull() & F.col("round").isNotNull())
        values = [_export_value(spec, c.name) for c in spec.columns]
        parts.append(rows.select(round_file_path(table_file).alias("path"),
                                 F.lit(table_file).alias("header_key"),
                                 csv_line(values).alias("line"), *_ORDER))
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    headers = {name: csv_header(spec.round_headers()) for name, spec in ROUND_TABLES.items()}
    written = write_grouped_files(lines, root, headers, _ORDER)
    table_name = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    return written.select("path", table_name.alias("table_name"), "data_rows")


def fastest_lap_csv_export(responses: DataFrame, root: str) -> DataFrame:
    """Write each round's race results with fastest laps as a CSV of its own, beside the other tables.

    Lists the files with their header, rows, and rows that have a lap time.
    """
    spec = RACE_RESULTS_FASTEST_LAP
    header = csv_header(spec.round_headers())
    rows = (flatten(landed_documents(responses, spec.kind), spec, keep=["page_offset"], order_columns=True)
            .where(F.col("series").isNotNull() & F.col("season").isNotNull() & F.col("round").isNotNull())
            .withColumn("path", round_file_path(spec.file_table)))
    lines = rows.select("path", F.lit("laps").alias("header_key"),
                        csv_line([_export_value(spec, c.name) for c in spec.columns]).alias("line"), *_ORDER)
    laps = rows.groupBy("path").agg(F.count_if(F.col("fastest_lap") != "").alias("lap_rows"))
    return (write_grouped_files(lines, root, {"laps": header}, _ORDER).join(laps, "path")
            .select("path", F.lit(header).alias("header"), "data_rows", "lap_rows"))


def calendar_file_lines(calendar: DataFrame, file_name: str, order: list[str]) -> DataFrame:
    values = [_export_value(SEASON_CALENDAR, c.name) for c in SEASON_CALENDAR.columns]
    path = F.concat_ws("/", F.col("series"), F.lit("Year-Summary"), F.lit(file_name))
    return calendar.select(path.alias("path"), F.lit("calendar").alias("header_key"),
                           csv_line(values).alias("line"), *order)


def named_csv_export(responses: DataFrame, root: str, file_name: str = "yearSummary.csv",
                     documents: Documents = landed_documents) -> DataFrame:
    """Write each championship's calendar as one CSV under a fixed name, replacing the old one."""
    calendar = flatten(documents(responses, "season"), SEASON_CALENDAR,
                       keep=["page_offset"], order_columns=True).where(F.col("series").isNotNull())
    order = ["season", "round", "page_offset", "_outer_pos"]
    lines = calendar_file_lines(calendar, file_name, order)
    headers = {"calendar": csv_header(SEASON_CALENDAR.round_headers())}
    written = write_grouped_files(lines, root, headers, order)
    return written.select(F.regexp_extract("path", r"^([^/]+)/", 1).alias("series"), "path",
                          "data_rows")


def write_sorted_calendars(calendar: DataFrame, root: str,
                           file_name: str = "reformattedYearSummary.csv") -> DataFrame:
    """Write each championship's typed calendar, ordered by season and round, without an index."""
    ordered = calendar.withColumns({
        "_season_order": F.coalesce(F.col("season"), F.lit(2 ** 31 - 1)),
        "_round_order": F.coalesce(F.col("round"), F.lit(2 ** 31 - 1))})
    lines = calendar_file_lines(ordered.where(F.col("series").isNotNull()), file_name,
                                ["_season_order", "_round_order"])
    headers = {"calendar": csv_header(SEASON_CALENDAR.round_headers())}
    return write_grouped_files(lines, root, headers, ["_season_order", "_round_order"])


def merged_header(spec: TableSpec) -> list[str]:
    return ["Series"] + spec.merged_headers()


def write_all_season_file(table: DataFrame, spec: TableSpec, target: str,
                          line_end: str = "\r\n") -> int:
    """One all-season CSV of a table: 'Series' first, legacy headers, CRLF by default; returns its rows."""
    values = [F.col("series")] + [_export_value(spec, c.name) for c in spec.columns]
    return write_single_csv(table.select(*values), target, merged_header(spec), line_end)


def consolidated_csv_export(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Export the four round tables as four all-season CSV files; one row per file.

    ``tables`` maps the file table name (``RaceResults`` ...) to its rows.  The
    four files are written side by side.
    """
    spark = next(iter(tables.values())).sparkSession

    def export(table_file: str, spec: TableSpec):
        def step() -> tuple:
            target = posixpath.join(root, f"{table_file}.csv")
            rows = write_all_season_file(tables[table_file], spec, target)
            return (f"{table_file}.csv", ",".join(merged_header(spec)), rows)
        return step

    done = run_together({name: export(name, spec) for name, spec in ROUND_TABLES.items()})
    return spark.createDataFrame(list(done.values()), "file_name string, header string, data_rows bigint")
