"""The flat tables: calendars, race results, qualifying and both standings.

Each function takes the response log and returns a DataFrame plan; nothing is
executed until the caller writes or collects it.  Values pass through as the
service sent them: standings are never recomputed from results, positions are
not re-ranked, and repeated entries stay repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import to_int
from pitlane.operators.flatten import flatten
from pitlane.schemas import (CONSTRUCTOR_STANDINGS, DRIVER_STANDINGS, FLAT_TABLES, QUALIFYING_RESULTS,
                             RACE_RESULTS, RACE_RESULTS_FASTEST_LAP, SEASON_CALENDAR)
from pitlane.session import shared_root
from pitlane.sources.responses import accepted_round_keys, landed_documents

# Qualifying sessions split into three parts from this season on; only the
# first 15 take part in the second and the first 10 in the third.
SESSION_FORMAT_SEASON = 2006
SECOND_SESSION_CUTOFF = 15
THIRD_SESSION_CUTOFF = 10

# Qualifying is published per round only from this season on.
QUALIFYING_MIN_SEASON = 2017


def season_calendar(responses: DataFrame) -> DataFrame:
    """One row per scheduled race of every landed calendar."""
    return flatten(landed_documents(responses, "season"), SEASON_CALENDAR)


def race_results(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per entrant in each race of every landed race-results page."""
    return flatten(landed_documents(responses, "results"), RACE_RESULTS, keep=keep)


def race_results_fastest_lap(responses: DataFrame) -> DataFrame:
    """Race results plus each entrant's fastest lap time (null when not reported)."""
    return flatten(landed_documents(responses, "results"), RACE_RESULTS_FASTEST_LAP)


def mask_sessions(rows: DataFrame) -> DataFrame:
    """Null the second and third session times a driver could not have set.

    From 2006 the second session is for the first 15 and the third for the first
    10 qualifiers; earlier seasons had one session.  An unknown position masks both.
    """
    modern = F.col("season") >= SESSION_FORMAT_SEASON
    return rows.withColumns({
        "q2_time": F.when(modern & (F.col("position") <= SECOND_SESSION_CUTOFF), F.col("q2_time")),
        "q3_time": F.when(modern & (F.col("position") <= THIRD_SESSION_CUTOFF), F.col("q3_time")),
    })


def qualifying_documents(responses: DataFrame, min_season: int | None,
                         accepted: DataFrame | None = None) -> DataFrame:
    docs = landed_documents(responses, "qualifying", accepted)
    if min_season is not None:
        docs = docs.where(to_int(F.col("doc.RaceTable.season")) >= min_season)
    return docs


def qualifying_results(responses: DataFrame, min_season: int | None = QUALIFYING_MIN_SEASON,
                       extra: dict | None = None, keep: list[str] | None = None,
                       accepted: DataFrame | None = None) -> DataFrame:
    """One row per qualifier, from ``min_season`` on (every season when None), times masked."""
    rows = flatten(qualifying_documents(responses, min_season, accepted), QUALIFYING_RESULTS,
                   extra=extra, keep=keep)
    return mask_sessions(rows)


def qualifying_all_seasons(responses: DataFrame) -> DataFrame:
    return qualifying_results(responses, min_season=None)


def driver_standings(responses: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """One row per driver after each round, exactly as the service ranked them."""
    return flatten(landed_documents(responses, "driverStandings", accepted), DRIVER_STANDINGS)


def constructor_standings(responses: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """One row per team after each round, exactly as the service ranked them."""
    return flatten(landed_documents(responses, "constructorStandings", accepted),
                   CONSTRUCTOR_STANDINGS)


def race_sheet(responses: DataFrame, series: str, season: int, round_: int) -> DataFrame:
    """One race's classification: fastest-lap results of one round, without race labels."""
    rows = race_results_fastest_lap(responses).where(
        (F.col("series") == series) & (F.col("season") == season) & (F.col("round") == round_))
    return rows.drop("series", "round", "race_name", "status")


def flat_tables(responses: DataFrame, min_season: int | None = QUALIFYING_MIN_SEASON,
                share_gate: bool = False, keep: list[str] | None = None) -> dict[str, DataFrame]:
    """The five flat tables rebuilt from the whole log, by table name.

    With ``share_gate`` the rounds with valid race results are found once and
    checkpointed to the shared folder, so the three gated tables do not each
    parse every race-results body again.
    """
    accepted = None
    if share_gate:
        shared_root(responses.sparkSession)
        accepted = accepted_round_keys(responses).checkpoint(eager=True)
    return tables_of_documents(lambda kind: landed_documents(responses, kind, accepted), min_season, keep)


def tables_of_documents(documents: Callable[[str], DataFrame], min_season: int | None = QUALIFYING_MIN_SEASON,
                        keep: list[str] | None = None,
                        extra: dict[str, dict[str, tuple[str, str]]] | None = None) -> dict[str, DataFrame]:
    """The five flat tables, by name, from the parsed documents that ``documents`` gives for a kind.

    ``keep`` names document columns to carry along, such as ``requested_season``;
    ``extra`` adds raw fields to a table (see :func:`flatten`).
    """
    tables = {name: flatten(documents(spec.kind), spec, extra=(extra or {}).get(name), keep=keep)
              for name, spec in FLAT_TABLES.items()}
    qualifying = mask_sessions(tables["qualifying_results"])
    tables["qualifying_results"] = qualifying if min_season is None else qualifying.where(F.col("season") >= min_season)
    return tables


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and (series, season), repeated rows included."""
    counts = [df.groupBy("series", "season").count()
              .select(F.lit(name).alias("table_name"), "series", "season",
                      F.col("count").cast("bigint").alias("rows"))
              for name, df in tables.items()]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result
