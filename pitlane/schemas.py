"""Declared schemas of the service's documents and of the flat tables.

Every leaf in a document is a JSON string, so every leaf is declared as a
string; typing happens when a table is flattened.  Declaring the schema (rather
than inferring it per file) means a field absent from a whole document gives
nulls instead of an analysis error, and the JSON parser only materialises the
fields a table needs.
"""

from __future__ import annotations

from dataclasses import dataclass

# Key of one request to the service: a calendar has a null round.
REQUEST_KEY = ["kind", "series", "season", "round", "page_offset"]

# Kinds of documents the service answers, in the order a round is fetched.
ROUND_KINDS = ["results", "qualifying", "driverStandings", "constructorStandings"]
ALL_KINDS = ["season"] + ROUND_KINDS

# Items per page the service returns.
PAGE_SIZE = 30

# Only the fields some table or report reads are declared: the JSON parser then
# skips the rest of each document instead of building objects for it.
_DRIVER = ("struct<driverId: string, code: string, givenName: string, familyName: string, "
           "nationality: string>")
_CONSTRUCTOR = "struct<name: string, nationality: string>"
_CIRCUIT = "struct<circuitName: string, Location: struct<locality: string, country: string>>"
_RACE_HEAD = f"season: string, round: string, raceName: string, Circuit: {_CIRCUIT}, date: string"
_RESULT = (f"struct<position: string, positionText: string, points: string, Driver: {_DRIVER}, "
           f"Constructor: {_CONSTRUCTOR}, grid: string, status: string, "
           "Time: struct<time: string>, FastestLap: struct<Time: struct<time: string>>>")
_QUALIFYING = (f"struct<position: string, Driver: {_DRIVER}, Constructor: {_CONSTRUCTOR}, "
               "Q1: string, Q2: string, Q3: string>")
_DRIVER_STANDING = f"struct<position: string, points: string, wins: string, Driver: {_DRIVER}>"
_CONSTRUCTOR_STANDING = (f"struct<position: string, points: string, wins: string, "
                         f"Constructor: {_CONSTRUCTOR}>")
_ENVELOPE = "limit: string, offset: string, total: string"

# Payload of each kind below MRData.
_PAYLOADS = {
    "season": f"RaceTable: struct<season: string, Races: array<struct<{_RACE_HEAD}>>>",
    "results": (f"RaceTable: struct<season: string, round: string, "
                f"Races: array<struct<{_RACE_HEAD}, Results: array<{_RESULT}>>>>"),
    "qualifying": (f"RaceTable: struct<season: string, round: string, "
                   f"Races: array<struct<{_RACE_HEAD}, QualifyingResults: array<{_QUALIFYING}>>>>"),
    "driverStandings": ("StandingsTable: struct<season: string, round: string, StandingsLists: "
                        f"array<struct<season: string, round: string, "
                        f"DriverStandings: array<{_DRIVER_STANDING}>>>>"),
    "constructorStandings": ("StandingsTable: struct<season: string, round: string, StandingsLists: "
                             f"array<struct<season: string, round: string, "
                             f"ConstructorStandings: array<{_CONSTRUCTOR_STANDING}>>>>"),
}


def document_schema(kind: str) -> str:
    """DDL of a whole response body of one kind, rooted at MRData."""
    return f"MRData struct<{_ENVELOPE}, {_PAYLOADS[kind]}>"


# Only the envelope: enough to decide whether a body is a valid document.
ENVELOPE_SCHEMA = f"MRData struct<{_ENVELOPE}>"

# Where the innermost list of each kind lives, as (outer array, inner array).
# A calendar has no inner array: its items are the races themselves.
ITEM_ARRAYS = {
    "season": ("RaceTable.Races", None),
    "results": ("RaceTable.Races", "Results"),
    "qualifying": ("RaceTable.Races", "QualifyingResults"),
    "driverStandings": ("StandingsTable.StandingsLists", "DriverStandings"),
    "constructorStandings": ("StandingsTable.StandingsLists", "ConstructorStandings"),
}


@dataclass(frozen=True)
class Column:
    """One flat column: where it comes from, its type and its CSV headers.

    ``scope`` is ``table`` (RaceTable/StandingsTable), ``outer`` (an element of
    Races or StandingsLists) or ``item`` (the innermost element).
    """

    name: str
    scope: str
    path: str
    dtype: str = "string"
    round_header: str | None = None
    merged_header: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A flat table: which documents feed it and how each column is found."""

    name: str
    kind: str
    file_table: str | None
    columns: tuple[Column, ...]

    def round_headers(self) -> list[str]:
        return [c.round_header or c.name for c in self.columns]

    def merged_headers(self) -> list[str]:
        return [c.merged_header or c.round_header or c.name for c in self.columns]


# Legacy CSV headers are kept as the earlier export wrote them, misspellings
# included, so that existing consumers of the files keep working.
SEASON_CALENDAR = TableSpec("season_calendar", "season", None, (
    Column("season", "table", "season", "int", "Season"),
    Column("round", "outer", "round", "int", "roundNumber"),
    Column("race_name", "outer", "raceName", "string", "raceName"),
    Column("circuit_name", "outer", "Circuit.circuitName", "string", "circuitName"),
    Column("country", "outer", "Circuit.Location.country", "string", "Country"),
    Column("city", "outer", "Circuit.Location.locality", "string", "City"),
    Column("race_date", "outer", "date", "date", "Date"),
))

RACE_RESULTS = TableSpec("race_results", "results", "RaceResults", (
    Column("season", "table", "season", "int", "Season", "Season"),
    Column("round", "table", "round", "int", "roundNum", "Round"),
    Column("race_name", "outer", "raceName", "string", "raceNum", "RaceName"),
    Column("grid", "item", "grid", "int", "qualiPosition", "Quali Position"),
    Column("position", "item", "position", "int", "racePosition", "Race Position"),
    Column("driver_code", "item", "Driver.code", "string", "driverID", "DriverID"),
    Column("given_name", "item", "Driver.givenName", "string", "firstName", "FirtName"),
    Column("family_name", "item", "Driver.familyName", "string", "familyName", "FamilyName"),
    Column("nationality", "item", "Driver.nationality", "string", "nationality", "Nationality"),
    Column("points", "item", "points", "decimal", "totalPoints", "Points"),
    Column("status", "item", "status", "string", "status", "Status"),
    Column("gap", "item", "Time.time", "string", "gap", "Gap"),
    Column("constructor", "item", "Constructor.name", "string", "constructor", "Constructor"),
))

RACE_RESULTS_FASTEST_LAP = TableSpec(
    "race_results_fastest_lap", "results", "RaceResultsFastestLap",
    RACE_RESULTS.columns[:11]
    + (Column("fastest_lap", "item", "FastestLap.Time.time", "string", "fastestLap", "FastestLap"),)
    + RACE_RESULTS.columns[11:],
)

QUALIFYING_RESULTS = TableSpec("qualifying_results", "qualifying", "QualiResults", (
    Column("season", "table", "season", "int", "Season"),
    Column("round", "table", "round", "int", "Round"),
    Column("race_name", "outer", "raceName", "string", "RaceName"),
    Column("position", "item", "position", "int", "Position"),
    Column("driver_code", "item", "Driver.code", "string", "DriverID"),
    Column("given_name", "item", "Driver.givenName", "string", "FirstName"),
    Column("family_name", "item", "Driver.familyName", "string", "FamilyName"),
    Column("nationality", "item", "Driver.nationality", "string", "Nationality"),
    Column("constructor", "item", "Constructor.name", "string", "constructor", "Constructor"),
    Column("q1_time", "item", "Q1", "string", "Q1_time"),
    Column("q2_time", "item", "Q2", "string", "Q2_time"),
    Column("q3_time", "item", "Q3", "string", "Q3_time"),
))

DRIVER_STANDINGS = TableSpec("driver_standings", "driverStandings", "DriverStandings", (
    Column("season", "table", "season", "int", "Season"),
    Column("round", "table", "round", "int", "Round"),
    Column("position", "item", "position", "int", "Championship Position"),
    Column("driver_id", "item", "Driver.driverId", "string", "DriverID"),
    Column("given_name", "item", "Driver.givenName", "string", "FirstName"),
    Column("family_name", "item", "Driver.familyName", "string", "FamilyName"),
    Column("nationality", "item", "Driver.nationality", "string", "Nationaility", "Nationality"),
    Column("points", "item", "points", "decimal", "Points"),
))

CONSTRUCTOR_STANDINGS = TableSpec(
    "constructor_standings", "constructorStandings", "ConstructorStandings", (
        Column("season", "table", "season", "int", "Season"),
        Column("round", "table", "round", "int", "Round"),
        Column("position", "item", "position", "int", "Constructor-Position"),
        Column("constructor", "item", "Constructor.name", "string", "Constructor", "Constrcutor"),
        Column("nationality", "item", "Constructor.nationality", "string", "Nation"),
        Column("points", "item", "points", "decimal", "Points"),
        Column("wins", "item", "wins", "int", "Wins"),
    ))

# The four per-round tables of the export tree, by their file name.
ROUND_TABLES = {
    "RaceResults": RACE_RESULTS,
    "QualiResults": QUALIFYING_RESULTS,
    "DriverStandings": DRIVER_STANDINGS,
    "ConstructorStandings": CONSTRUCTOR_STANDINGS,
}

FLAT_TABLES = {spec.name: spec for spec in (
    SEASON_CALENDAR, RACE_RESULTS, QUALIFYING_RESULTS, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS)}
