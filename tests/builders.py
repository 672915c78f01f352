"""Small invented response logs for edge-case tests.

All names, ids, URLs and bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

RESPONSE_DDL = ("response_id bigint, kind string, series string, season int, round int, "
                "page_offset int, url string, status int, body string, error string, "
                "fetched_at timestamp, landed_at timestamp")

T0 = dt.datetime(2024, 3, 3, 0, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def envelope(payload: dict, total: int | str = 1, offset: int = 0) -> str:
    return json.dumps({"MRData": {"xmlns": "", "series": "tst", "url": "http://example.invalid",
                                  "limit": "30", "offset": str(offset), "total": str(total),
                                  **payload}}, ensure_ascii=False)


def driver(driver_id: str, **extra) -> dict:
    person = {"driverId": driver_id, "givenName": driver_id.title(), "familyName": "Tester",
              "nationality": "Nowhere"}
    person.update(extra)
    return person


def result(driver_id: str, position, *, grid="1", points="0", status="Finished", team="Team A",
           **extra) -> dict:
    entry = {"position": position, "points": points, "grid": grid, "status": status,
             "Driver": driver(driver_id), "Constructor": {"name": team, "nationality": "Nowhere"}}
    entry.update(extra)
    return entry


def results_body(season: int, round_: int, entries: list[dict], race_name="Test Grand Prix") -> str:
    race = {"season": str(season), "round": str(round_), "raceName": race_name,
            "Circuit": {"circuitName": "Test Ring", "Location": {"locality": "Nowhere", "country": "Nowhere"}},
            "date": f"{season}-03-01", "Results": entries}
    return envelope({"RaceTable": {"season": str(season), "round": str(round_), "Races": [race]}},
                    total=len(entries))


def qualifying_body(season: int, round_: int, entries: list[dict]) -> str:
    race = {"season": str(season), "round": str(round_), "raceName": "Test Grand Prix",
            "QualifyingResults": entries}
    return envelope({"RaceTable": {"season": str(season), "round": str(round_), "Races": [race]}},
                    total=len(entries))


def calendar_body(season: int, rounds: list, total=None) -> str:
    races = [{"season": str(season), "round": str(r), "raceName": f"Race {r}",
              "Circuit": {"circuitName": f"Circuit {r}", "Location": {"locality": "X", "country": "Y"}},
              "date": f"{season}-04-{10 + i:02d}"} for i, r in enumerate(rounds)]
    return envelope({"RaceTable": {"season": str(season), "Races": races}},
                    total=len(rounds) if total is None else total)


def constructor_standings_body(season: int, round_: int, rows: list[tuple]) -> str:
    standings = [{"position": p, "points": pts, "wins": w,
                  "Constructor": {"name": name, "nationality": "Nowhere"}} for p, pts, w, name in rows]
    return envelope({"StandingsTable": {"season": str(season), "round": str(round_), "StandingsLists": [
        {"season": str(season), "round": str(round_), "ConstructorStandings": standings}]}},
        total=len(rows))


def response(response_id: int, kind: str, season: int, round_: int | None, body: str | None,
             status: int | None = 200, fetched: int = 0, landed: int | None = None,
             series: str = "tst", page_offset: int = 0, error: str | None = None) -> tuple:
    return (response_id, kind, series, season, round_, page_offset,
            f"http://example.invalid/{series}/{season}/{round_}/{kind}.json", status, body, error,
            at(fetched), at(fetched if landed is None else landed))


def log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RESPONSE_DDL)
