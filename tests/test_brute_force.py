"""Queries without a SQL statement, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import csv
import json
import os
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from pitlane.functions.text import fold_text
from pitlane.plans import race_reports
from pitlane.plans.reports_sql import RESULT_ENTRIES_CTE
from pitlane.plans.tables_sql import LANDED_DOCUMENTS_CTE, QUALIFYING_ALL_SEASONS_SQL
from pitlane.sources.tables import read_responses
from tests.support import duck

ROUND_FILE = re.compile(r"^transformed/([^/]+)/Results/([0-9]+)/Round-([0-9]+)/"
                        r"(RaceResults|QualiResults|DriverStandings|ConstructorStandings)/"
                        r"\2-Round-\3-\4\.csv$")


def _files(tables_dir):
    table = pq.read_table(os.path.join(tables_dir, "export_files.parquet")).to_pylist()
    return {row["path"]: (row["content"], row["length"]) for row in table}


def _int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


def _decimal(text):
    try:
        return None if text is None else Decimal(text.strip()).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def _fields(line):
    row = next(csv.reader([line], escapechar="\\", doublequote=False))
    return [None if value == "" else value for value in row]


def test_name_lookup_matches_plain_python(spark, tables_dir):
    con = duck(tables_dir)
    bodies = con.execute(f"WITH {LANDED_DOCUMENTS_CTE} SELECT series, body FROM landed "
                         "WHERE kind = 'results'").fetchall()
    drivers = set()
    for series, body in bodies:
        for race in json.loads(body)["MRData"].get("RaceTable", {}).get("Races", []) or []:
            for item in race.get("Results", []) or []:
                person = item.get("Driver") or {}
                drivers.add((series, person.get("driverId"), person.get("givenName"),
                             person.get("familyName")))
    for query in ("de var", "DE   Vár", "o'", "ø"):
        needle = fold_text(query)
        expected = {d for d in drivers if d[2] is not None and d[3] is not None
                    and needle in fold_text(f"{d[2]} {d[3]}")}
        got = {tuple(r) for r in race_reports.driver_name_lookup(
            read_responses(spark, tables_dir), query).collect()}
        assert got == expected, query


def test_approximate_distinct_drivers_within_bounds(spark, tables_dir):
    con = duck(tables_dir)
    exact = dict(con.execute(f"WITH {RESULT_ENTRIES_CTE} SELECT series, count(DISTINCT driver_id) "
                             "FROM entries GROUP BY series").fetchall())
    got = {r.series: r.drivers_estimate for r in
           race_reports.approx_distinct_drivers(read_responses(spark, tables_dir)).collect()}
    assert set(got) == set(exact)
    close = sum(1 for s in exact if abs(got[s] - exact[s]) <= 0.05 * max(exact[s], 1))
    assert close >= 0.95 * len(exact)


def test_approximate_quantiles_within_rank_bounds(spark, tables_dir):
    con = duck(tables_dir)
    pattern = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
    values = {}
    statement = f"SELECT series, season, q1_time FROM ({QUALIFYING_ALL_SEASONS_SQL})"
    for series, season, q1 in con.execute(statement).fetchall():
        match = re.match(pattern, q1 or "")
        if match:
            ms = int(match.group(1)) * 60000 + int(match.group(2)) * 1000 + int(match.group(3))
            values.setdefault((series, season), []).append(ms)
    got = {(r.series, r.season): r for r in
           race_reports.approx_qualifying_quantiles(read_responses(spark, tables_dir)).collect()}
    assert set(got) == set(values)
    for key, times in values.items():
        times.sort()
        n = len(times)
        row = got[key]
        assert row.n == n
        for estimate, q in ((row.median_q1_ms, 0.5), (row.p90_q1_ms, 0.9)):
            ranks = [i + 1 for i, t in enumerate(times) if t == estimate]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (key, q)


def _leaf_paths(value, path=""):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _leaf_paths(child, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for child in value:
            yield from _leaf_paths(child, f"{path}[]")
    else:
        yield path


def test_document_paths_match_plain_python(spark, tables_dir):
    from pitlane.plans.document_paths import document_paths

    con = duck(tables_dir)
    rows = con.execute(f"WITH {LANDED_DOCUMENTS_CTE} SELECT kind, body FROM landed").fetchall()
    expected = Counter()
    for kind, body in rows:
        for path in set(_leaf_paths(json.loads(body))):
            expected[(kind, path)] += 1
    got = {(r.kind, r.path): r.documents for r in document_paths(read_responses(spark, tables_dir)).collect()}
    assert got == dict(expected)


