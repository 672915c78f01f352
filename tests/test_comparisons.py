"""The dashboard table, the export comparison, the fetch schedule and document paths against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

from pitlane.jobs import reports
from pitlane.plans import race_reports, requests, standings_reports
from pitlane.plans.document_paths import document_paths
from pitlane.plans.tables import flat_tables, race_results, season_calendar
from pitlane.sources.tables import read_championships, read_responses, read_table
from tests.builders import log, response, result, results_body


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_dashboard_table(spark, tables_dir, scratch):
    responses = read_responses(spark, tables_dir)
    races = {}
    for series, season, round_, _, circuit, country, _, date in rows(season_calendar(responses)):
        row = (date is None, date, circuit is None, circuit, country is None, country)
        key = (series, season, round_)
        races[key] = min(races.get(key, row), row, key=lambda r: tuple(str(v) for v in r))
    qualifying = {row[:4]: row[4] for row in rows(race_reports.qualifying_race_join(responses))}
    standings = {row[:4]: row[4:6] for row in rows(standings_reports.points_gap_to_leader(responses))}
    entries = rows(race_reports.grid_to_finish_delta(responses))
    found = {tuple(row[:4]): row for row in reports.dashboard_race_table(spark, tables_dir, scratch + "/t").collect()}
    assert len(found) == len(entries)
    for *key, grid, position, _ in entries:
        row, known = found[tuple(key)], None not in key[:3]
        race = races.get(tuple(key[:3])) if known else None
        assert (row.grid, row.position) == (grid, position)
        assert (row.race_date, row.circuit_name, row.country) == ((race[1], race[3], race[5]) if race else (None,) * 3)
        assert row.qualifying_position == qualifying.get(tuple(key))
        assert (row.championship_position, row.championship_points) == (
            standings.get(tuple(key), (None, None)) if None not in key else (None, None))


def test_fetch_schedule(spark, tables_dir):
    plan = requests.next_fetch_plan(read_responses(spark, tables_dir), read_championships(spark, tables_dir)).checkpoint()
    kinds = ["season", *requests.SCHEDULED_KINDS]
    groups = defaultdict(list)
    for r in plan.where("url IS NOT NULL").collect():
        host = r.url.split("//", 1)[1].split("/", 1)[0].lower() if "//" in r.url else None
        order = (r.season is not None, r.season or 0, r.round is not None, r.round or 0, kinds.index(r.kind), r.page_offset)
        groups[host, r.series].append((order, r.url))
    by_host = defaultdict(list)
    for (host, series), held in groups.items():
        for turn, (_, url) in enumerate(sorted(held), 1):
            by_host[host].append((turn, series.encode(), url))
    expected = {(url, host, turn, place // 3) for host, held in by_host.items()
                for place, (turn, _, url) in enumerate(sorted(held))}
    found = requests.fetch_schedule(plan, per_second=3)
    assert {(r.url, r.host, r.turn, r.second) for r in found.collect()} == expected


def test_document_with_a_repeated_key(spark):
    body = results_body(2020, 1, [result("a", "1")])
    odd = body.replace('{"MRData": {', '{"MRData": {"limit": "7", "note": {"limit": 1, "limit": 2}, ', 1)
    found = {tuple(row) for row in document_paths(log(spark, [
        response(1, "results", 2020, 1, body), response(2, "results", 2020, 2, odd)])).collect()}
    assert ("results", "MRData.limit", 2) in found and ("results", "MRData.note.limit", 1) in found


def test_preview_shows_race_results(spark, tables_dir):
    shown, known = rows(reports.preview_rows(spark, tables_dir)), set(rows(race_results(read_responses(spark, tables_dir))))
    assert 0 < len(shown) <= 20 and set(shown) <= known
